"""The production gate: marts are rebuilt only from raw tables that pass every critical check."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.kept_tables import Change, KeptTables
from contrail.plans import quality
from contrail.plans.layers import FlightLayers
from contrail.session import lasting_folder

#: Staged, star schema and mart tables, in the order in which they are built.
REBUILT = [
    "stage_airports", "stage_carriers", "stage_weather", "stage_flights", "fact_flights", "dim_airline", "dim_airport", "dim_date",
    "fact_flight_delays", "operational_kpis", "route_performance", "delay_trends", "cancellations", "daily_ops_summary",
]
RUN_LOG = "started_at timestamp, status string, strict boolean, blocking_rules int, rebuilt boolean"


def rebuild_tables(layers: FlightLayers, change: Change) -> None:
    """Build every table anew as part of a change; each is read back by those that build on it."""
    for name in REBUILT:
        layers.__dict__[name] = change.replace(getattr(layers, name), name)


def gated_rebuild(spark: SparkSession, source_dir: str, location: str, strict: bool = True) -> DataFrame:
    """Check the raw tables, rebuild all tables at ``location`` if the gate is open, and return the blocking rules.

    A failed critical rule blocks; failed warnings never do. When the gate is closed, the run is logged as
    failed and readers keep seeing the earlier tables. Without ``strict`` the tables are rebuilt in any case.
    They are published together, so no reader sees new tables beside old ones. The check report is kept too.
    """
    started = dt.datetime.now(dt.timezone.utc)
    layers = FlightLayers(spark, source_dir)
    kept = KeptTables(spark, location)
    with kept.change() as change:
        report = change.replace(quality.validation_report(spark, layers, write=False).coalesce(1), "check_report")
        blocking = report.where((F.col("severity") == "critical") & ~F.col("success"))
        count = blocking.count()
        is_open = count == 0 or not strict
        if is_open:
            rebuild_tables(layers, change)
        log = [(started, "FAILED" if count and strict else "OK", strict, count, is_open)]
        change.append(spark.createDataFrame(log, RUN_LOG).coalesce(1), "run_log")
    return blocking.select("rule_no", "table_name", "expectation", "column_name", "unexpected_count", "element_count")


def strict_mode_gate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return gated_rebuild(spark, source_dir, lasting_folder(spark, "gated-marts"))

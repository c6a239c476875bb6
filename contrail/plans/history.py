"""Questions about how things were: carriers at the time of a flight, and what late data has changed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import count_when, r2, safe_ratio
from contrail.operators.joins import bounded_broadcast
from contrail.plans.layers import FlightLayers
from contrail.plans.maintenance import INCREMENTAL_COLUMNS, FactMaintainer, carrier_history


def as_of_versions(history: DataFrame) -> DataFrame:
    """Each carrier version with the days on which it holds: from ``_from`` up to, not including, ``_to``.

    A version holds from the UTC day of its start. Of several that start on one day the last one holds.
    """
    day = F.to_date("valid_from")
    following = F.lead(day).over(Window.partitionBy("carrier_code").orderBy("valid_from"))
    return history.withColumns({"_from": day, "_to": following})


def carrier_version_scorecard(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Punctuality per carrier and version, each flight counted under the version of its own day.

    Flights older than their carrier's first version, or of a carrier without history, form a row without a
    version. Flights are summed up per carrier and day first, so the join by days sees few rows.
    """
    completed = ~F.col("is_cancelled")
    daily = fact.groupBy("carrier_code", "flight_date").agg(
        F.count(F.lit(1)).alias("_flights"),
        count_when(F.col("is_cancelled")).alias("_cancelled"),
        count_when(F.col("is_on_time")).alias("_on_time"),
        F.sum(F.when(completed, F.col("arr_delay_min"))).alias("_delay"),
        F.count(F.when(completed, F.col("arr_delay_min"))).alias("_known"),
    )
    versions = as_of_versions(history).select(
        F.col("carrier_code").alias("_code"), "valid_from", "carrier_name", "is_low_cost", "fleet_size", "_from", "_to")
    then = (F.col("carrier_code") == F.col("_code")) & (F.col("flight_date") >= F.col("_from")) & (
        F.col("_to").isNull() | (F.col("flight_date") < F.col("_to")))
    totals = daily.join(bounded_broadcast(versions), then, "left").groupBy(
        "carrier_code", "valid_from", "carrier_name", "is_low_cost", "fleet_size"
    ).agg(*[F.sum(c).alias(c) for c in ("_flights", "_cancelled", "_on_time", "_delay", "_known")])
    return totals.select(
        "carrier_code", "valid_from", "carrier_name", "is_low_cost", "fleet_size",
        F.col("_flights").alias("total_flights"), F.col("_cancelled").alias("cancelled_flights"),
        r2(F.lit(100.0) * safe_ratio(F.col("_on_time"), F.col("_flights") - F.col("_cancelled"))).alias("on_time_pct"),
        r2(safe_ratio(F.col("_delay"), F.col("_known"))).alias("avg_arr_delay_min"),
    )


def late_data_audit(kept: DataFrame, current: DataFrame) -> DataFrame:
    """Flights on which a maintained fact and a fresh one disagree, in any column of the maintained one.

    ``missing`` flights are only in the fresh one, ``surplus`` ones only in the maintained one, and
    ``outdated`` ones in both but not alike. Flights that agree give no row.
    """
    columns = [c for c in kept.columns if c != "flight_id"]
    k = kept.select("flight_id", F.struct(*columns).alias("_kept"))
    f = current.select("flight_id", F.struct(*columns).alias("_current"))
    here, there = F.col("_kept").isNotNull(), F.col("_current").isNotNull()
    alike: Column = reduce(Column.__and__, [F.col("_kept")[c].eqNullSafe(F.col("_current")[c]) for c in columns])
    issue = F.when(~here, "missing").when(~there, "surplus").when(~alike, "outdated")
    return k.join(f, "flight_id", "full").withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "flight_id", "issue",
        F.col("_kept.flight_date").alias("kept_flight_date"), F.col("_current.flight_date").alias("current_flight_date"),
        F.col("_kept.arr_delay_min").alias("kept_arr_delay_min"), F.col("_current.arr_delay_min").alias("current_arr_delay_min"),
    )


def carrier_version_scorecard_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    history = carrier_history(spark, layers.raw.carriers, layers.warehouse)
    return layers.warehouse.write(carrier_version_scorecard(layers.fact_flights, history), "carrier_version_scorecard")


def late_data_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    kept = FactMaintainer(layers.warehouse).run(layers.raw.flights, layers.stage_airports)
    return layers.warehouse.write(late_data_audit(kept.select(*INCREMENTAL_COLUMNS), layers.fact_flights), "late_data_audit")

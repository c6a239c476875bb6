"""The whole batch from monthly flight files: the files bring the flights, and also the airports and carriers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dedup import latest_by_key
from contrail.operators.kept_tables import KeptTables
from contrail.plans import ingest
from contrail.plans.gate import rebuild_tables
from contrail.plans.layers import FlightLayers
from contrail.plans.profiling import ontime_suite_checks
from contrail.plans.staging import stage_airports
from contrail.session import lasting_folder
from contrail.sources.tables import RAW_AIRPORTS, RAW_CARRIERS, RAW_FILES, RawLayer, newest_load, read_table

#: What makes two accepted lines the same flight.
FLIGHT_KEY = ["flight_date", "carrier_code", "flight_number", "origin", "scheduled_departure_min", "tail_number"]
SCORECARD = [
    "carrier_code", "total_flights", "cancelled_flights", "diverted_flights", "completion_factor_pct", "on_time_pct",
    "avg_dep_delay_min", "avg_arr_delay_min", "total_delay_minutes",
]


RECONCILED = "delivered_lines long, rejected_lines long, repeated_lines long, raw_rows long, without_airport long, staged_rows long"


def last_delivered(accepted: DataFrame) -> DataFrame:
    """One line per flight: the last one in the last file, by path, that has it."""
    return latest_by_key(accepted, FLIGHT_KEY, order_by="file_path", tie_break=["line_no"])


def file_reconciliation(parsed: DataFrame, raw_flights: DataFrame, staged_flights: DataFrame) -> DataFrame:
    """One row: delivered lines, and where those that are not among the staged flights went."""
    delivered, rejected = parsed.agg(F.count(F.lit(1)), F.count_if(~F.col("accepted"))).first()
    raw, staged = raw_flights.count(), staged_flights.count()
    row = (delivered, rejected, delivered - rejected - raw, raw, raw - staged, staged)
    return parsed.sparkSession.createDataFrame([row], RECONCILED).coalesce(1)


def monthly_files_batch(spark: SparkSession, lines: DataFrame, airport_lookup: DataFrame, carrier_lookup: DataFrame,
                        location: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Land the long-layout files among `lines` and rebuild every table at `location` from them; returns the carrier scorecard.

    Airports and carriers are those that the files name, enriched from the lookups. Every table is built anew and all
    are published together, so the batch can be repeated, and can follow one that had another source. Failed checks
    are reported and stop nothing.
    """
    lines = lines.where(F.col("file_path").contains(ingest.LONG_FOLDER))
    ingest.check_required(lines, ingest.LONG)
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    with KeptTables(spark, location).change() as change:
        parsed = change.replace(ingest.parse_layout(lines, ingest.LONG), "parsed_lines")
        change.replace(parsed.groupBy("file_path").agg(F.count_if(~F.col("accepted")).alias("rejected_lines")), "rejected_lines")
        accepted = parsed.where("accepted")
        landed = {
            "flights": (ingest.to_raw_flights(last_delivered(accepted), ingest.LONG), None),
            "airports": (ingest.derive_airports(accepted, airport_lookup, with_places=True), "derived"),
            "carriers": (ingest.derive_carriers(accepted, carrier_lookup), "derived"),
            "weather": (spark.createDataFrame([], ingest.WEATHER_SCHEMA), "none"),
        }
        raw = RawLayer(**{
            table: change.replace(ingest.with_lineage(rows, loaded_at, file), f"raw_{table}") for table, (rows, file) in landed.items()
        })
        change.replace(ontime_suite_checks(spark, raw.flights, raw.airports, raw.carriers).coalesce(1), "check_report")
        layers = FlightLayers(spark, raw=raw)
        rebuild_tables(layers, change)
        change.replace(file_reconciliation(parsed, raw.flights, layers.stage_flights), "reconciliation")
        change.note(source="monthly files")
    return layers.operational_kpis.select(*SCORECARD)


def monthly_files_batch_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The batch over delivered files, with places and carrier names from the master lists."""
    return monthly_files_batch(
        spark, read_table(spark, source_dir, RAW_FILES), stage_airports(read_table(spark, source_dir, RAW_AIRPORTS)),
        newest_load(read_table(spark, source_dir, RAW_CARRIERS)), lasting_folder(spark, "monthly-files"),
    )

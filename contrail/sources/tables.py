"""Readers for the landed raw tables.

The raw layer holds one Parquet dataset per table, as delivered plus the
load lineage columns ``_loaded_at``, ``_source_file`` and ``_batch_id``.
Readers only name the dataset; Catalyst prunes columns and pushes filters
into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_FLIGHTS = "flight_legs"
RAW_FILES = "ontime_files"
RAW_AIRPORTS = "airport_master"
RAW_CARRIERS = "carrier_master"
RAW_WEATHER = "weather_daily"
RAW_REQUESTS = "flight_requests"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def newest_load(df: DataFrame, loaded_at: str = "_loaded_at") -> DataFrame:
    """Rows of the newest load only (maximum load time).

    The maximum is a one-row aggregate joined back by broadcast, so no task
    ever holds more than its own share of the table.
    """
    newest = df.agg(F.max(loaded_at).alias("_newest"))
    return df.join(F.broadcast(newest), F.col(loaded_at) == F.col("_newest"), "left_semi")


@dataclass(frozen=True)
class RawLayer:
    """The four raw contract tables of one landing area."""

    flights: DataFrame
    airports: DataFrame
    carriers: DataFrame
    weather: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, base_dir: str) -> "RawLayer":
        return cls(
            flights=read_table(spark, base_dir, RAW_FLIGHTS),
            airports=read_table(spark, base_dir, RAW_AIRPORTS),
            carriers=read_table(spark, base_dir, RAW_CARRIERS),
            weather=read_table(spark, base_dir, RAW_WEATHER),
        )

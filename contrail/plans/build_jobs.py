"""Jobs that build the staged, star and mart tables from a landing folder.

Each job takes a session and the folder holding the raw tables, writes the
table it owns to a fresh warehouse folder under the cluster's checkpoint
root, and returns that written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.plans.layers import FlightLayers


def staged_airports_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("stage_airports")


def staged_carriers_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("stage_carriers")


def staged_weather_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("stage_weather")


def staged_flights_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("stage_flights")


def airline_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("dim_airline")


def airport_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("dim_airport")


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("dim_date")


def flight_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The flight fact, written partitioned by flight date for date pruning."""
    return FlightLayers(spark, source_dir).materialize("fact_flights", partition_by=["flight_date"], spread_by=["flight_id"])


def delay_cause_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("fact_flight_delays")


def carrier_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("operational_kpis")


def route_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("route_performance")


def daily_delay_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("delay_trends")


def cancellations_by_reason_and_carrier(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("cancellations")


def daily_operations_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return FlightLayers(spark, source_dir).materialize("daily_ops_summary")

"""Reporting marts over the flight fact.

All are grouped aggregates that Spark runs as partial (map-side) plus final
aggregation, so a hub or a dominant carrier is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions.columns import count_when, r2, round_to, safe_ratio
from contrail.operators.joins import bounded_broadcast


def total_cause_minutes() -> Column:
    """Sum of the five (zero-filled) cause columns of a fact row, as a long."""
    cols = ["carrier_delay_min", "weather_delay_min", "nas_delay_min", "security_delay_min", "late_aircraft_delay_min"]
    total = F.lit(0).cast("long")
    for c in cols:
        total = total + F.col(c).cast("long")
    return total


def _mean_completed(col: str) -> Column:
    """Mean over non-cancelled rows with a value."""
    return F.avg(F.when(~F.col("is_cancelled"), F.col(col)))


def operational_kpis(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per-carrier scorecard; facts without a matching carrier are left out."""
    carriers = bounded_broadcast(airlines.select("airline_key", "carrier_code", "carrier_name", "carrier_type"))
    joined = fact.drop("carrier_code").join(carriers, "airline_key", "inner")
    agg = joined.groupBy("carrier_code", "carrier_name", "carrier_type").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_when(F.col("is_cancelled")).alias("cancelled_flights"),
        count_when(F.col("is_diverted")).alias("diverted_flights"),
        count_when(F.col("is_on_time")).alias("_on_time"),
        _mean_completed("dep_delay_min").alias("_dep"),
        _mean_completed("arr_delay_min").alias("_arr"),
        F.sum(total_cause_minutes()).alias("total_delay_minutes"),
    )
    completed = F.col("total_flights") - F.col("cancelled_flights")
    return agg.select(
        "carrier_code",
        "carrier_name",
        "carrier_type",
        "total_flights",
        "cancelled_flights",
        "diverted_flights",
        r2(F.lit(100.0) * completed / F.col("total_flights")).alias("completion_factor_pct"),
        r2(F.lit(100.0) * safe_ratio(F.col("_on_time"), completed)).alias("on_time_pct"),
        r2("_dep").alias("avg_dep_delay_min"),
        r2("_arr").alias("avg_arr_delay_min"),
        "total_delay_minutes",
    )


def route_performance(fact: DataFrame, min_flights: int = 20) -> DataFrame:
    """Per directed route with at least ``min_flights`` flights."""
    agg = fact.groupBy("origin_airport", "dest_airport").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_when(F.col("is_cancelled")).alias("cancelled_flights"),
        count_when(F.col("is_on_time")).alias("_on_time"),
        _mean_completed("dep_delay_min").alias("_dep"),
        _mean_completed("arr_delay_min").alias("_arr"),
        F.avg("distance_miles").alias("_dist"),
    )
    completed = F.col("total_flights") - F.col("cancelled_flights")
    return agg.where(F.col("total_flights") >= min_flights).select(
        "origin_airport",
        "dest_airport",
        F.concat_ws("-", "origin_airport", "dest_airport").alias("route"),
        "total_flights",
        "cancelled_flights",
        r2(F.lit(100.0) * F.col("cancelled_flights") / F.col("total_flights")).alias("cancellation_pct"),
        r2("_dep").alias("avg_dep_delay_min"),
        r2("_arr").alias("avg_arr_delay_min"),
        r2(F.lit(100.0) * safe_ratio(F.col("_on_time"), completed)).alias("on_time_pct"),
        round_to("_dist", 1).alias("avg_distance_miles"),
    )


def delay_trends(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Per flight day: volumes, delayed share of all flights, mean delay, cause minutes.

    Aggregating by ``date_key`` first and joining the calendar afterwards keeps
    the join to one row per day.
    """
    daily = fact.groupBy("date_key").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_when(F.col("is_delayed")).alias("delayed_flights"),
        count_when(F.col("is_cancelled")).alias("cancelled_flights"),
        _mean_completed("arr_delay_min").alias("_arr"),
        F.sum("weather_delay_min").cast("long").alias("total_weather_delay_min"),
        F.sum("carrier_delay_min").cast("long").alias("total_carrier_delay_min"),
        F.sum("nas_delay_min").cast("long").alias("total_nas_delay_min"),
        F.sum("late_aircraft_delay_min").cast("long").alias("total_late_aircraft_delay_min"),
    )
    cal = bounded_broadcast(
        dates.select("date_key", "date_day", "year", "month", "month_name", "day_name", "is_weekend")
    )
    joined = daily.join(cal, "date_key", "inner")
    return joined.select(
        "date_day",
        "year",
        "month",
        "month_name",
        "day_name",
        "is_weekend",
        "total_flights",
        "delayed_flights",
        "cancelled_flights",
        r2(F.lit(100.0) * F.col("delayed_flights") / F.col("total_flights")).alias("delayed_pct"),
        r2("_arr").alias("avg_arr_delay_min"),
        "total_weather_delay_min",
        "total_carrier_delay_min",
        "total_nas_delay_min",
        "total_late_aircraft_delay_min",
    )


def share_of_total(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = r2(100 * value / grand total of value).

    The grand total is a one-row aggregate cross-attached by broadcast, so no
    single partition has to see every row (a global window would).
    """
    total = df.agg(F.sum(value).alias("_grand"))
    return df.crossJoin(F.broadcast(total)).withColumn(
        name, r2(F.lit(100.0) * F.col(value) / F.col("_grand"))
    ).drop("_grand")


def cancellations_by_reason_carrier(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    carriers = bounded_broadcast(airlines.select("airline_key", "carrier_code", "carrier_name"))
    cancelled = fact.where(F.col("is_cancelled")).select("airline_key", "cancellation_reason")
    joined = cancelled.join(carriers, "airline_key", "inner")
    agg = joined.groupBy(
        F.coalesce("cancellation_reason", F.lit("Unknown")).alias("cancellation_reason"),
        "carrier_code",
        "carrier_name",
    ).agg(F.count(F.lit(1)).alias("cancelled_flights"))
    return share_of_total(agg, "cancelled_flights", "pct_of_all_cancellations")


def daily_ops_summary(fact: DataFrame) -> DataFrame:
    """Per flight date: flights, flights delayed at either end, rate, mean combined delay."""
    dep, arr = F.col("dep_delay_min"), F.col("arr_delay_min")
    agg = fact.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("total_flights"),
        count_when((dep >= 15) | (arr >= 15)).alias("delayed_flights"),
        F.avg((dep + arr).cast("double")).alias("avg_delay_min"),
    )
    return agg.select(
        "flight_date",
        "total_flights",
        "delayed_flights",
        (F.col("delayed_flights") / F.col("total_flights")).cast("double").alias("delay_rate"),
        "avg_delay_min",
    )

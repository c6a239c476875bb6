"""Star schema: carrier, airport and calendar dimensions; flight and cause facts.

Fact foreign keys are computed (MD5 of the code, yyyymmdd of the date), not
looked up, so building the fact needs no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import (
    DELAY_CAUSES,
    date_key,
    day_of_week_sun0,
    md5_key,
    region_of_state,
)
from contrail.plans.staging import CAUSE_COLUMNS

FACT_COLUMNS = [
    "flight_id", "date_key", "origin_airport_key", "dest_airport_key", "airline_key",
    "flight_date", "carrier_code", "flight_number", "tail_number", "origin_airport",
    "dest_airport", "scheduled_departure_ts", "distance_miles", "scheduled_air_time_min",
    "dep_delay_min", "arr_delay_min", "is_cancelled", "cancellation_code",
    "cancellation_reason", "is_diverted", "is_delayed", "is_on_time", "delay_bucket",
    *CAUSE_COLUMNS,
]


def dim_airline(staged_carriers: DataFrame) -> DataFrame:
    return staged_carriers.select(
        md5_key("carrier_code").alias("airline_key"),
        "carrier_code",
        "carrier_name",
        "is_low_cost",
        "fleet_size",
        "founded_year",
        F.when(F.col("is_low_cost"), "Low-Cost Carrier")
        .otherwise("Legacy/Network Carrier")
        .alias("carrier_type"),
    )


def dim_airport(staged_airports: DataFrame) -> DataFrame:
    return staged_airports.select(
        md5_key("airport_code").alias("airport_key"),
        "airport_code",
        "airport_name",
        "city",
        "state",
        "latitude",
        "longitude",
        "tz_offset",
        "hub_weight",
        F.coalesce(F.col("hub_weight") >= 7, F.lit(False)).alias("is_major_hub"),
        region_of_state("state").alias("region"),
    )


def dim_date(staged_flights: DataFrame) -> DataFrame:
    """Every day from the first to the last flight date, gap days included.

    The span is a one-row aggregate expanded with ``sequence``; its size is the
    number of calendar days, not the number of flights.
    """
    bounds = staged_flights.agg(F.min("flight_date").alias("lo"), F.max("flight_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("date_day")
    )
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame) -> DataFrame:
    d = F.col("date_day")
    dow = day_of_week_sun0(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear(d).alias("week_of_year"),
    )


def fact_flights(staged_flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged flights with computed foreign keys and zero-filled cause minutes.

    ``keep`` names extra input columns carried through at the end.
    """
    return staged_flights.select(
        "flight_id",
        date_key("flight_date").alias("date_key"),
        md5_key("origin_airport").alias("origin_airport_key"),
        md5_key("dest_airport").alias("dest_airport_key"),
        md5_key("carrier_code").alias("airline_key"),
        *[c for c in FACT_COLUMNS[5:] if c not in CAUSE_COLUMNS],
        *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in CAUSE_COLUMNS],
        *keep,
    )


def fact_flight_delays(fact: DataFrame) -> DataFrame:
    """One row per delayed, non-cancelled flight and cause with positive minutes.

    A single scan unpivoted with ``stack``, instead of five unioned scans.
    """
    delayed = fact.where(F.col("is_delayed") & ~F.col("is_cancelled"))
    pairs = ", ".join(f"'{label}', {col}" for label, col in DELAY_CAUSES)
    long = delayed.selectExpr(
        "flight_id",
        "date_key",
        "airline_key",
        "origin_airport_key",
        "dest_airport_key",
        f"stack({len(DELAY_CAUSES)}, {pairs}) as (delay_cause, delay_minutes)",
    )
    return long.where(F.col("delay_minutes") > 0)

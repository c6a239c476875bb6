"""Staging: typed, normalized, de-duplicated versions of the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.columns import (
    CANCELLATION_REASONS,
    blank_to_null,
    delay_bucket,
    minutes_after_midnight,
    norm_code,
    null_sentinel,
    title_case,
)
from contrail.operators.dedup import latest_by_key
from contrail.operators.joins import key_set, semi_join_known
from contrail.sources.tables import newest_load

CAUSE_COLUMNS = [
    "carrier_delay_min",
    "weather_delay_min",
    "nas_delay_min",
    "security_delay_min",
    "late_aircraft_delay_min",
]

STAGE_FLIGHT_COLUMNS = [
    "flight_id", "flight_date", "carrier_code", "flight_number", "tail_number",
    "origin_airport", "dest_airport", "scheduled_departure_min", "scheduled_departure_ts",
    "distance_miles", "scheduled_air_time_min", "dep_delay_min", "arr_delay_min",
    "is_cancelled", "cancellation_code", "is_diverted", *CAUSE_COLUMNS,
    "cancellation_reason", "is_delayed", "is_on_time", "delay_bucket",
]


def stage_airports(raw_airports: DataFrame) -> DataFrame:
    """Newest listing per normalized code, with cleaned text and typed numbers."""
    normalized = raw_airports.withColumn("airport_code", norm_code("airport_code"))
    newest = latest_by_key(
        normalized, ["airport_code"], tie_break=["_source_file", "airport_name", "city"]
    )
    return newest.select(
        "airport_code",
        F.trim("airport_name").alias("airport_name"),
        title_case("city").alias("city"),
        F.upper(F.trim("state")).alias("state"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        F.col("tz_offset").cast("int").alias("tz_offset"),
        F.col("hub_weight").cast("int").alias("hub_weight"),
    )


def stage_carriers(raw_carriers: DataFrame) -> DataFrame:
    """The newest carrier load, with normalized code and name."""
    return newest_load(raw_carriers).select(
        norm_code("carrier_code").alias("carrier_code"),
        F.trim("carrier_name").alias("carrier_name"),
        F.col("is_low_cost").cast("boolean").alias("is_low_cost"),
        F.col("fleet_size").cast("int").alias("fleet_size"),
        F.col("founded_year").cast("int").alias("founded_year"),
    )


def stage_weather(raw_weather: DataFrame) -> DataFrame:
    """Typed daily weather; missing precipitation is flagged and zero-filled."""
    precip = F.col("precipitation_in").cast("double")
    return raw_weather.select(
        F.col("weather_date").cast("date").alias("weather_date"),
        norm_code("airport_code").alias("airport_code"),
        F.col("temperature_f").cast("double").alias("temperature_f"),
        precip.alias("precipitation_in"),
        precip.isNull().alias("is_precip_missing"),
        F.coalesce(precip, F.lit(0.0)).alias("precipitation_in_filled"),
        F.col("wind_speed_mph").cast("double").alias("wind_speed_mph"),
        F.col("visibility_mi").cast("double").alias("visibility_mi"),
        F.trim("conditions").alias("conditions"),
        (F.col("is_severe") != 0).alias("is_severe"),
    )


def reason_of_code(code) -> F.Column:
    """Cancellation reason of a (case-sensitive) code, NULL for anything else."""
    code = F.col(code) if isinstance(code, str) else code
    expr = None
    for letter, reason in CANCELLATION_REASONS:
        expr = F.when(code == letter, reason) if expr is None else expr.when(code == letter, reason)
    return expr


def clean_flight_columns(flights: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Normalized codes, sentinels removed, flags, reason and bucket (no de-duplication).

    ``keep`` names extra input columns carried through unchanged at the end.
    """
    is_cancelled = F.col("cancelled") != 0
    is_diverted = F.col("diverted") != 0
    cols = {
        "flight_id": F.col("flight_id"),
        "flight_date": F.col("flight_date"),
        "carrier_code": norm_code("carrier_code"),
        "flight_number": F.col("flight_number"),
        "tail_number": blank_to_null("tail_number"),
        "origin_airport": norm_code("origin"),
        "dest_airport": norm_code("dest"),
        "scheduled_departure_min": F.col("scheduled_departure_min"),
        "scheduled_departure_ts": minutes_after_midnight("flight_date", "scheduled_departure_min"),
        "distance_miles": F.col("distance_miles").cast("double"),
        "scheduled_air_time_min": F.col("scheduled_air_time_min"),
        "dep_delay_min": null_sentinel("dep_delay_min"),
        "arr_delay_min": null_sentinel("arr_delay_min"),
        "is_cancelled": is_cancelled,
        "cancellation_code": blank_to_null("cancellation_code"),
        "is_diverted": is_diverted,
        **{c: F.col(c) for c in CAUSE_COLUMNS},
    }
    out = flights.select(*[v.alias(k) for k, v in cols.items()], *keep)
    return out.select(
        *[F.col(k) for k in cols],
        reason_of_code("cancellation_code").alias("cancellation_reason"),
        (F.col("arr_delay_min") >= 15).alias("is_delayed"),
        F.when(F.col("is_cancelled") | F.col("is_diverted"), F.lit(False))
        .otherwise(F.coalesce(F.col("arr_delay_min") < 15, F.lit(False)))
        .alias("is_on_time"),
        delay_bucket("arr_delay_min").alias("delay_bucket"),
        *keep,
    )


def normalize_flights(raw_flights: DataFrame) -> DataFrame:
    """Newest version per flight_id, then cleaned columns.

    De-duplication comes first, so a newer version that is later filtered out
    never lets an older one stand in.
    """
    return clean_flight_columns(latest_by_key(raw_flights, ["flight_id"]))


def stage_flights(raw_flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """One trustworthy row per flight whose both ends are known airports."""
    known = key_set(staged_airports, "airport_code")
    flights = normalize_flights(raw_flights)
    flights = semi_join_known(flights, "origin_airport", known)
    flights = semi_join_known(flights, "dest_airport", known)
    return flights.select(*STAGE_FLIGHT_COLUMNS)

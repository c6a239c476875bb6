"""Reusable Column builders for flight data.

Every function returns a native Spark ``Column`` so Catalyst can fold,
push down and code-generate it; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "CANCELLATION_REASONS",
    "REGIONS",
    "DELAY_CAUSES",
    "norm_code",
    "blank_to_null",
    "r2",
    "round_to",
    "md5_key",
    "date_key",
    "hhmm_to_minutes",
    "minutes_after_midnight",
    "null_sentinel",
    "delay_bucket",
    "distance_bucket",
    "title_case",
    "region_of_state",
    "safe_ratio",
    "day_of_week_sun0",
    "count_when",
    "sum_when",
]

# Cancellation code to reason, as published by the US on-time statistics.
CANCELLATION_REASONS = [
    ("A", "Carrier"),
    ("B", "Weather"),
    ("C", "National Air System"),
    ("D", "Security"),
]

# US region per state code, used by the airport dimension; anything else is 'Other'.
REGIONS = [
    ("West", ["WA", "OR", "CA", "NV", "AZ", "HI"]),
    ("Mountain/Southwest", ["CO", "UT", "TX", "NM", "MT", "ID", "WY"]),
    ("Midwest", ["IL", "MN", "MI", "OH", "MO", "WI", "IN"]),
    ("Southeast", ["GA", "FL", "NC", "TN", "LA", "SC"]),
    ("Northeast", ["NY", "NJ", "MA", "PA", "MD", "DC", "VA"]),
]

# Delay cause label and the fact column holding its minutes.
DELAY_CAUSES = [
    ("Carrier", "carrier_delay_min"),
    ("Weather", "weather_delay_min"),
    ("NAS", "nas_delay_min"),
    ("Security", "security_delay_min"),
    ("Late Aircraft", "late_aircraft_delay_min"),
]


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def norm_code(col) -> Column:
    """Upper case with leading and trailing spaces removed."""
    return F.upper(F.trim(_c(col)))


def blank_to_null(col) -> Column:
    """Trim, then turn the empty string into NULL."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def round_to(col, digits: int) -> Column:
    """Round halves away from zero (Spark's HALF_UP on the decimal value)."""
    return F.round(_c(col), digits)


def r2(col) -> Column:
    return round_to(col, 2)


def md5_key(col) -> Column:
    """Lower-case hex MD5 of the UTF-8 text; NULL stays NULL."""
    return F.md5(_c(col).cast("string"))


def date_key(col) -> Column:
    """yyyymmdd of a date as an integer, computed without string formatting."""
    d = _c(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def hhmm_to_minutes(col) -> Column:
    """Clock time written HHMM (as a number) to minutes after midnight; 2400 gives 1440."""
    t = _c(col)
    return (F.floor(t / 100) * 60 + t % 100).cast("int")


def minutes_after_midnight(date_col, minutes_col) -> Column:
    """Local midnight of the date plus the minutes, as a timestamp without zone."""
    midnight = F.to_timestamp_ntz(F.date_format(_c(date_col), "yyyy-MM-dd"))
    return F.timestamp_add("MINUTE", _c(minutes_col), midnight)


def null_sentinel(col, sentinel: int = -9999) -> Column:
    """The 'not reported' sentinel becomes NULL; other values are kept."""
    return F.nullif(_c(col), F.lit(sentinel))


def delay_bucket(arr_delay) -> Column:
    a = _c(arr_delay)
    return (
        F.when(a.isNull(), "unknown")
        .when(a < 0, "early")
        .when(a < 15, "on_time")
        .when(a < 60, "minor_delay")
        .when(a < 180, "major_delay")
        .otherwise("severe_delay")
    )


def distance_bucket(distance) -> Column:
    d = _c(distance)
    return F.when(d < 500, "short").when(d < 1500, "medium").otherwise("long")


def title_case(col) -> Column:
    """Trim, lower-case, and capitalize the first letter and each letter after a space."""
    return F.initcap(F.lower(F.trim(_c(col))))


def region_of_state(state) -> Column:
    s = _c(state)
    expr = None
    for region, states in REGIONS:
        cond = s.isin(states)
        expr = F.when(cond, region) if expr is None else expr.when(cond, region)
    return expr.otherwise("Other")


def safe_ratio(num, den) -> Column:
    """num / den as a double, NULL when the denominator is zero or NULL."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))


def day_of_week_sun0(col) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(_c(col)) - 1).cast("int")


def count_when(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def sum_when(cond: Column, value) -> Column:
    return F.sum(F.when(cond, _c(value)))

"""Injected defect counts stay within the stated tolerance and are repeatable."""

import math

from pyspark.sql import functions as F

from contrail.operators.dedup import latest_by_key
from contrail.plans.operations import DEFECT_RATES, WEATHER_NULL_PRECIP_RATE, inject_flight_defects
from contrail.sources.tables import read_table


def _within(count, p, n):
    return abs(count - p * n) <= 4 * math.sqrt(n * p * (1 - p)) + 1


def test_defect_rates_and_repeatability(spark, sf_mid):
    flights = read_table(spark, sf_mid, "flight_legs")
    weather = read_table(spark, sf_mid, "weather_daily")
    clean = latest_by_key(flights, ["flight_id"])
    out, w = inject_flight_defects(flights, weather, seed=42)
    n = clean.count()
    base = clean.select("flight_id", F.col("tail_number").alias("t0"), F.col("dep_delay_min").alias("d0"), F.col("dest").alias("z0"))
    once = out.dropDuplicates(["flight_id"]).join(base, "flight_id")
    new_tail = once.where(F.col("tail_number").isNull() & F.col("t0").isNotNull()).count()
    new_dep = once.where((F.col("dep_delay_min") == -9999) & ~F.col("d0").eqNullSafe(-9999)).count()
    new_dest = once.where((F.col("dest") == "ZZZ") & ~F.col("z0").eqNullSafe("ZZZ")).count()
    dupes = out.count() - n
    assert _within(new_tail, DEFECT_RATES["null_tail"], n), new_tail
    assert _within(new_dep, DEFECT_RATES["sentinel_dep_delay"], n), new_dep
    assert _within(new_dest, DEFECT_RATES["unknown_dest"], n), new_dest
    assert _within(dupes, DEFECT_RATES["duplicate"], n), dupes
    nw = weather.count()
    new_null = w.where(F.col("precipitation_in").isNull()).count() - weather.where(F.col("precipitation_in").isNull()).count()
    assert _within(new_null, WEATHER_NULL_PRECIP_RATE, nw), new_null
    again, _ = inject_flight_defects(flights, weather, seed=42)
    assert again.exceptAll(out).count() == 0 and out.exceptAll(again).count() == 0

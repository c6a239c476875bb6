"""Boundary cases of the marts and dimensions on small frames built here."""

import datetime as dt

from pyspark.sql import functions as F

from contrail.plans import marts, reports, star
from contrail.plans.staging import CAUSE_COLUMNS

FACT_SCHEMA = (
    "flight_id long, date_key int, origin_airport_key string, dest_airport_key string, airline_key string, "
    "flight_date date, carrier_code string, origin_airport string, dest_airport string, distance_miles double, "
    "dep_delay_min int, arr_delay_min int, is_cancelled boolean, cancellation_reason string, is_diverted boolean, "
    "is_delayed boolean, is_on_time boolean, delay_bucket string, "
    + ", ".join(f"{c} int" for c in CAUSE_COLUMNS)
)


def _fact(spark, rows):
    full = []
    for i, (carrier, origin, dest, cancelled, arr) in enumerate(rows):
        on_time = (not cancelled) and arr is not None and arr < 15
        full.append((i, 20240201, f"k{origin}", f"k{dest}", f"a{carrier}", dt.date(2024, 2, 1), carrier, origin, dest,
                     500.0, 0 if not cancelled else None, arr, cancelled, "Weather" if cancelled else None, False,
                     None if arr is None else arr >= 15, on_time, "on_time", 0, 0, 0, 0, 0))
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_all_cancelled_carrier_has_null_on_time(spark):
    fact = _fact(spark, [("AA", "X", "Y", True, None), ("AA", "X", "Y", True, None)])
    airlines = spark.createDataFrame([("aAA", "AA", "Alpha", "Legacy/Network Carrier")],
                                     "airline_key string, carrier_code string, carrier_name string, carrier_type string")
    row = marts.operational_kpis(fact, airlines).collect()[0]
    assert row["on_time_pct"] is None and row["completion_factor_pct"] == 0.0
    assert row["avg_dep_delay_min"] is None


def test_route_floor_19_and_20(spark):
    rows = [("AA", "X", "Y", False, 5)] * 19 + [("AA", "Y", "X", False, 5)] * 20
    got = {r["route"]: r["total_flights"] for r in marts.route_performance(_fact(spark, rows)).collect()}
    assert got == {"Y-X": 20}


def test_calendar_gaps_leap_day_and_iso_week(spark):
    days = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),), (dt.date(2024, 12, 30),)], "flight_date date")
    cal = {r["date_day"]: r for r in star.dim_date(days).collect()}
    assert len(cal) == (dt.date(2024, 12, 30) - dt.date(2024, 2, 27)).days + 1
    assert dt.date(2024, 2, 29) in cal
    d = cal[dt.date(2024, 12, 30)]
    assert d["week_of_year"] == 1 and d["day_name"] == "Monday" and d["day_of_week"] == 1 and d["date_key"] == 20241230
    sunday = cal[dt.date(2024, 3, 3)]
    assert sunday["day_of_week"] == 0 and sunday["is_weekend"]


def test_calendar_of_empty_input(spark):
    empty = spark.createDataFrame([], "flight_date date")
    assert star.dim_date(empty).count() == 0


def test_network_overview_weightings(spark):
    kpis = spark.createDataFrame(
        [(100, 10, 5, 80.0, 10.0), (50, 0, 0, None, 20.0), (0, 0, 0, None, None)],
        "total_flights long, cancelled_flights long, diverted_flights long, on_time_pct double, avg_arr_delay_min double",
    )
    total = reports.network_overview(kpis, "total").collect()[0]
    assert total["total_flights"] == 150 and total["cancellation_pct"] == 100.0 * 10 / 150
    assert total["on_time_pct"] == 80.0 * 100 / 150
    assert total["avg_arr_delay_min"] == (10.0 * 100 + 20.0 * 50) / 150
    done = reports.network_overview(kpis, "completed").collect()[0]
    assert done["on_time_pct"] == 80.0
    assert done["avg_arr_delay_min"] == (10.0 * 85 + 20.0 * 50) / 135


def test_flights_by_airport_dest_role_and_route_filter(spark):
    fact = _fact(spark, [("AA", "X", "Y", False, 5), ("AA", "X", "Z", False, 5), ("AA", "Z", "Y", True, None)])
    airports = spark.createDataFrame([("kY", "Y", "Why", "c", "s"), ("kZ", "Z", "Zed", "c", "s")],
                                     "airport_key string, airport_code string, airport_name string, city string, state string")
    got = {r["airport_code"]: (r["role"], r["flights"]) for r in reports.flights_by_airport(fact, airports, "dest").collect()}
    assert got == {"Y": ("dest", 2), "Z": ("dest", 1)}
    routes = marts.route_performance(fact, min_flights=1)
    assert {r["route"] for r in reports.route_filter(routes, origin="X", min_flights=1).collect()} == {"X-Y", "X-Z"}
    assert reports.route_filter(routes, origin="X", dest="Y", min_flights=2).count() == 0


def test_cause_unpivot_keeps_positive_minutes_only(spark):
    fact = _fact(spark, [("AA", "X", "Y", False, 30)]).withColumns({"carrier_delay_min": F.lit(10), "nas_delay_min": F.lit(0)})
    got = {(r["delay_cause"], r["delay_minutes"]) for r in star.fact_flight_delays(fact).collect()}
    assert got == {("Carrier", 10)}

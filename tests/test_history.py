"""Carriers as of a day, late data, the production gate and model monitoring on small frames made here."""

import datetime as dt

import pytest

from contrail.operators.kept_tables import KeptTables
from contrail.plans import gate, history

D = dt.date


def at(text):
    return dt.datetime.fromisoformat(text)


def test_flights_count_under_the_version_of_their_day(spark):
    versions = spark.createDataFrame(
        [("AA", at("2024-02-03T04:00"), "Old", False, 5), ("AA", at("2024-02-05T01:00"), "Brief", False, 5),
         ("AA", at("2024-02-05T09:00"), "New", None, 6), ("BB", at("2024-02-01T00:00"), "Other", True, None)],
        "carrier_code string, valid_from timestamp, carrier_name string, is_low_cost boolean, fleet_size int")
    flights = [("AA", 2, False, 10), ("AA", 3, False, 20), ("AA", 4, True, None), ("AA", 5, False, None), ("AA", 9, False, 1),
               ("BB", 1, True, None), ("CC", 7, False, -3)]
    fact = spark.createDataFrame(
        [(c, D(2024, 2, d), x, not x and a is not None and a < 15, a) for c, d, x, a in flights],
        "carrier_code string, flight_date date, is_cancelled boolean, is_on_time boolean, arr_delay_min int")
    got = {(r["carrier_code"], r["carrier_name"]): tuple(r)[5:] for r in history.carrier_version_scorecard(fact, versions).collect()}
    assert got == {
        ("AA", None): (1, 0, 100.0, 10.0), ("AA", "Old"): (2, 1, 0.0, 20.0), ("AA", "New"): (2, 0, 50.0, 1.0),
        ("BB", "Other"): (1, 1, None, None), ("CC", None): (1, 0, 100.0, -3.0),
    }


def test_late_data_audit_tells_missing_surplus_and_outdated(spark):
    schema = "flight_id long, flight_date date, arr_delay_min int, extra string"
    kept = spark.createDataFrame([(1, D(2024, 2, 1), 5, None), (2, D(2024, 2, 1), None, "x"), (3, D(2024, 2, 2), 7, "x"), (4, D(2024, 2, 2), 7, None)], schema)
    now = spark.createDataFrame([(1, D(2024, 2, 1), 5, None), (2, D(2024, 2, 1), 9, "x"), (4, D(2024, 2, 2), 7, "y"), (5, D(2024, 2, 3), 0, None)], schema)
    got = {r["flight_id"]: (r["issue"], r["kept_arr_delay_min"], r["current_arr_delay_min"]) for r in history.late_data_audit(kept, now).collect()}
    assert got == {2: ("outdated", None, 9), 3: ("surplus", 7, None), 4: ("outdated", 7, 7), 5: ("missing", None, 0)}
    assert history.late_data_audit(now, now).isEmpty()


def test_a_closed_gate_leaves_every_table_as_it_was(spark, sf_small, tmp_path):
    location = f"{tmp_path}/gated"
    first = gate.gated_rebuild(spark, sf_small, location, strict=False)
    kept = KeptTables(spark, location)
    before = kept.newest()[1]["tables"]
    blocking = gate.gated_rebuild(spark, sf_small, location, strict=True)
    after = kept.newest()[1]["tables"]
    assert blocking.count() > 0 and sorted(first.collect()) == sorted(blocking.collect())
    assert all(before[name] == after[name] for name in gate.REBUILT) and kept.read("operational_kpis").count() > 0
    assert [tuple(r)[1:] for r in kept.read("run_log").orderBy("started_at").collect()] == [
        ("OK", False, blocking.count(), True), ("FAILED", True, blocking.count(), False)]

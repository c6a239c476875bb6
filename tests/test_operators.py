"""Operator tests on small frames built here, checked against brute force."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from contrail.operators.checks import Rule, run_rules
from contrail.operators.dedup import latest_by_key
from contrail.plans import features as fe
from contrail.plans import ingest as ig
from contrail.plans.quality import validation_sample
from contrail.plans.staging import clean_flight_columns


def _brute_auc_ap(s, y):
    pos = [a for a, b in zip(s, y) if b]
    neg = [a for a, b in zip(s, y) if not b]
    auc = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    ap, prev_r = 0.0, 0.0
    for t in sorted(set(s), reverse=True):
        tp = sum(1 for a, b in zip(s, y) if a >= t and b)
        fp = sum(1 for a, b in zip(s, y) if a >= t and not b)
        r = tp / len(pos)
        ap += (r - prev_r) * (tp / (tp + fp))
        prev_r = r
    return auc, ap


def test_check_mostly_boundary_and_blank_values(spark):
    rows = [(i, None if i < 1 else "x", "" if i == 2 else "A") for i in range(100)]
    df = spark.createDataFrame(rows, "k int, t string, c string")
    res = {r["rule_no"]: r for r in run_rules(spark, df, [
        Rule(1, "t", "not_null", "t", mostly=0.99),
        Rule(2, "t", "not_null", "t", mostly=0.995),
        Rule(3, "t", "in_set", "c", args={"values": ["A"]}),
        Rule(4, "t", "unique", "t"),
    ]).collect()}
    assert res[1]["success"] and res[1]["unexpected_count"] == 1
    assert not res[2]["success"]
    assert res[3]["unexpected_count"] == 1 and not res[3]["success"]
    assert res[4]["unexpected_count"] == 99


def test_csv_fields_by_header_name(spark):
    # Made-up delivery: two files with different column orders, a quoted comma, a cut line and a bad number.
    lines = [
        ("inbox/short/a.csv", 1, "FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,DISTANCE"),
        ("inbox/short/a.csv", 2, "2024-02-01,AA,10,ATL,LAX,730,5,-3,0,0,1946"),
        ("inbox/short/a.csv", 3, "2024-02-01,AA,11,ATL,LAX,2400,n/a,-3,0,0,1946"),
        ("inbox/short/a.csv", 4, "2024-02-01,AA,12,ATL"),
        ("inbox/short/a.csv", 5, ""),
        ("inbox/short/b b.csv", 1, 'DEST,ORIGIN,FL_DATE,OP_CARRIER,OP_CARRIER_FL_NUM,CRS_DEP_TIME,DEP_DELAY,ARR_DELAY,CANCELLED,DIVERTED,DISTANCE'),
        ("inbox/short/b b.csv", 2, '"LAX","ATL",2024-02-02,"DL",7,0005,,"",1,0,"1946"'),
    ]
    df = spark.createDataFrame(lines, "file_path string, line_no int, line string")
    parsed = ig.parse_layout(df, ig.SHORT).orderBy("file_path", "line_no").collect()
    assert [r["accepted"] for r in parsed] == [True, False, False, True]
    first, last = parsed[0], parsed[-1]
    assert first["scheduled_departure_min"] == 450 and first["dep_delay_min"] == 5
    assert last["origin"] == "ATL" and last["dest"] == "LAX" and last["scheduled_departure_min"] == 5
    assert last["dep_delay_min"] is None and last["arr_delay_min"] is None
    recount = {r["file_path"]: r for r in ig.file_line_recount(df).collect()}
    assert recount["inbox/short/a.csv"]["file_lines"] == 3 and recount["inbox/short/a.csv"]["rejected_lines"] == 2


def test_delay_buckets_and_flags(spark):
    arr = [None, -9999, -1, 0, 14, 15, 59, 60, 179, 180]
    rows = [(i, dt.date(2024, 2, 1), "aa ", 1, "", " atl", "lax", 450, 100.0, 60, 0, a, 0, "", 0, None, None, None, None, None)
            for i, a in enumerate(arr)]
    rows.append((99, dt.date(2024, 2, 1), "AA", 1, None, "ATL", "LAX", 1440, 100.0, 60, 0, -5, 0, None, 1, 0, 0, 0, 0, 0))
    rows.append((98, dt.date(2024, 2, 1), "AA", 1, None, "ATL", "LAX", 450, 100.0, 60, 0, 0, 1, " b", 0, 0, 0, 0, 0, 0))
    schema = ("flight_id long, flight_date date, carrier_code string, flight_number int, tail_number string, origin string, "
              "dest string, scheduled_departure_min int, distance_miles double, scheduled_air_time_min int, dep_delay_min int, "
              "arr_delay_min int, cancelled int, cancellation_code string, diverted int, carrier_delay_min int, "
              "weather_delay_min int, nas_delay_min int, security_delay_min int, late_aircraft_delay_min int")
    out = {r["flight_id"]: r for r in clean_flight_columns(spark.createDataFrame(rows, schema)).collect()}
    buckets = [out[i]["delay_bucket"] for i in range(len(arr))]
    assert buckets == ["unknown", "unknown", "early", "on_time", "on_time", "minor_delay", "minor_delay",
                       "major_delay", "major_delay", "severe_delay"]
    assert out[0]["is_delayed"] is None and out[5]["is_delayed"] is True and out[0]["is_on_time"] is False
    assert out[99]["is_on_time"] is False and out[99]["scheduled_departure_ts"] == dt.datetime(2024, 2, 2, 0, 0)
    assert out[98]["cancellation_reason"] is None and out[98]["delay_bucket"] == "on_time"
    assert out[0]["carrier_code"] == "AA" and out[0]["origin_airport"] == "ATL" and out[0]["tail_number"] is None


def test_trailing_window_bounds(spark):
    d = dt.date(2024, 3, 31)
    days = [d - dt.timedelta(days=k) for k in (31, 30, 1, 0)]
    rows = [(i, "R", day, 20) for i, day in enumerate(days)]
    df = spark.createDataFrame(rows, "flight_id long, carrier_code string, flight_date date, dep_delay_min int")
    got = {r["flight_date"]: r for r in fe.trailing_rate(df, ["carrier_code"]).collect()}
    assert got[d]["_flights"] == 2 and got[d]["_delayed"] == 2
    assert got[days[0]]["_flights"] == 0


def test_latest_by_key_null_group_and_ties(spark):
    rows = [(None, 1, "a"), (None, 2, "b"), (1, 5, "x"), (1, 5, "y"), (2, 1, "z")]
    df = spark.createDataFrame(rows, "k int, _loaded_at int, v string")
    got = {(r["k"], r["v"]) for r in latest_by_key(df, ["k"], tie_break=["v"]).collect()}
    assert got == {(None, "b"), (1, "y"), (2, "z")}


def test_validation_sample_exact_and_contained(spark):
    rows = [(i % 50, f"C{i % 7}") for i in range(3000)]
    df = spark.createDataFrame(rows, "flight_id long, carrier_code string")
    a = validation_sample(df, seed=3, size=500)
    b = validation_sample(df, seed=3, size=500)
    assert a.count() == 500
    assert a.exceptAll(df).count() == 0
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert validation_sample(df, seed=3, size=5000).count() == 3000

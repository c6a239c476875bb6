"""Request validation and request features on requests built here (made up for the test)."""

import datetime as dt

from contrail.plans.models import request_features, validate_requests

REQ_SCHEMA = "request_id long, requested_at timestamp, carrier_code string, origin string, dest string, flight_date string, dep_hour int"


def _requests(spark):
    t = dt.datetime(2025, 1, 20, 12, 0)
    return spark.createDataFrame([
        (1, t, "aa", "atl", "LAX", "2025-03-01", 9),
        (2, t, "ZZ", "ATL", "LAX", "2025-03-01", 9),
        (3, t, "AA", "ATL", "LAX", "2025-03-01", 99),
        (4, t, "AA", "ATL", "LAX", "2025-02-30", 9),
        (5, t, "AA", "ATL", "LAX", "01/03/2025", 9),
        (6, t, "A", "ATL", "LAX", "2025-03-01", 9),
        (7, t, "AA", "ATL", "ABCD", "2025-03-01", 9),
        (8, t, "AA", "ATL", "LAX", None, 9),
        (9, t, "AA", "ATL", "LAX", "2025-03-01", None),
        (10, t, " AA", "ATL", "ZZZ", "2025-03-02", 24),
        (11, t, "AA", "ATL", "ZZZ", "2025-03-02", 0),
    ], REQ_SCHEMA)


def _lookups(spark):
    carriers = spark.createDataFrame([("AA", "Legacy/Network Carrier", 0.2)],
                                     "carrier_code string, carrier_type string, carrier_delay_rate_30d double")
    routes = spark.createDataFrame([("ATL", "LAX", 0.3, 12, 1946.0)],
                                   "origin_airport string, dest_airport string, route_delay_rate_30d double, route_flights_30d long, distance_miles double")
    congestion = spark.createDataFrame([("ATL", 9, 7)], "origin_airport string, dep_hour int, scheduled_departures_hour int")
    return carriers, routes, congestion


def test_first_failing_check_wins(spark):
    carriers, _, _ = _lookups(spark)
    got = {r["request_id"]: r["reject_reason"] for r in validate_requests(_requests(spark), carriers).collect()}
    assert got == {1: None, 2: "unknown_carrier", 3: "dep_hour", 4: "flight_date", 5: "flight_date", 6: "carrier_code",
                   7: "dest", 8: "flight_date", 9: "dep_hour", 10: "dep_hour", 11: None}


def test_request_features_defaults(spark):
    carriers, routes, congestion = _lookups(spark)
    req = _requests(spark)
    feats = {r["request_id"]: r for r in request_features(req, validate_requests(req, carriers), routes, carriers, congestion).collect()}
    assert set(feats) == {1, 11}
    known, unknown = feats[1], feats[11]
    assert known["origin"] == "ATL" and known["carrier_code"] == "AA" and known["distance_miles"] == 1946.0
    assert known["scheduled_departures_hour"] == 7 and known["route_flights_30d"] == 12 and known["distance_bucket"] == "long"
    assert known["day_of_week"] == 6 and known["is_weekend"]
    assert unknown["distance_miles"] == 800.0 and unknown["route_delay_rate_30d"] == 0.0 and unknown["route_flights_30d"] == 0
    assert unknown["scheduled_departures_hour"] == 5 and unknown["distance_bucket"] == "medium" and unknown["day_of_week"] == 0

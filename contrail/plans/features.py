"""Leakage-safe flight features, split windows, stand-in score metrics and serving lookups.

Trailing rates aggregate flights to (key, day) first and then sum a range
window over the 30 calendar days before each day, so each window partition
holds one row per day of one route or carrier, however busy it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import distance_bucket, round_to
from contrail.operators import metrics
from contrail.operators.joins import bounded_broadcast
from contrail.plans.layers import FlightLayers
from contrail.plans.reports import origin_hour_departures

FEATURE_COLUMNS = [
    "flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport", "is_delayed_dep",
    "dep_hour", "day_of_week", "month", "is_weekend", "distance_miles", "distance_bucket", "carrier_type",
    "scheduled_departures_hour", "route_delay_rate_30d", "route_flights_30d", "carrier_delay_rate_30d",
]

DEFAULT_WINDOWS = {
    "train": (dt.date(2024, 2, 1), dt.date(2024, 5, 31)),
    "validation": (dt.date(2024, 6, 1), dt.date(2024, 6, 30)),
    "test": (dt.date(2025, 1, 1), dt.date(2025, 1, 31)),
}


def trailing_rate(departed: DataFrame, keys: list[str], days: int = 30) -> DataFrame:
    """Per key and flight day: flights and delayed departures over days [d-days, d-1]."""
    daily = departed.groupBy(*keys, "flight_date").agg(
        F.count(F.lit(1)).alias("_f"), F.count_if(F.col("dep_delay_min") >= 15).alias("_d")
    )
    w = Window.partitionBy(*keys).orderBy(F.unix_date("flight_date")).rangeBetween(-days, -1)
    return daily.select(
        *keys, "flight_date",
        F.coalesce(F.sum("_f").over(w), F.lit(0)).cast("long").alias("_flights"),
        F.coalesce(F.sum("_d").over(w), F.lit(0)).cast("long").alias("_delayed"),
    )


def _rate(delayed: str, flights: str):
    return F.when(F.col(flights) > 0, F.col(delayed) / F.col(flights)).otherwise(F.lit(0.0))


def flight_features(fact: DataFrame, dates: DataFrame, airlines: DataFrame) -> DataFrame:
    departed_fact = fact.where(~F.col("is_cancelled") & F.col("dep_delay_min").isNotNull())
    cal = bounded_broadcast(dates.select("date_key", "day_of_week", "month", "is_weekend"))
    car = bounded_broadcast(airlines.select("airline_key", "carrier_type"))
    departed = departed_fact.join(cal, "date_key", "inner").join(car, "airline_key", "inner")

    congestion = bounded_broadcast(origin_hour_departures(fact))
    route = bounded_broadcast(trailing_rate(departed, ["origin_airport", "dest_airport"]))
    carrier = bounded_broadcast(trailing_rate(departed, ["carrier_code"]))

    base = departed.select(
        "flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport",
        (F.col("dep_delay_min") >= 15).alias("is_delayed_dep"),
        F.hour("scheduled_departure_ts").alias("dep_hour"),
        "day_of_week", "month", "is_weekend", "distance_miles",
        distance_bucket("distance_miles").alias("distance_bucket"),
        "carrier_type",
    )
    joined = (
        base.join(congestion, ["origin_airport", "flight_date", "dep_hour"], "left")
        .join(route, ["origin_airport", "dest_airport", "flight_date"], "left")
        .join(carrier.select("carrier_code", "flight_date", F.col("_flights").alias("_cf"), F.col("_delayed").alias("_cd")),
              ["carrier_code", "flight_date"], "left")
    )
    return joined.select(
        "flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport", "is_delayed_dep",
        "dep_hour", "day_of_week", "month", "is_weekend", "distance_miles", "distance_bucket", "carrier_type",
        F.col("scheduled_departures_hour").cast("long").alias("scheduled_departures_hour"),
        _rate("_delayed", "_flights").alias("route_delay_rate_30d"),
        F.coalesce("_flights", F.lit(0)).cast("long").alias("route_flights_30d"),
        _rate("_cd", "_cf").alias("carrier_delay_rate_30d"),
    )


def split_of(windows: dict | None = None):
    windows = windows or DEFAULT_WINDOWS
    expr = None
    for name, (lo, hi) in windows.items():
        cond = F.col("flight_date").between(F.lit(lo), F.lit(hi))
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def model_splits(features: DataFrame, windows: dict | None = None) -> DataFrame:
    """Feature rows inside a window, labelled train, validation or test."""
    return features.select("flight_id", "flight_date", split_of(windows).alias("split")).where(
        F.col("split").isNotNull()
    )


def with_split(features: DataFrame, windows: dict | None = None) -> DataFrame:
    return features.withColumn("split", split_of(windows)).where(F.col("split").isNotNull())


def latest_day(features: DataFrame) -> DataFrame:
    """All rows on the maximum flight date (one-row aggregate, broadcast semi join)."""
    newest = features.agg(F.max("flight_date").alias("_d"))
    return features.join(F.broadcast(newest), F.col("flight_date") == F.col("_d"), "left_semi")


def route_lookup(features: DataFrame) -> DataFrame:
    """Per route: rate and volume of its latest day, median distance (one decimal)."""
    latest = features.groupBy("origin_airport", "dest_airport").agg(
        F.max_by(F.struct("route_delay_rate_30d", "route_flights_30d"), F.col("flight_date")).alias("l"),
        F.median("distance_miles").alias("_med"),
    )
    return latest.select(
        "origin_airport", "dest_airport", "l.route_delay_rate_30d", "l.route_flights_30d",
        round_to("_med", 1).alias("distance_miles"),
    )


def carrier_lookup(features: DataFrame) -> DataFrame:
    latest = features.groupBy("carrier_code").agg(
        F.min("carrier_type").alias("carrier_type"),
        F.max_by("carrier_delay_rate_30d", F.col("flight_date")).alias("carrier_delay_rate_30d"),
    )
    return latest


def congestion_lookup(features: DataFrame) -> DataFrame:
    """Per origin and hour: median congestion rounded half to even."""
    med = features.groupBy("origin_airport", "dep_hour").agg(F.median("scheduled_departures_hour").alias("_m"))
    return med.select("origin_airport", "dep_hour", F.bround("_m", 0).cast("int").alias("scheduled_departures_hour"))


# Stand-in score metrics (route_delay_rate_30d as the score) ----------------

STAND_IN_SCORE = "route_delay_rate_30d"
LABEL = "is_delayed_dep"


def f1_on_validation(split_features: DataFrame, score: str = STAND_IN_SCORE) -> DataFrame:
    return metrics.f1_threshold(split_features.where(F.col("split") == "validation"), score, LABEL)


def ranking_by_split(spark: SparkSession, split_features: DataFrame, score: str = STAND_IN_SCORE) -> DataFrame:
    parts = []
    for split in ("validation", "test"):
        m = metrics.ranking_metrics(split_features.where(F.col("split") == split), score, LABEL).collect()[0]
        parts.append((split, _r(m["auc"], 4), _r(m["avg_precision"], 4)))
    return spark.createDataFrame(parts, "split string, auc double, avg_precision double")


def _r(x, digits):
    return None if x is None else round(float(x) + 0.0, digits)


def pointwise_by_split(spark: SparkSession, split_features: DataFrame, threshold: float,
                       score: str = STAND_IN_SCORE) -> DataFrame:
    parts = []
    for split in ("validation", "test"):
        m = metrics.pointwise_metrics(split_features.where(F.col("split") == split), score, LABEL, threshold).collect()[0]
        parts.append((split, _r(m["brier"], 4), _r(m["precision_at_t"], 4), _r(m["recall_at_t"], 4),
                      _r(m["base_rate"], 4), int(m["n"]), _r(threshold, 4)))
    return spark.createDataFrame(
        parts, "split string, brier double, precision_at_t double, recall_at_t double, base_rate double, n long, threshold double"
    )


def top_decile_by_split(spark: SparkSession, split_features: DataFrame, score: str = STAND_IN_SCORE) -> DataFrame:
    parts = []
    for split in ("validation", "test"):
        m = metrics.top_fraction_precision(split_features.where(F.col("split") == split), score, LABEL, "flight_id").collect()[0]
        p = m["precision_top"]
        lift = None if p is None else p / max(m["base_rate"], 1e-9)
        parts.append((split, int(m["k"]), _r(p, 4), _r(lift, 2)))
    return spark.createDataFrame(parts, "split string, k long, precision_top double, lift double")


# Jobs -----------------------------------------------------------------------


class FeatureLayers(FlightLayers):
    """Flight layers plus the feature table."""

    @property
    def flight_features(self) -> DataFrame:
        if "flight_features" not in self.__dict__:
            # The fact feeds three size-checked aggregates and the main join: persist it once.
            if "fact_flights" not in self.__dict__:
                self.persist_work("fact_flights")
            self.__dict__["flight_features"] = flight_features(self.fact_flights, self.dim_date, self.dim_airline)
        return self.__dict__["flight_features"]



def feature_table(spark: SparkSession, source_dir: str) -> DataFrame:
    return FeatureLayers(spark, source_dir).materialize("flight_features")


def model_splits_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_splits(FeatureLayers(spark, source_dir).flight_features)


def _split_features(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FeatureLayers(spark, source_dir)
    return with_split(layers.materialize("flight_features"))


def f1_threshold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return f1_on_validation(_split_features(spark, source_dir))


def ranking_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return ranking_by_split(spark, _split_features(spark, source_dir))


def pointwise_metrics_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sf = _split_features(spark, source_dir)
    t = f1_on_validation(sf).collect()[0]["threshold"]
    return pointwise_by_split(spark, sf, t)


def top_decile_lift_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_decile_by_split(spark, _split_features(spark, source_dir))


def route_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FeatureLayers(spark, source_dir)
    return layers.warehouse.write(route_lookup(layers.flight_features), "lookups/route")


def carrier_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FeatureLayers(spark, source_dir)
    return layers.warehouse.write(carrier_lookup(layers.flight_features), "lookups/carrier")


def congestion_lookup_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FeatureLayers(spark, source_dir)
    return layers.warehouse.write(congestion_lookup(layers.flight_features), "lookups/congestion")


def latest_day_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = [c for c in FEATURE_COLUMNS if c not in ("is_delayed_dep", "month")]
    return latest_day(FeatureLayers(spark, source_dir).flight_features).select(*cols)


def recency_check(features: DataFrame, as_of: dt.date) -> DataFrame:
    newest = features.agg(F.max("flight_date").alias("newest_flight_date"))
    stale = F.col("newest_flight_date").isNull() | (F.col("newest_flight_date") < F.date_sub(F.lit(as_of), 1))
    return newest.select("newest_flight_date", stale.alias("stale"), F.lit("warn").alias("severity"))


def recency_check_job(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or dt.datetime.now(dt.timezone.utc).date()
    return recency_check(FeatureLayers(spark, source_dir).flight_features, as_of)

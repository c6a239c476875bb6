"""Check suites, reconciliation between layers, and profiling of the raw feed."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import norm_code
from contrail.operators.checks import Rule, run_rules, summarize
from contrail.operators.joins import bounded_broadcast, key_set
from contrail.plans.layers import FlightLayers
from contrail.sources.tables import newest_load

# ----------------------------------------------------------------------------
# Contract-layout suite (raw tables as landed).

FLIGHT_RULES = [
    Rule(1, "flights", "not_null", "flight_id"),
    Rule(2, "flights", "unique", "flight_id"),
    Rule(3, "flights", "not_null", "flight_date"),
    Rule(4, "flights", "not_null", "carrier_code"),
    Rule(5, "flights", "in_column", "origin"),
    Rule(6, "flights", "in_column", "dest"),
    Rule(7, "flights", "in_set", "cancelled", args={"values": [0, 1]}),
    Rule(8, "flights", "in_set", "cancellation_code", "warn", args={"values": ["A", "B", "C", "D"]}),
    Rule(9, "flights", "between", "dep_delay_min", args={"min": -120, "max": 1800}),
    Rule(10, "flights", "between", "arr_delay_min", "warn", args={"min": -120, "max": 1800}),
    Rule(11, "flights", "not_null", "tail_number", "warn", mostly=0.99),
    Rule(12, "flights", "row_count", None, "warn", args={"min": 1000, "max": 5_000_000}),
]

AIRPORT_RULES = [
    Rule(13, "airports", "not_null", "airport_code"),
    Rule(14, "airports", "unique", "airport_code"),
    Rule(15, "airports", "length_equal", "airport_code", args={"length": 3}),
    Rule(16, "airports", "between", "latitude", args={"min": -90, "max": 90}),
    Rule(17, "airports", "between", "longitude", args={"min": -180, "max": 180}),
]

CARRIER_RULES = [
    Rule(18, "carriers", "not_null", "carrier_code"),
    Rule(19, "carriers", "unique", "carrier_code"),
    Rule(20, "carriers", "not_null", "carrier_name"),
]

WEATHER_RULES = [
    Rule(21, "weather", "not_null", "weather_date"),
    Rule(22, "weather", "not_null", "airport_code"),
    Rule(23, "weather", "not_null", "precipitation_in", "warn", mostly=0.95),
    Rule(24, "weather", "between", "temperature_f", "warn", args={"min": -40, "max": 130}),
    Rule(25, "weather", "in_set", "is_severe", args={"values": [0, 1]}),
]


def raw_flight_checks(spark: SparkSession, layers: FlightLayers) -> DataFrame:
    codes = layers.stage_airports.select("airport_code")
    return run_rules(spark, layers.raw.flights, FLIGHT_RULES, {5: codes, 6: codes})


def raw_reference_checks(spark: SparkSession, layers: FlightLayers) -> DataFrame:
    parts = []
    for df, rules in (
        (layers.raw.airports, AIRPORT_RULES),
        (layers.current_carriers_raw, CARRIER_RULES),
        (layers.raw.weather, WEATHER_RULES),
    ):
        if df.limit(1).count() == 0:
            continue
        parts.append(run_rules(spark, df, rules))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_report(spark: SparkSession, layers: FlightLayers, write: bool = True) -> DataFrame:
    """Both suites together; written with its summary when ``write``."""
    rows = raw_flight_checks(spark, layers).unionByName(raw_reference_checks(spark, layers))
    if write:
        rows = layers.warehouse.write(rows, "validation_report/rules")
        layers.warehouse.write(summarize(rows), "validation_report/summary")
    return rows


# ----------------------------------------------------------------------------
# Reconciliation.

RECON_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("source_rows", T.LongType()),
    T.StructField("raw_rows", T.LongType()),
    T.StructField("load_fidelity", T.BooleanType()),
    T.StructField("duplicates_removed", T.LongType()),
    T.StructField("staging_rows", T.LongType()),
    T.StructField("matched_rows", T.LongType()),
    T.StructField("raw_only_rows", T.LongType()),
    T.StructField("staging_only_rows", T.LongType()),
    T.StructField("unexplained_rows", T.LongType()),
    T.StructField("status", T.StringType()),
])


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL key value (partial aggregation absorbs hot keys)."""
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))


def row_level_diff(raw: DataFrame, staged: DataFrame, key: str) -> DataFrame:
    """Per non-NULL key: rows on each side and its class."""
    r = key_counts(raw, key).withColumnRenamed("_n", "raw_rows")
    s = key_counts(staged, key).withColumnRenamed("_n", "staging_rows")
    joined = r.join(s, "_key", "full")
    raw_rows = F.coalesce("raw_rows", F.lit(0)).cast("long")
    staging_rows = F.coalesce("staging_rows", F.lit(0)).cast("long")
    cls = (
        F.when((raw_rows > 0) & (staging_rows > 0), "matched")
        .when(raw_rows > 0, "raw_only")
        .otherwise("staging_only")
    )
    return joined.select(
        F.col("_key").alias(key), raw_rows.alias("raw_rows"), staging_rows.alias("staging_rows"), cls.alias("class")
    )


def reconcile_table(source: str, raw: DataFrame, staged: DataFrame, key: str | None,
                    source_rows: int | None = None) -> tuple:
    """Counts, duplicates and the keyed diff of one table, in a single aggregation.

    Rows are counted per key on each side (NULL keys form their own group,
    which counts toward the totals but never matches), the two count tables
    are fully joined, and one aggregate yields every figure.
    """
    if key is None:
        counts = raw.agg(F.count(F.lit(1)).alias("r")).crossJoin(staged.agg(F.count(F.lit(1)).alias("s"))).collect()[0]
        raw_rows, staging_rows = int(counts["r"]), int(counts["s"])
        source_rows = raw_rows if source_rows is None else source_rows
        fidelity = source_rows == raw_rows
        ok = fidelity and staging_rows <= raw_rows
        return (source, source_rows, raw_rows, fidelity, 0, staging_rows, None, None, None, None,
                "RECONCILED" if ok else "FAIL")
    r = raw.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("rn"))
    s = staged.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("sn"))
    joined = r.join(s, r["_k"] == s["_k"], "full").select(
        F.coalesce(r["_k"], s["_k"]).alias("_k"), "rn", "sn")
    keyed = F.col("_k").isNotNull()
    t = joined.agg(
        F.coalesce(F.sum("rn"), F.lit(0)).alias("raw_rows"),
        F.coalesce(F.sum("sn"), F.lit(0)).alias("staging_rows"),
        F.count_if(keyed & F.col("rn").isNotNull()).alias("distinct"),
        F.coalesce(F.sum(F.when(keyed & F.col("rn").isNotNull() & F.col("sn").isNotNull(), F.col("rn") * F.col("sn"))), F.lit(0)).alias("m"),
        F.coalesce(F.sum(F.when(keyed & F.col("sn").isNull(), F.col("rn"))), F.lit(0)).alias("ro"),
        F.coalesce(F.sum(F.when(keyed & F.col("rn").isNull(), F.col("sn"))), F.lit(0)).alias("so"),
    ).collect()[0]
    raw_rows, staging_rows = int(t["raw_rows"]), int(t["staging_rows"])
    source_rows = raw_rows if source_rows is None else source_rows
    fidelity = source_rows == raw_rows
    duplicates = raw_rows - int(t["distinct"])
    matched, raw_only, staging_only = int(t["m"]), int(t["ro"]), int(t["so"])
    unexplained = max(raw_only - duplicates, 0)
    ok = fidelity and staging_only == 0 and unexplained == 0
    return (source, source_rows, raw_rows, fidelity, duplicates, staging_rows, matched, raw_only,
            staging_only, unexplained, "RECONCILED" if ok else "FAIL")


class ReconciliationFailed(RuntimeError):
    pass


def reconcile_layers(spark: SparkSession, layers: FlightLayers, write: bool = True, enforce: bool = False) -> DataFrame:
    if "stage_flights" not in layers.__dict__:
        layers.persist_work("stage_flights")
    rows = [
        reconcile_table("flights", layers.raw.flights, layers.stage_flights, "flight_id"),
        reconcile_table("airports", layers.raw.airports, layers.stage_airports, "airport_code"),
        reconcile_table("carriers", layers.current_carriers_raw, layers.stage_carriers, "carrier_code"),
        reconcile_table("weather", layers.raw.weather, layers.stage_weather, None),
    ]
    report = spark.createDataFrame(rows, RECON_SCHEMA)
    overall = "PASS" if all(r[-1] == "RECONCILED" for r in rows) else "FAIL"
    if write:
        report = layers.warehouse.write(report, "reconciliation/tables")
        layers.warehouse.write_json_record("reconciliation/overall", {"overall": overall})
    if enforce and overall != "PASS":
        raise ReconciliationFailed(f"reconciliation {overall}")
    return report


def lost_key_attribution(raw_flights: DataFrame, staged_flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Each raw flight key missing from staging, with the cleaning rule that removed it."""
    from contrail.operators.dedup import latest_by_key

    latest = latest_by_key(raw_flights.where(F.col("flight_id").isNotNull()), ["flight_id"])
    missing = latest.join(staged_flights.select("flight_id"), "flight_id", "left_anti")
    codes = key_set(staged_airports, "airport_code")
    o = codes.select(F.col("_known").alias("_ko"))
    d = codes.select(F.col("_known").alias("_kd"))
    judged = (
        missing.select("flight_id", norm_code("origin").alias("origin"), norm_code("dest").alias("dest"))
        .join(o, F.col("origin") == F.col("_ko"), "left")
        .join(d, F.col("dest") == F.col("_kd"), "left")
    )
    reason = (
        F.when(F.col("origin").isNull() | F.col("dest").isNull(), "null_airport")
        .when(F.col("_ko").isNull(), "unknown_origin")
        .when(F.col("_kd").isNull(), "unknown_dest")
        .otherwise("unexplained")
    )
    return judged.select("flight_id", reason.alias("reason"), "origin", "dest")


def key_duplicate_counts(spark: SparkSession, layers: FlightLayers) -> DataFrame:
    parts = []
    for name, df, key in (
        ("flight_legs", layers.raw.flights, "flight_id"),
        ("airport_master", layers.raw.airports, "airport_code"),
        ("carrier_master", layers.current_carriers_raw, "carrier_code"),
    ):
        per_key = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
        parts.append(per_key.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
            F.count_if(F.col("_k").isNotNull()).cast("long").alias("distinct_keys"),
            F.coalesce(F.sum(F.when(F.col("_k").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("duplicates", F.col("rows") - F.col("distinct_keys"))


def flight_id_collisions(raw_flights: DataFrame) -> DataFrame:
    """Flight ids carried by more than one distinct natural key (NULL parts equal)."""
    natural = F.struct(
        F.col("flight_date"), norm_code("carrier_code").alias("c"), F.col("flight_number"),
        norm_code("origin").alias("o"), F.col("scheduled_departure_min"),
    )
    per_key = raw_flights.groupBy("flight_id", natural.alias("_nk")).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_key.groupBy("flight_id").agg(
        F.count(F.lit(1)).alias("natural_keys"), F.sum("_n").cast("long").alias("rows")
    )
    return per_id.where(F.col("natural_keys") > 1)


def orphan_fact_keys(fact: DataFrame, dates: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """Fact rows whose non-NULL foreign key has no parent row."""
    parents = {
        "date_key": dates.select(F.col("date_key").alias("_p")),
        "origin_airport_key": airports.select(F.col("airport_key").alias("_p")),
        "dest_airport_key": airports.select(F.col("airport_key").alias("_p")),
        "airline_key": airlines.select(F.col("airline_key").alias("_p")),
    }
    out = None
    for col, parent in parents.items():
        p = bounded_broadcast(parent.distinct())
        orphans = fact.where(F.col(col).isNotNull()).join(p, F.col(col) == F.col("_p"), "left_anti").select(
            "flight_id", F.lit(col).alias("key_column"), F.col(col).cast("string").alias("key_value")
        )
        out = orphans if out is None else out.unionByName(orphans)
    return out


def assertion_rows(fact: DataFrame, routes: DataFrame, kpis: DataFrame) -> DataFrame:
    """Offending rows of the custom assertions; each passes when it returns none."""
    dist = fact.where(F.col("distance_miles").isNull() | (F.col("distance_miles") <= 0)).select(
        F.lit("positive_distance").alias("assertion"),
        F.col("flight_id").cast("string").alias("subject"),
        F.col("distance_miles").cast("double").alias("value"),
    )
    out_of_bounds = (F.col("on_time_pct") < 0) | (F.col("on_time_pct") > 100)
    r = routes.where(out_of_bounds).select(
        F.lit("on_time_bounds").alias("assertion"), F.col("route").alias("subject"), F.col("on_time_pct").alias("value")
    )
    k = kpis.where(out_of_bounds).select(
        F.lit("on_time_bounds").alias("assertion"), F.col("carrier_code").alias("subject"), F.col("on_time_pct").alias("value")
    )
    return dist.unionByName(r).unionByName(k)


def freshness_check(spark: SparkSession, layers: FlightLayers, as_of: dt.datetime,
                    warn_hours: float = 36, error_hours: float = 72) -> DataFrame:
    """Age of each source table's newest load; weather is exempt."""
    parts = []
    for name, df in (("flights", layers.raw.flights), ("airports", layers.raw.airports), ("carriers", layers.raw.carriers)):
        parts.append(df.agg(F.lit(name).alias("source_table"), F.max("_loaded_at").alias("newest_loaded_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    as_of_lit = F.lit(as_of).cast("timestamp")
    age = (F.unix_micros(as_of_lit) - F.unix_micros("newest_loaded_at")).cast("double") / F.lit(3.6e9)
    out = out.withColumn("age_hours", age)
    status = F.when(F.col("age_hours") > error_hours, "error").when(F.col("age_hours") > warn_hours, "warn").otherwise("pass")
    return out.withColumn("status", status)


# ----------------------------------------------------------------------------
# Profiling of the raw flight table and sampling for checks.


def profile_volume(raw_flights: DataFrame) -> DataFrame:
    """Rows per source file plus a total row (NULL file), via one rollup."""
    return raw_flights.rollup("_source_file").agg(F.count(F.lit(1)).alias("row_count"))


def validation_sample(raw_flights: DataFrame, seed: int = 42, size: int = 300_000) -> DataFrame:
    """Exactly ``min(N, size)`` rows, chosen by the lowest seeded hash.

    A seeded 64-bit hash of every column is uniform, so its lowest values are a
    uniform sample. A hash cut keeps an expected ``size * (1 + margin)`` rows
    (one counting pass); only those candidates are ordered for the exact cut,
    so no task sees more than a bounded multiple of ``size`` rows.
    """
    n = raw_flights.count()
    if n <= size:
        return raw_flights
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in raw_flights.columns])
    hashed = raw_flights.withColumn("_h", h)
    margin = 6.0 / math.sqrt(size)
    while True:
        frac = min(1.0, size / n * (1 + margin))
        cut = int(-(2 ** 63) + frac * (2 ** 64))
        candidates = hashed.where(F.col("_h") <= F.lit(cut)) if frac < 1.0 else hashed
        if frac >= 1.0 or candidates.count() >= size:
            break
        margin *= 2
    return candidates.orderBy("_h", *raw_flights.columns).limit(size).drop("_h")


# Jobs ---------------------------------------------------------------------


def raw_flight_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    rows = raw_flight_checks(spark, layers)
    return layers.warehouse.write(rows, "validation_report/flights")


def raw_reference_checks_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_reference_checks(spark, FlightLayers(spark, source_dir))


def validation_summary_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    validation_report(spark, layers, write=True)
    return layers.warehouse.read("validation_report/summary")


def reconcile_layers_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile_layers(spark, FlightLayers(spark, source_dir), write=True, enforce=False)


def row_level_diff_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return row_level_diff(layers.raw.flights, layers.stage_flights, "flight_id")


def key_duplicate_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return key_duplicate_counts(spark, FlightLayers(spark, source_dir))


def lost_key_attribution_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return lost_key_attribution(layers.raw.flights, layers.stage_flights, layers.stage_airports)


def flight_id_collisions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return flight_id_collisions(FlightLayers(spark, source_dir).raw.flights)


def orphan_fact_keys_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return orphan_fact_keys(layers.fact_flights, layers.dim_date, layers.dim_airport, layers.dim_airline)


def assertion_rows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return assertion_rows(layers.fact_flights, layers.route_performance, layers.operational_kpis)


def freshness_check_job(spark: SparkSession, source_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Freshness against ``as_of`` (default: now, UTC)."""
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    return freshness_check(spark, FlightLayers(spark, source_dir), as_of)


def profile_volume_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return profile_volume(FlightLayers(spark, source_dir).raw.flights)


def validation_sample_job(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    return validation_sample(FlightLayers(spark, source_dir).raw.flights, seed=seed)

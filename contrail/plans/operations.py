"""Operational jobs: landing, defect injection, model assertions, exports and the daily runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.operators.dedup import latest_by_key
from contrail.operators.joins import bounded_broadcast
from contrail.operators.storage import Warehouse
from contrail.plans import marts, models, quality, star
from contrail.plans.features import FeatureLayers, flight_features
from contrail.plans.ingest import AUDIT_SCHEMA, batch_id_of, with_lineage
from contrail.plans.layers import FlightLayers
from contrail.plans.maintenance import FactMaintainer
from contrail.session import new_run_folder
from contrail.sources.tables import RAW_AIRPORTS, RAW_CARRIERS, RAW_FLIGHTS, RAW_WEATHER, read_table

LINEAGE = ("_loaded_at", "_source_file", "_batch_id")


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)


# Landing contract-layout tables --------------------------------------------


class MissingInput(RuntimeError):
    pass


def land_table(spark: SparkSession, wh: Warehouse, delivered: DataFrame | None, table: str, source_file: str,
               loaded_at: dt.datetime) -> DataFrame:
    """Idempotent full replace of a raw table with lineage added, plus an appended audit row."""
    if delivered is None:
        raise MissingInput(f"no delivered input for {table}")
    landed = with_lineage(delivered, loaded_at, source_file)
    written = wh.write(landed, f"raw/{table}")
    extracted, loaded = delivered.count(), written.count()
    audit = spark.createDataFrame(
        [(batch_id_of(loaded_at), source_file, table, extracted, loaded, loaded_at,
          "OK" if extracted == loaded else "ROW_COUNT_MISMATCH")], AUDIT_SCHEMA)
    wh.write(audit, "raw/_ingestion_audit", mode="append")
    return written


def land_contract_tables(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None,
                         warehouse: Warehouse | None = None) -> dict[str, DataFrame]:
    """Land the four delivered tables (here the given tables without their lineage)."""
    wh = warehouse or Warehouse(spark, new_run_folder(spark, "landing"))
    loaded_at = loaded_at or _now()
    out = {}
    for table, name in (("flights", RAW_FLIGHTS), ("airports", RAW_AIRPORTS), ("carriers", RAW_CARRIERS), ("weather", RAW_WEATHER)):
        delivered = read_table(spark, source_dir, name).drop(*LINEAGE)
        out[table] = land_table(spark, wh, delivered, table, f"{table}.csv", loaded_at)
    return out


def land_contract_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    flights = land_contract_tables(spark, source_dir)["flights"]
    return flights.select("flight_id", "flight_date", "carrier_code", "origin", "dest", "dep_delay_min",
                          "arr_delay_min", "cancelled", *LINEAGE)


# Defect injection -------------------------------------------------------------

DEFECT_RATES = {"null_tail": 0.006, "sentinel_dep_delay": 0.002, "unknown_dest": 0.0015, "duplicate": 0.003}
WEATHER_NULL_PRECIP_RATE = 0.02


def seeded_uniform(seed: int, tag: str, *cols: Column) -> Column:
    """A uniform draw in [0, 1) from a seeded 64-bit hash of the key columns."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *cols)
    return h.bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))


def inject_flight_defects(flights: DataFrame, weather: DataFrame, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Corrupt the latest version of each flight and the weather rows at known, independent rates."""
    clean = latest_by_key(flights, ["flight_id"])
    fid = F.col("flight_id")
    pick = {k: seeded_uniform(seed, k, fid) < F.lit(p) for k, p in DEFECT_RATES.items()}
    corrupted = clean.withColumns({
        "tail_number": F.when(pick["null_tail"], F.lit(None).cast("string")).otherwise(F.col("tail_number")),
        "dep_delay_min": F.when(pick["sentinel_dep_delay"], F.lit(-9999)).otherwise(F.col("dep_delay_min")),
        "dest": F.when(pick["unknown_dest"], F.lit("ZZZ")).otherwise(F.col("dest")),
    })
    dupes = corrupted.where(pick["duplicate"])
    out_flights = corrupted.unionByName(dupes)
    wkey = [F.col("weather_date"), F.col("airport_code"), F.col("_loaded_at")]
    out_weather = weather.withColumn(
        "precipitation_in",
        F.when(seeded_uniform(seed, "null_precip", *wkey) < F.lit(WEATHER_NULL_PRECIP_RATE), F.lit(None).cast("double"))
        .otherwise(F.col("precipitation_in")),
    )
    return out_flights, out_weather


def inject_flight_defects_job(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    flights, weather = inject_flight_defects(layers.raw.flights, layers.raw.weather, seed)
    layers.warehouse.write(weather, "defects/weather")
    written = layers.warehouse.write(flights, "defects/flights")
    return written.select("flight_id", "flight_date", "tail_number", "origin", "dest", "dep_delay_min",
                          "arr_delay_min", "cancelled", "_loaded_at")


# Model assertions --------------------------------------------------------------

DELAY_BUCKETS = ["early", "on_time", "minor_delay", "major_delay", "severe_delay", "unknown"]
DELAY_CAUSE_NAMES = ["Carrier", "Weather", "NAS", "Security", "Late Aircraft"]
DISTANCE_BUCKETS = ["short", "medium", "long"]


def _one(model: str, column: str, test: str, failures: DataFrame) -> DataFrame:
    return failures.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                           F.col("failures").cast("long").alias("failures"))


def _unique(model: str, df: DataFrame, col: str) -> DataFrame:
    dup = df.where(F.col(col).isNotNull()).groupBy(col).count().where(F.col("count") > 1)
    return _one(model, col, "unique", dup.agg(F.count(F.lit(1)).alias("failures")))


def _not_null(model: str, df: DataFrame, cols: list[str]) -> list[DataFrame]:
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return [_one(model, c, "not_null", agg.select(F.col(c).alias("failures"))) for c in cols]


def _relationship(model: str, child: DataFrame, col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    keys = bounded_broadcast(parent.select(F.col(parent_col).alias("_p")).distinct())
    orphans = child.where(F.col(col).isNotNull()).join(keys, F.col(col) == F.col("_p"), "left_anti")
    return _one(model, col, "relationships", orphans.agg(F.count(F.lit(1)).alias("failures")))


def _accepted(model: str, df: DataFrame, col: str, values: list) -> DataFrame:
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(values)).select(col).distinct()
    return _one(model, col, "accepted_values", bad.agg(F.count(F.lit(1)).alias("failures")))


def _expression(model: str, df: DataFrame, col: str, predicate: Column) -> DataFrame:
    return _one(model, col, "expression", df.agg(F.count_if(~F.coalesce(predicate, F.lit(True))).alias("failures")))


def model_assertions(t: dict[str, DataFrame]) -> DataFrame:
    """One row per assertion with its failure count; ``passed`` when there are none."""
    parts: list[DataFrame] = []
    keyed = [
        ("stage_flights", "flight_id"), ("fact_flights", "flight_id"), ("flight_features", "flight_id"),
        ("stage_airports", "airport_code"), ("dim_airport", "airport_code"), ("stage_carriers", "carrier_code"),
        ("dim_airline", "carrier_code"), ("dim_airport", "airport_key"), ("dim_airline", "airline_key"),
        ("dim_date", "date_key"), ("daily_ops_summary", "flight_date"),
    ]
    not_null: dict[str, list[str]] = {}
    for model, col in keyed:
        parts.append(_unique(model, t[model], col))
        not_null.setdefault(model, []).append(col)
    for model, cols in (
        ("stage_flights", ["origin_airport", "dest_airport"]), ("stage_weather", ["airport_code"]),
        ("fact_flights", ["date_key"]),
        ("flight_features", ["is_delayed_dep", "dep_hour", "day_of_week", "month", "distance_miles", "scheduled_departures_hour"]),
        ("daily_ops_summary", ["delay_rate"]),
    ):
        not_null.setdefault(model, []).extend(cols)
    for model, cols in not_null.items():
        parts.extend(_not_null(model, t[model], cols))
    fact = t["fact_flights"]
    parts += [
        _relationship("fact_flights", fact, "date_key", t["dim_date"], "date_key"),
        _relationship("fact_flights", fact, "origin_airport_key", t["dim_airport"], "airport_key"),
        _relationship("fact_flights", fact, "dest_airport_key", t["dim_airport"], "airport_key"),
        _relationship("fact_flights", fact, "airline_key", t["dim_airline"], "airline_key"),
        _accepted("stage_flights", t["stage_flights"], "delay_bucket", DELAY_BUCKETS),
        _accepted("fact_flight_delays", t["fact_flight_delays"], "delay_cause", DELAY_CAUSE_NAMES),
        _accepted("flight_features", t["flight_features"], "dep_hour", list(range(24))),
        _accepted("flight_features", t["flight_features"], "distance_bucket", DISTANCE_BUCKETS),
    ]
    s = t["daily_ops_summary"]
    parts += [
        _expression("daily_ops_summary", s, "delay_rate", (F.col("delay_rate") >= 0) & (F.col("delay_rate") <= 1)),
        _expression("daily_ops_summary", s, "total_flights", F.col("total_flights") > 0),
        _expression("daily_ops_summary", s, "delayed_flights", F.col("delayed_flights") >= 0),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)


def assertion_inputs(layers: FeatureLayers) -> dict[str, DataFrame]:
    for name in ("stage_flights", "fact_flights", "flight_features"):
        layers.materialize(name)
    return {
        "stage_flights": layers.stage_flights, "fact_flights": layers.fact_flights,
        "flight_features": layers.flight_features, "stage_airports": layers.stage_airports,
        "dim_airport": layers.dim_airport, "stage_carriers": layers.stage_carriers, "dim_airline": layers.dim_airline,
        "dim_date": layers.dim_date, "daily_ops_summary": layers.daily_ops_summary,
        "stage_weather": layers.stage_weather, "fact_flight_delays": layers.fact_flight_delays,
    }


def model_assertions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return model_assertions(assertion_inputs(FeatureLayers(spark, source_dir)))


# Exports ------------------------------------------------------------------------

EXPORTED = [
    ("fact_flights", "fact_flights"), ("fact_flight_delays", "fact_flight_delays"), ("dim_airport", "dim_airport"),
    ("dim_airline", "dim_airline"), ("dim_date", "dim_date"), ("route_performance", "route_performance"),
    ("delay_trends", "delay_trends"), ("cancellations", "cancellations"), ("operational_kpis", "operational_kpis"),
]
PUBLIC = ["operational_kpis", "delay_trends", "route_performance", "cancellations", "dim_airport", "dim_airline"]


def export_marts(spark: SparkSession, layers: FlightLayers, target: Warehouse) -> DataFrame:
    layers.materialize("fact_flights")
    rows = []
    for table, attr in EXPORTED:
        written = target.write(getattr(layers, attr), f"exports/{table}")
        rows.append((table, written.count()))
    return spark.createDataFrame(rows, "table_name string, rows long")


def export_marts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return export_marts(spark, layers, layers.warehouse)


def public_extract(spark: SparkSession, layers: FlightLayers, target: Warehouse) -> DataFrame:
    fact = layers.materialize("fact_flights")
    for table in PUBLIC:
        target.write(getattr(layers, table), f"public/{table}", compression="zstd")
    prov = fact.agg(F.count(F.lit(1)).alias("flights"), F.min("flight_date").alias("first_date"),
                    F.max("flight_date").alias("last_date"))
    return target.write(prov, "public/_provenance")


def public_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return public_extract(spark, layers, layers.warehouse)


def _json_safe(df: DataFrame) -> DataFrame:
    """NaN and infinities become NULL so the JSON holds only finite numbers."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(F.isnan(c) | (F.abs(c) == float("inf")), F.lit(None).cast(f.dataType)).otherwise(c).alias(f.name)
        cols.append(c)
    return df.select(*cols)


def dashboard_datasets(spark: SparkSession, layers: FlightLayers, target: Warehouse) -> DataFrame:
    from contrail.plans.reports import cancellation_reason_shares

    fact = layers.materialize("fact_flights")
    datasets = {
        "kpis": layers.operational_kpis.orderBy(F.col("total_flights").desc(), "carrier_code"),
        "trends": layers.delay_trends.select(
            "date_day", "total_flights", "delayed_flights", "cancelled_flights", "delayed_pct", "avg_arr_delay_min",
            "total_weather_delay_min", "total_carrier_delay_min", "total_nas_delay_min", "total_late_aircraft_delay_min",
        ).orderBy("date_day"),
        "cancellations": cancellation_reason_shares(layers.cancellations).select("cancellation_reason", "cancelled_flights")
        .orderBy(F.col("cancelled_flights").desc(), "cancellation_reason"),
        "routes": layers.route_performance.where(F.col("total_flights") >= 20).orderBy(F.col("total_flights").desc(), "route"),
        "airports": layers.dim_airport.select("airport_code", "city", "state", "region", "is_major_hub").orderBy("airport_code"),
    }
    rows = []
    for name, df in datasets.items():
        _json_safe(df).write.mode("overwrite").option("dateFormat", "yyyy-MM-dd").json(target.path(f"dashboard/{name}"))
        rows.append((name, spark.read.json(target.path(f"dashboard/{name}")).count()))
    flights = fact.count()
    target.write_json_record("dashboard/meta", {"flights": flights})
    rows.append(("meta", flights))
    return spark.createDataFrame(rows, "dataset string, rows long")


def dashboard_datasets_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return dashboard_datasets(spark, layers, layers.warehouse)


# Daily runs ---------------------------------------------------------------------


class BatchFailed(RuntimeError):
    pass


def _batch_attempt(spark: SparkSession, layers: FeatureLayers, enforce: bool) -> tuple[DataFrame, list[str]]:
    wh = layers.warehouse
    problems: list[str] = []
    quality.validation_report(spark, layers, write=True)
    for name in ("stage_airports", "stage_carriers", "stage_weather", "stage_flights", "dim_airline", "dim_airport", "dim_date"):
        layers.materialize(name)
    maintainer = FactMaintainer(wh)
    fact = maintainer.run(layers.raw.flights, layers.stage_airports, with_summary=True)
    layers.__dict__["fact_flights"] = fact.select(*star.FACT_COLUMNS)
    layers.materialize("fact_flight_delays")
    for name in ("operational_kpis", "route_performance", "delay_trends", "cancellations"):
        layers.materialize(name)
    layers.__dict__["daily_ops_summary"] = maintainer.summary()
    layers.__dict__["flight_features"] = wh.write(
        flight_features(layers.fact_flights, layers.dim_date, layers.dim_airline), "flight_features")
    assertions = wh.write(model_assertions({
        "stage_flights": layers.stage_flights, "fact_flights": layers.fact_flights,
        "flight_features": layers.flight_features, "stage_airports": layers.stage_airports,
        "dim_airport": layers.dim_airport, "stage_carriers": layers.stage_carriers, "dim_airline": layers.dim_airline,
        "dim_date": layers.dim_date, "daily_ops_summary": layers.daily_ops_summary,
        "stage_weather": layers.stage_weather, "fact_flight_delays": layers.fact_flight_delays,
    }), "model_assertions")
    failing = [f"{r['model']}.{r['column_name']}:{r['test']}" for r in assertions.where(~F.col("passed")).collect()]
    if failing:
        problems.append("model assertions failed: " + ", ".join(failing))
        if enforce:
            raise BatchFailed(problems[-1])
    report = quality.reconcile_layers(spark, layers, write=True, enforce=False)
    overall = wh.read_json_record("reconciliation/overall")["overall"]
    if overall != "PASS":
        problems.append(f"reconciliation {overall}")
        if enforce:
            raise BatchFailed(problems[-1])
    return report, problems


def daily_batch_run(spark: SparkSession, source_dir: str, warehouse: Warehouse | None = None,
                    enforce: bool = True, retries: int = 1) -> DataFrame:
    """Check, stage, star schema, marts and reconciliation, with stop rules and one retry.

    With ``enforce`` a failing model assertion or a reconciliation other than
    PASS stops the attempt (earlier writes stay); otherwise every step runs
    and the problems are recorded in the run log.
    """
    wh = warehouse or Warehouse(spark, new_run_folder(spark, "daily-batch"))
    last_error: Exception | None = None
    for attempt in range(retries + 1):
        layers = FeatureLayers(spark, source_dir, wh)
        try:
            report, problems = _batch_attempt(spark, layers, enforce)
            wh.write_json_record("run_log/daily_batch", {"attempt": attempt + 1, "status": "FAILED" if problems else "OK",
                                                         "problems": problems})
            return report
        except BatchFailed as exc:
            last_error = exc
            wh.write_json_record("run_log/daily_batch", {"attempt": attempt + 1, "status": "FAILED", "problems": [str(exc)]})
    raise last_error


def daily_batch_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily batch with stop-rule outcomes recorded in its run log, returning the reconciliation."""
    return daily_batch_run(spark, source_dir, enforce=False)


def daily_scoring_run(spark: SparkSession, source_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Rebuild features, score the latest day, then refresh the daily summary unless scoring failed."""
    home = models.model_home(spark, source_dir)
    layers = FeatureLayers(spark, source_dir, home)
    layers.materialize("flight_features")
    failed = None
    try:
        predictions = models.score_latest_day(spark, source_dir, raise_on_alert=True)
    except models.HighRiskShareExceeded as exc:
        failed = str(exc)
        predictions = home.read("predictions_daily")
    if failed is None:
        maintainer = FactMaintainer(home)
        maintainer.run(layers.raw.flights, layers.stage_airports, with_summary=True)
    home.write_json_record("run_log/daily_scoring", {"status": "FAILED" if failed else "OK", "error": failed,
                                                     "summary_refreshed": failed is None})
    if failed and raise_on_failure:
        raise models.HighRiskShareExceeded(failed)
    return predictions


def daily_scoring_run_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_scoring_run(spark, source_dir, raise_on_failure=False)


# Source guard ---------------------------------------------------------------------


def refresh_modes(builds: DataFrame) -> DataFrame:
    """Replace or upsert per build: 'full' when asked or when the source differs from the last successful build.

    ``builds`` has build_no, source, full_refresh, succeeded. The marker (last
    successful source) only moves on success, so a failed build leaves it.
    """
    w = Window.orderBy("build_no").rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(F.col("succeeded"), F.col("source")), ignorenulls=True).over(w)
    with_prev = builds.withColumn("previous_source", prev)
    mode = F.when(
        F.col("full_refresh") | (F.col("previous_source").isNotNull() & (F.col("previous_source") != F.col("source"))),
        "full",
    ).otherwise("incremental")
    return with_prev.select(F.col("build_no").cast("int"), "source", "previous_source", mode.alias("mode"))


def run_builds(spark: SparkSession, builds: DataFrame, raw_by_source: dict[str, DataFrame], airports: DataFrame,
               warehouse: Warehouse) -> DataFrame:
    """Apply builds in order against one maintained fact; the source marker is written only after success."""
    decided = refresh_modes(builds).join(builds.select("build_no", "succeeded"), "build_no").orderBy("build_no").collect()
    maintainer = FactMaintainer(warehouse)
    for b in decided:
        if not b["succeeded"]:
            continue
        if b["mode"] == "full":
            maintainer.full_refresh()
        maintainer.run(raw_by_source[b["source"]], airports, with_summary=True)
        warehouse.write_json_record("source_marker", {"source": b["source"], "build_no": b["build_no"]})
    return refresh_modes(builds)

"""Departure-delay models: training, evaluation, registry, batch scoring and request serving.

Training runs on MLlib over the feature table; only coefficients, trees and
metric rows come back to the driver. Evaluation uses the exact distributed
metrics in ``contrail.operators.metrics``.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier, LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import day_of_week_sun0, distance_bucket
from contrail.operators import metrics
from contrail.operators.joins import bounded_broadcast
from contrail.operators.kept_tables import KeptTables
from contrail.operators.storage import Warehouse
from contrail.plans import features as fe
from contrail.session import checkpoint_root
from contrail.sources.tables import RAW_REQUESTS, read_table, table_path

LOGISTIC_FEATURES = ["dep_hour", "route_delay_rate_30d", "carrier_delay_rate_30d", "scheduled_departures_hour", "distance_miles"]
BOOSTED_NUMERIC = LOGISTIC_FEATURES + ["route_flights_30d", "day_of_week"]
BOOSTED_CATEGORICAL = ["distance_bucket", "carrier_type", "is_weekend"]
BOOSTED_FEATURES = BOOSTED_NUMERIC + BOOSTED_CATEGORICAL

# Boosting settings: learning rate and column sampling as the baseline model; the
# tree count is capped lower and validation loss stops it early (see the notes).
BOOSTED_SETTINGS = {"stepSize": 0.08, "maxDepth": 6, "featureSubsetStrategy": "0.8", "seed": 42,
                    "maxIter": 40, "validationTol": 0.0}

METRIC_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("auc", T.DoubleType()),
    T.StructField("avg_precision", T.DoubleType()),
    T.StructField("brier", T.DoubleType()),
    T.StructField("precision_at_t", T.DoubleType()),
    T.StructField("recall_at_t", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("precision_top", T.DoubleType()),
    T.StructField("lift", T.DoubleType()),
    T.StructField("base_rate", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("updated_at", T.TimestampType()),
])


def _r(x, d):
    return None if x is None else round(float(x), d)


# Logistic regression --------------------------------------------------------


def standardization(train: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    """Training mean and population standard deviation of each feature (one aggregate)."""
    row = train.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).collect()[0]
    return {c: (float(row[f"m_{c}"] or 0.0), float(row[f"s_{c}"] or 0.0)) for c in cols}


def standardized(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """z-scores by training statistics; a NULL feature takes the training mean (z = 0)."""
    cols = [
        F.coalesce(
            F.when(F.lit(s) > 0, (F.col(c).cast("double") - F.lit(m)) / F.lit(s)).otherwise(F.lit(0.0)), F.lit(0.0)
        ).alias(f"z_{c}")
        for c, (m, s) in stats.items()
    ]
    return df.select("*", *cols)


def fit_logistic(train: DataFrame) -> tuple[LogisticRegressionModel, dict]:
    """Minimize 0.5*|w|^2 + sum of log-loss over standardized features (intercept unpenalized).

    MLlib minimizes mean log-loss + regParam/2*|w|^2, so regParam = 1/n is the
    same optimum.
    """
    stats = standardization(train, LOGISTIC_FEATURES)
    n = train.count()
    z = standardized(dealt_for_training(train), stats)
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in LOGISTIC_FEATURES], outputCol="features").transform(z)
    lr = LogisticRegression(
        featuresCol="features", labelCol="label", regParam=1.0 / max(n, 1), elasticNetParam=0.0,
        standardization=False, fitIntercept=True, maxIter=300, tol=1e-10,
    )
    model = lr.fit(assembled.withColumn("label", F.col(fe.LABEL).cast("double")))
    return model, stats


def logistic_scores(model: LogisticRegressionModel, stats: dict, df: DataFrame) -> DataFrame:
    z = standardized(df, stats)
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in LOGISTIC_FEATURES], outputCol="features").transform(z)
    return model.transform(assembled).withColumn("p", vector_to_array("probability")[1])


def coefficient_table(spark: SparkSession, model: LogisticRegressionModel, stats: dict) -> DataFrame:
    rows = [(c, stats[c][0], stats[c][1], float(w)) for c, w in zip(LOGISTIC_FEATURES, model.coefficients)]
    rows.append(("(intercept)", None, None, float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, mean double, std double, coefficient double")


# Boosted trees ---------------------------------------------------------------


def boosted_pipeline(settings: dict | None = None) -> Pipeline:
    settings = {**BOOSTED_SETTINGS, **(settings or {})}
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="alphabetAsc")
        for c in ("distance_bucket", "carrier_type")
    ]
    assembler = VectorAssembler(
        inputCols=BOOSTED_NUMERIC + ["distance_bucket_idx", "carrier_type_idx", "is_weekend_num"],
        outputCol="features", handleInvalid="keep",
    )
    gbt = GBTClassifier(featuresCol="features", labelCol="label", validationIndicatorCol="is_validation", **settings)
    return Pipeline(stages=[*indexers, assembler, gbt])


# Rows that one training task holds at most. They are kept unpacked in memory and read again for every level of
# every tree, where a compressed file of usual size would unpack to gigabytes.
TRAINING_ROWS_PER_TASK = 250_000


def dealt_for_training(rows: DataFrame) -> DataFrame:
    """``rows`` in partitions of about ``TRAINING_ROWS_PER_TASK``; fewer rows than that stay as they are."""
    tasks = -(-rows.count() // TRAINING_ROWS_PER_TASK)
    return rows.repartition(tasks, "flight_id") if tasks > 1 else rows


# Stand-in for a missing numeric feature; every real feature value is non-negative.
MISSING_FEATURE = -1.0


def boosted_input(df: DataFrame) -> DataFrame:
    """Model inputs: NULL numbers become ``MISSING_FEATURE`` so trees can split them off."""
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(MISSING_FEATURE)) for c in BOOSTED_NUMERIC}
    filled["is_weekend_num"] = F.coalesce(F.col("is_weekend").cast("double"), F.lit(MISSING_FEATURE))
    filled["label"] = F.col(fe.LABEL).cast("double")
    return df.withColumns(filled)


def fit_boosted(split_features: DataFrame, settings: dict | None = None) -> PipelineModel:
    rows = boosted_input(split_features.where(F.col("split").isin("train", "validation"))).withColumn(
        "is_validation", F.col("split") == "validation"
    )
    inputs = dealt_for_training(rows.select("flight_id", *BOOSTED_FEATURES, "is_weekend_num", "label", "is_validation"))
    inputs.persist(StorageLevel.DISK_ONLY)  # the fit reads them several times
    try:
        return boosted_pipeline(settings).fit(inputs)
    finally:
        inputs.unpersist()


def boosted_scores(model: PipelineModel, df: DataFrame) -> DataFrame:
    return model.transform(boosted_input(df)).withColumn("p", vector_to_array("probability")[1])


def feature_importance(spark: SparkSession, model: PipelineModel) -> DataFrame:
    gbt: GBTClassificationModel = model.stages[-1]
    names = BOOSTED_NUMERIC + ["distance_bucket", "carrier_type", "is_weekend"]
    imp = gbt.featureImportances.toArray().tolist()
    ordered = sorted(zip(names, imp), key=lambda t: (-t[1], t[0]))
    rows = [(n, float(v), i + 1) for i, (n, v) in enumerate(ordered)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


# Evaluation ------------------------------------------------------------------


def evaluate(scored: DataFrame, model_name: str, threshold: float, now: dt.datetime) -> list[tuple]:
    """Registry rows (validation, test) for a scored split table (column ``p``)."""
    out = []
    for split in ("validation", "test"):
        part = scored.where(F.col("split") == split)
        rk = metrics.ranking_metrics(part, "p", fe.LABEL).collect()[0]
        pw = metrics.pointwise_metrics(part, "p", fe.LABEL, threshold).collect()[0]
        top = metrics.top_fraction_precision(part, "p", fe.LABEL, "flight_id").collect()[0]
        p_top = top["precision_top"]
        lift = None if p_top is None else p_top / max(top["base_rate"], 1e-9)
        out.append((model_name, split, _r(rk["auc"], 4), _r(rk["avg_precision"], 4), _r(pw["brier"], 4),
                    _r(pw["precision_at_t"], 4), _r(pw["recall_at_t"], 4), _r(threshold, 4), _r(p_top, 4),
                    _r(lift, 2), _r(pw["base_rate"], 4), int(pw["n"]), now))
    return out


def kept_scores(home: Warehouse, scored: DataFrame, name: str) -> DataFrame:
    """Scores written once, so that no metric computes them again."""
    return home.write(scored.select("flight_id", "split", fe.LABEL, "p"), name)


class ModelStore:
    """Models, metrics registry and lookups kept in one warehouse folder."""

    def __init__(self, warehouse: Warehouse):
        self.wh = warehouse
        self.kept = KeptTables(warehouse.spark, warehouse.path("registry"))

    def update_registry(self, rows: list[tuple]) -> DataFrame:
        """Replace one model's rows and keep the others."""
        new = self.wh.spark.createDataFrame(rows, METRIC_SCHEMA)
        with self.kept.change() as change:
            current = change.read("metrics")
            if current is not None:
                new = current.where(~F.col("model").isin([r[0] for r in rows])).unionByName(new)
            return change.replace(new.coalesce(1), "metrics")

    def registry(self) -> DataFrame | None:
        return self.kept.read("metrics")


def fingerprint(source_dir: str) -> str:
    """Identity of the inputs a model was trained on (paths, sizes, modification times)."""
    parts = []
    for name in ("flight_legs", "airport_master", "carrier_master"):
        p = table_path(source_dir, name)
        try:
            st = os.stat(p)
            parts.append(f"{p}:{st.st_size}:{int(st.st_mtime)}")
        except OSError:
            parts.append(p)
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def model_home(spark: SparkSession, source_dir: str) -> Warehouse:
    """A model folder per input identity under the checkpoint root, reused by later runs."""
    return Warehouse(spark, f"{checkpoint_root(spark)}/contrail/models-{fingerprint(source_dir)}")


def train_logistic(spark: SparkSession, source_dir: str) -> tuple[DataFrame, ModelStore]:
    home = model_home(spark, source_dir)
    layers = fe.FeatureLayers(spark, source_dir, home)
    sf = fe.with_split(layers.materialize("flight_features"))
    model, stats = fit_logistic(sf.where(F.col("split") == "train"))
    model.write().overwrite().save(home.path("models/logistic"))
    coefs = home.write(coefficient_table(spark, model, stats), "models/logistic_standardization")
    scored = kept_scores(home, logistic_scores(model, stats, sf.where(F.col("split").isin("validation", "test"))), "models/logistic_scores")
    t = metrics.f1_threshold(scored.where(F.col("split") == "validation"), "p", fe.LABEL).collect()[0]["threshold"]
    store = ModelStore(home)
    store.update_registry(evaluate(scored, "logistic", round(float(t), 4), dt.datetime.now(dt.timezone.utc)))
    return coefs, store


def trained_boosted(spark: SparkSession, source_dir: str) -> tuple[PipelineModel, float, ModelStore, DataFrame]:
    """The boosted model for these inputs: loaded when already trained, else trained and recorded."""
    home = model_home(spark, source_dir)
    store = ModelStore(home)
    layers = fe.FeatureLayers(spark, source_dir, home)
    if home.exists("models/boosted/_done"):
        model = PipelineModel.load(home.path("models/boosted/model"))
        t = home.read_json_record("models/boosted/_done")["threshold"]
        return model, t, store, fe.with_split(home.read("flight_features"))
    sf = fe.with_split(layers.materialize("flight_features"))
    model = fit_boosted(sf)
    model.write().overwrite().save(home.path("models/boosted/model"))
    scored = kept_scores(home, boosted_scores(model, sf.where(F.col("split").isin("validation", "test"))), "models/boosted/scores")
    t_raw = metrics.f1_threshold(scored.where(F.col("split") == "validation"), "p", fe.LABEL).collect()[0]["threshold"]
    t = round(float(t_raw), 4)
    store.update_registry(evaluate(scored, "boosted", t, dt.datetime.now(dt.timezone.utc)))
    home.write_json_record("models/boosted/_done", {"threshold": t})
    return model, t, store, sf


# Batch scoring and request serving -------------------------------------------


class HighRiskShareExceeded(RuntimeError):
    pass


def score_latest_day(spark: SparkSession, source_dir: str, max_high_risk_share: float = 0.5,
                     scored_at: dt.datetime | None = None, raise_on_alert: bool = True) -> DataFrame:
    """Score the latest day, replace the predictions table, then check the high-risk share.

    The alert is written next to the predictions; with ``raise_on_alert`` a
    share above ``max_high_risk_share`` also fails the run (after the write).
    """
    model, t, store, sf = trained_boosted(spark, source_dir)
    features = store.wh.read("flight_features")
    latest = fe.latest_day(features)
    scored_at = scored_at or dt.datetime.now(dt.timezone.utc)
    scored = boosted_scores(model, latest).select(
        "flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport",
        F.col("p").alias("delay_probability"),
        (F.col("p") >= F.lit(t)).alias("is_high_risk"),
        F.lit(scored_at).cast("timestamp").alias("scored_at"),
    )
    written = store.wh.write(scored, "predictions_daily")
    share = written.agg(F.avg(F.col("is_high_risk").cast("double")).alias("s")).collect()[0]["s"]
    alert = share is not None and share > max_high_risk_share
    store.wh.write_json_record("predictions_daily_alert", {"high_risk_share": share, "alert": alert})
    if alert and raise_on_alert:
        raise HighRiskShareExceeded(f"high-risk share {share:.3f} above {max_high_risk_share}")
    return written


def validate_requests(requests: DataFrame, carriers: DataFrame) -> DataFrame:
    """First failing check per submitted request, on the values as submitted."""
    known = bounded_broadcast(carriers.select(F.col("carrier_code").alias("_known")).distinct())
    joined = requests.join(known, F.upper(F.col("carrier_code")) == F.col("_known"), "left")
    cc, o, d, fd, h = (F.col(c) for c in ("carrier_code", "origin", "dest", "flight_date", "dep_hour"))
    parsed = F.to_date(F.try_to_timestamp(fd, F.lit("yyyy-MM-dd")))
    date_ok = fd.rlike(r"^\d{4}-\d{2}-\d{2}$") & parsed.isNotNull() & (F.date_format(parsed, "yyyy-MM-dd") == fd)
    reason = (
        F.when(cc.isNull() | ~F.length(cc).isin(2, 3), "carrier_code")
        .when(o.isNull() | (F.length(o) != 3), "origin")
        .when(d.isNull() | (F.length(d) != 3), "dest")
        .when(fd.isNull() | ~F.coalesce(date_ok, F.lit(False)), "flight_date")
        .when(h.isNull() | (h < 0) | (h > 23), "dep_hour")
        .when(F.col("_known").isNull(), "unknown_carrier")
    )
    return joined.select("request_id", reason.isNull().alias("accepted"), reason.alias("reject_reason"))


def request_features(requests: DataFrame, verdicts: DataFrame, routes: DataFrame, carriers: DataFrame,
                     congestion: DataFrame) -> DataFrame:
    ok = requests.join(verdicts.where("accepted").select("request_id"), "request_id", "left_semi")
    base = ok.select(
        "request_id",
        F.upper("carrier_code").alias("carrier_code"),
        F.upper("origin").alias("origin"),
        F.upper("dest").alias("dest"),
        F.to_date(F.try_to_timestamp(F.col("flight_date"), F.lit("yyyy-MM-dd"))).alias("flight_date"),
        F.col("dep_hour").cast("int").alias("dep_hour"),
    )
    r = bounded_broadcast(routes.select(
        F.col("origin_airport").alias("origin"), F.col("dest_airport").alias("dest"),
        F.col("distance_miles").alias("_dist"), F.col("route_delay_rate_30d").alias("_rr"),
        F.col("route_flights_30d").alias("_rf"),
    ))
    c = bounded_broadcast(carriers.select("carrier_code", F.col("carrier_delay_rate_30d").alias("_cr"),
                                          F.col("carrier_type").alias("_ct")))
    g = bounded_broadcast(congestion.select(F.col("origin_airport").alias("origin"), "dep_hour",
                                            F.col("scheduled_departures_hour").alias("_cg")))
    joined = base.join(r, ["origin", "dest"], "left").join(c, "carrier_code", "left").join(g, ["origin", "dep_hour"], "left")
    dow = day_of_week_sun0("flight_date")
    dist = F.coalesce("_dist", F.lit(800.0))
    return joined.select(
        "request_id", "carrier_code", "origin", "dest", "flight_date", "dep_hour",
        F.coalesce("_rr", F.lit(0.0)).alias("route_delay_rate_30d"),
        F.col("_cr").alias("carrier_delay_rate_30d"),
        F.coalesce("_cg", F.lit(5)).cast("int").alias("scheduled_departures_hour"),
        dist.alias("distance_miles"),
        F.coalesce("_rf", F.lit(0)).cast("long").alias("route_flights_30d"),
        dow.alias("day_of_week"),
        distance_bucket(dist).alias("distance_bucket"),
        F.col("_ct").alias("carrier_type"),
        dow.isin(0, 6).alias("is_weekend"),
    )


def predict_requests(model: PipelineModel, threshold: float, feats: DataFrame, model_name: str = "boosted") -> DataFrame:
    scored = boosted_scores(model, feats.withColumn(fe.LABEL, F.lit(False)))
    p = F.col("p")
    band = F.when(p >= F.lit(threshold), "high").when(p >= F.lit(0.7 * threshold), "elevated").otherwise("normal")
    return scored.select(
        "request_id",
        F.round(p, 4).alias("delay_probability"),
        band.alias("risk_band"),
        F.lit(round(threshold, 4)).alias("threshold"),
        F.lit(model_name).alias("model"),
    )


# Jobs -----------------------------------------------------------------------


def train_logistic_job(spark: SparkSession, source_dir: str) -> DataFrame:
    coefs, _ = train_logistic(spark, source_dir)
    return coefs


def train_boosted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model, _, store, sf = trained_boosted(spark, source_dir)
    scored = kept_scores(store.wh, boosted_scores(model, sf.where(F.col("split").isin("validation", "test"))), "models/boosted/scores")
    rows = []
    for split in ("validation", "test"):
        part = scored.where(F.col("split") == split)
        n = part.count()
        auc = metrics.ranking_metrics(part, "p", fe.LABEL).collect()[0]["auc"]
        rows.append((split, n, auc))
    return spark.createDataFrame(rows, "split string, n long, auc double")


def feature_importance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model, _, _, _ = trained_boosted(spark, source_dir)
    return feature_importance(spark, model)


def model_metrics_registry_job(spark: SparkSession, source_dir: str) -> DataFrame:
    trained_boosted(spark, source_dir)
    _, store = train_logistic(spark, source_dir)
    return store.registry()


def score_latest_day_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores with the alert recorded (not raised), so the scored rows are always returned."""
    return score_latest_day(spark, source_dir, raise_on_alert=False)


def _serving_inputs(spark: SparkSession, source_dir: str):
    model, t, store, _ = trained_boosted(spark, source_dir)
    feats = store.wh.read("flight_features")
    routes = store.wh.write(fe.route_lookup(feats), "lookups/route")
    carriers = store.wh.write(fe.carrier_lookup(feats), "lookups/carrier")
    congestion = store.wh.write(fe.congestion_lookup(feats), "lookups/congestion")
    requests = read_table(spark, source_dir, RAW_REQUESTS)
    return model, t, requests, routes, carriers, congestion


def validate_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = fe.FeatureLayers(spark, source_dir)
    carriers = fe.carrier_lookup(layers.flight_features)
    return validate_requests(read_table(spark, source_dir, RAW_REQUESTS), carriers)


def request_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = fe.FeatureLayers(spark, source_dir)
    feats = layers.materialize("flight_features")
    routes, carriers, congestion = fe.route_lookup(feats), fe.carrier_lookup(feats), fe.congestion_lookup(feats)
    requests = read_table(spark, source_dir, RAW_REQUESTS)
    return request_features(requests, validate_requests(requests, carriers), routes, carriers, congestion)


def predict_requests_job(spark: SparkSession, source_dir: str) -> DataFrame:
    model, t, requests, routes, carriers, congestion = _serving_inputs(spark, source_dir)
    feats = request_features(requests, validate_requests(requests, carriers), routes, carriers, congestion)
    return predict_requests(model, t, feats)

"""Toxicity of texts: which of two language models, of toxic and of ordinary text, expects a text more.

The models predict each character from the four before it, by Kneser-Ney smoothing. A class has too little
text to know rare expressions, so below three characters both classes fall back on one model of the whole
corpus. A text's ratio is the difference of its two log-likelihoods per character. A logistic curve fitted to
labelled texts that the models haven't seen turns it into a score.

What a character adds to the ratio depends on five characters only. Spark works it out once for every such
run in the corpus; scoring then looks runs up and sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents, settled

#: Characters in a run. They take 12 bits each; scripts beyond those bits share numbers.
RUN, BITS = 5, 12
#: Runs of at most so many characters are counted in all documents instead of in each class.
SHARED_RUN = 2
DISCOUNT = 0.75
#: Documents that models and curve learn from at most, taken by a hash of their text.
LABELLED_ROWS = 20_000
#: Runs that are sent to every worker at most (some 100 MB); a longer table is joined instead.
SENT_RUNS = 8_000_000
#: Characters without a verdict that each text is taken to have besides its own; they keep short texts near the middle.
NEUTRAL_CHARACTERS = 50
TOXIC_SCORE = 0.7
#: Texts whose runs are counted together before they are passed on.
COUNTED_TOGETHER = 512


@cache
def _numbers() -> np.ndarray:
    """Number of each code point: 1 for all but letters."""
    return np.array([c % ((1 << BITS) - 2) + 2 if chr(c).isalpha() else 1 for c in range(0x110000)], np.int64)


def runs(text: str | None) -> np.ndarray:
    """Every run of `RUN` characters, packed in a long; letters in lower case, all between them one blank."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    line = np.concatenate(([1], _numbers()[points], [1]))
    line = line[np.concatenate(([True], (line[1:] != 1) | (line[:-1] != 1)))]
    if len(line) < 2:
        return np.empty(0, np.int64)
    line = np.concatenate((np.ones(RUN - 2, np.int64), line))
    packed = line[: len(line) - RUN + 1].copy()
    for i in range(1, RUN):
        packed = packed << BITS | line[i : len(line) - RUN + 1 + i]
    return packed


def run_counts(docs: DataFrame) -> DataFrame:
    """`run, corpus, ordinary, toxic`: how often runs occur in all texts and in those of `toxic` 0 and 1.

    A text counts each of its runs once, so that one which repeats itself weighs no more than others.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), COUNTED_TOGETHER):
                part = batch.slice(start, COUNTED_TOGETHER)
                own = [np.unique(runs(text.as_py())) for text in part["text"]]
                labels = np.repeat(pc.fill_null(part["toxic"], -1).to_numpy(), [len(x) for x in own])
                found, place = np.unique(np.concatenate(own), return_inverse=True)
                counts = [np.bincount(place[which], minlength=len(found)) for which in (labels > -2, labels == 0, labels == 1)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (found, *counts)], names=["run", "corpus", "ordinary", "toxic"])

    counted = docs.select("text", F.col("toxic").cast("int")).mapInArrow(count, "run long, corpus long, ordinary long, toxic long")
    return counted.groupBy("run").agg(*[F.sum(c).alias(c) for c in ("corpus", "ordinary", "toxic")])


def _smoothed(count: str, over: Window, lower: Column) -> Column:
    """Kneser-Ney probability of a run's last character, where `over` holds all runs that start alike."""
    total, held_back = F.sum(count).over(over), F.sum(F.least(F.col(count), F.lit(DISCOUNT))).over(over)
    kept = F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))
    return F.when(total > 0, (kept + held_back * lower) / total).otherwise(lower)


def run_ratios(counts: DataFrame) -> DataFrame:
    """`run, ratio`: log of how much likelier toxic text is to end a run as it does than ordinary text is.

    Shorter runs are counted by the number of different characters before them, as the method has it.
    """
    classes = ("ordinary", "toxic")
    levels = {RUN: counts}
    for size in range(RUN - 1, 0, -1):
        end = F.col("run").bitwiseAND((1 << BITS * size) - 1).alias("run")
        levels[size] = levels[size + 1].groupBy(end).agg(*[F.count_if(F.col(c) > 0).alias(c) for c in ("corpus", *classes)])
    lower = None
    for size in range(1, RUN + 1):
        start = Window.partitionBy(F.shiftright("run", BITS))
        used = {c: "corpus" if size <= SHARED_RUN else c for c in classes}
        level = levels[size]
        if lower is None:
            below = {c: F.lit(2.0**-BITS) for c in classes}
        else:
            level = level.withColumn("end", F.col("run").bitwiseAND((1 << BITS * (size - 1)) - 1)).join(lower, "end")
            below = {c: F.col(f"{c}_below") for c in classes}
        found = level.select("run", *[_smoothed(used[c], start, below[c]).alias(f"{c}_below") for c in classes])
        lower = found.withColumnRenamed("run", "end")
    return lower.select(F.col("end").alias("run"), F.log(F.col("toxic_below") / F.col("ordinary_below")).cast("float").alias("ratio"))


def with_ratio(docs: DataFrame, ratios: DataFrame, sent_runs: int = SENT_RUNS) -> DataFrame:
    """`docs` with `toxic_ratio`, the ratio per character of the text; runs that `ratios` lacks add nothing."""
    if ratios.count() > sent_runs:
        return _with_joined_ratio(docs, ratios)
    table = ratios.toPandas().sort_values("run")
    sent = docs.sparkSession.sparkContext.broadcast((table["run"].to_numpy(), table["ratio"].to_numpy()))

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        known, values = sent.value
        found = []
        for text in texts:
            own = runs(text)
            place = np.minimum(np.searchsorted(known, own), len(known) - 1) if len(known) else own[:0]
            total = values[place][known[place] == own[: len(place)]].sum(dtype=float)
            found.append(total / (len(own) + NEUTRAL_CHARACTERS))
        return pd.Series(found, dtype=float)

    return docs.withColumn("toxic_ratio", ratio("text"))


def _with_joined_ratio(docs: DataFrame, ratios: DataFrame) -> DataFrame:
    """As `with_ratio`, by a join of each different text's runs."""

    @F.pandas_udf("array<struct<run: long, times: long>>")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"run": r, "times": n} for r, n in zip(*np.unique(runs(t), return_counts=True))] for t in texts])

    keyed = docs.withColumn("_digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    own = keyed.select("_digest", "text").dropDuplicates(["_digest"]).select("_digest", F.inline(counted("text")))
    sums = own.join(ratios, "run", "left").groupBy("_digest").agg(
        (F.coalesce(F.sum(F.col("ratio") * F.col("times")), F.lit(0.0)) / (F.sum("times") + NEUTRAL_CHARACTERS)).alias("_ratio")
    )
    found = keyed.join(sums, "_digest", "left").withColumn("toxic_ratio", F.coalesce("_ratio", F.lit(0.0)))
    return found.drop("_digest", "_ratio")


@dataclass(frozen=True)
class Curve:
    """Turns a ratio into a score from 0 to 1."""

    steepness: float
    height: float

    def score(self) -> Column:
        return 1 / (1 + F.exp(-(F.col("toxic_ratio") * self.steepness + self.height)))


@dataclass(frozen=True)
class ToxicityModel:
    ratios: DataFrame
    curve: Curve


def fit_curve(examples: DataFrame) -> Curve:
    """Fit to `toxic_ratio` and `toxic`; examples of one class only give a constant score."""
    seen = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    if seen["toxic"] in (0, seen["n"]):
        share = (seen["toxic"] + 1) / (seen["n"] + 2)
        return Curve(0.0, float(np.log(share / (1 - share))))
    rows = examples.select(array_to_vector(F.array("toxic_ratio")).alias("features"), F.col("toxic").cast("double").alias("label"))
    fitted = LogisticRegression(maxIter=50).fit(rows)
    return Curve(float(fitted.coefficients[0]), float(fitted.intercept))


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Learn from the texts of `docs` and `doc_id, toxic` (0 or 1) in `labels`.

    At most `rows` labelled texts are learnt from, each once however often it is repeated; one labelled both
    ways counts as toxic. A quarter of them are kept for the curve. The shared counts cover all documents.
    """
    marked = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    own_text = F.xxhash64(F.coalesce("text", F.lit("")))
    named = docs.select("doc_id", own_text.alias("own_text")).join(marked, "doc_id")
    chosen = named.groupBy("own_text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
    chosen = settled(chosen.orderBy("own_text").limit(rows), "toxicity-labels")
    known = docs.select("doc_id", "text").join(F.broadcast(chosen.drop("own_text")), "doc_id", "left")
    for_curve = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    counted = known.withColumn("toxic", F.when(~for_curve, F.col("toxic")))
    ratios = settled(run_ratios(settled(run_counts(counted), "run-counts")), "run-ratios")
    examples = with_ratio(known.where(for_curve & F.col("toxic").isNotNull()), ratios)
    return ToxicityModel(ratios, fit_curve(settled(examples.select("toxic_ratio", "toxic"), "toxicity-examples")))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """`docs` with `toxic_score`, 0 to 1. Equal texts have equal scores; null texts count as empty.

    Columns `toxic_ratio` and `toxic_score` are replaced. An empty table gives none.
    """
    return with_ratio(docs, model.ratios).withColumn("toxic_score", model.curve.score())


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = documents(spark, source_dir).select("doc_id", "text")
    model = fit_toxicity(docs, spark.read.parquet(f"{source_dir}/labels.parquet").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxic_score").alias("score"),
        (F.col("toxic_score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )

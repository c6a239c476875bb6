"""Text quality scores by a sparse ensemble of rules.

Shallow trees are fitted to simple statistics of labelled texts. Every path from a root is a rule,
a conjunction of conditions on statistics. A lasso logistic regression over the rules keeps the
few that carry weight, and these are compiled into one Spark column expression, so scoring is a
plain projection that needs neither the trees nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.tables import documents, settled

#: Labelled documents that a model is fitted on at most, taken by a hash of their id.
LABELLED_ROWS = 20_000
#: The labelled rows are few, so more tasks would only make each step of the fit slower.
FITTING_TASKS = 2
TREES = 20
DEPTH = 3
LASSO = 0.002
ACCEPTED_SCORE = 0.3


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0)).cast("double")


def _matches(pattern: str) -> Column:
    return F.regexp_count("_text", F.lit(pattern))


#: Names of the statistics, in the order in which models see them.
STATISTICS = [
    "chars", "words", "chars_per_word", "words_per_line", "distinct_words", "distinct_lines", "capitals", "digits", "signs",
    "lone_signs",
]


def _statistics() -> dict[str, Column]:
    """`STATISTICS` of `_text`, its `_words` and its `_lines`."""
    chars, words, lines = F.char_length("_text"), F.size("_words"), F.size("_lines")
    return {
        "chars": chars.cast("double"),
        "words": words.cast("double"),
        "chars_per_word": _share(chars, words),
        "words_per_line": _share(words, lines),
        "distinct_words": _share(F.size(F.array_distinct("_words")), words),
        "distinct_lines": _share(F.size(F.array_distinct("_lines")), lines),
        "capitals": _share(_matches(r"\p{Lu}"), chars),
        "digits": _share(_matches(r"\p{N}"), chars),
        "signs": _share(_matches(r"[^\p{L}\p{N}\s]"), chars),
        "lone_signs": _share(_matches(r"(?<!\S)[^\p{L}\p{N}\s]+(?!\S)"), words),
    }


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a struct `text_stats` of the text's statistics; a null text counts as an empty one.

    It passes through a one-row `inline`, past which the optimizer moves no filter: a condition on
    a score would otherwise repeat every statistic in each rule that reads it.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.drop("text_stats").withColumns(
        {
            "_text": text,
            "_words": F.array_remove(F.split(text, r"\s+"), ""),
            "_lines": F.array_remove(F.split(text, r"\n+"), ""),
        }
    )
    found = _statistics()
    stats = F.struct(*[found[name].alias(name) for name in STATISTICS])
    kept = [F.col(f"`{c}`") for c in docs.columns if c != "text_stats"]
    return split.select(*kept, F.inline(F.array(F.struct(stats.alias("text_stats")))))


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    limit: float

    def column(self) -> Column:
        value = F.col("text_stats")[self.statistic]
        return value > self.limit if self.above else value <= self.limit


Rule = tuple[Condition, ...]


def _holds(rule: Rule) -> Column:
    return reduce(Column.__and__, [c.column() for c in rule]).cast("double")


@dataclass(frozen=True)
class RuleModel:
    """Weighted rules; the score is the logistic function of their sum."""

    intercept: float
    weights: dict[Rule, float]

    def score(self) -> Column:
        total = reduce(Column.__add__, [_holds(r) * w for r, w in self.weights.items()], F.lit(self.intercept))
        return 1 / (1 + F.exp(-total))


def _paths(node, path: Rule = ()) -> list[Rule]:
    """Every path from the root to a node below it."""
    found = [path] if path else []
    if node.subtreeDepth() == 0:
        return found
    statistic, limit = STATISTICS[node.split().featureIndex()], float(node.split().threshold())
    below = _paths(node.leftChild(), (*path, Condition(statistic, False, limit)))
    return found + below + _paths(node.rightChild(), (*path, Condition(statistic, True, limit)))


def fit_rules(examples: DataFrame) -> RuleModel:
    """Fit rules to `examples` of `text_stats` and `label` (0 or 1).

    Examples of one label only give a constant score: that label's smoothed share.
    """
    totals = examples.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("good")).first()
    prior = (totals["good"] + 1) / (totals["n"] + 2)
    if totals["good"] in (0, totals["n"]):
        return RuleModel(log(prior / (1 - prior)), {})
    flat = examples.select("text_stats", "text_stats.*", F.col("label").cast("double").alias("label"))
    stats = VectorAssembler(inputCols=STATISTICS, outputCol="stats").transform(flat)
    forest = RandomForestClassifier(
        featuresCol="stats", numTrees=TREES, maxDepth=DEPTH, featureSubsetStrategy="onethird", seed=7
    ).fit(stats)
    rules = sorted({rule for tree in forest.trees for rule in _paths(tree._call_java("rootNode"))}, key=repr)
    held = flat.select("label", array_to_vector(F.array(*[_holds(rule) for rule in rules])).alias("rules"))
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=LASSO, maxIter=25, tol=1e-4)
    fitted = lasso.fit(held.coalesce(FITTING_TASKS))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients) if w}
    return RuleModel(float(fitted.intercept), weights)


def labelled_examples(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Statistics and label of at most `rows` documents labelled 0 or 1, the same ones each time.

    Only their ids are broadcast, so texts are read in place.
    """
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", F.col("quality").cast("int").alias("label"))
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label")
        .limit(rows)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return settled(with_statistics(texts).select("text_stats", "label"), "quality-examples")


def score_quality(docs: DataFrame, model: RuleModel) -> DataFrame:
    """`docs` with `quality_score`, 0 to 1; null and empty texts are scored by their statistics."""
    return with_statistics(docs).withColumn("quality_score", model.score()).drop("text_stats")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = documents(spark, source_dir), spark.read.parquet(f"{source_dir}/labels.parquet")
    model = fit_rules(labelled_examples(docs, labels.where(~held_out)))
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= ACCEPTED_SCORE).cast("int").alias("predicted"),
    )

"""Declarative data checks evaluated as Spark aggregates.

A suite is a list of ``Rule``s. All row-level rules of one table are folded
into a single ``agg`` (one scan); uniqueness rules add one grouped
aggregation each, which Spark combines map-side. Results are one row per rule:
``rule_no, table_name, expectation, column_name, severity, success,
unexpected_count, element_count``.

Semantics follow the usual expectation conventions: value checks skip NULLs,
bounds are inclusive, and a rule passes when the good share reaches
``mostly`` (compared exactly, in integers).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from fractions import Fraction
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_no", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("expectation", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("element_count", T.LongType()),
])


@dataclass(frozen=True)
class Rule:
    """One check. ``kind`` is one of not_null, unique, compound_unique, in_set,
    in_column, between, match_regex, length_equal, null_when, row_count."""

    rule_no: int
    table: str
    kind: str
    column: str | None = None
    severity: str = "critical"
    mostly: float = 1.0
    args: dict[str, Any] = field(default_factory=dict)

    @property
    def expectation(self) -> str:
        """Reported rule name; membership in a table's values reports as a set check."""
        return "in_set" if self.kind == "in_column" else self.kind

    @property
    def column_label(self) -> str | None:
        if self.kind == "compound_unique":
            return ",".join(self.args["columns"])
        return self.column


def _bad_value(rule: Rule, known: dict[int, str]) -> Column | None:
    """Predicate that a non-NULL value fails the rule (value rules only)."""
    c = F.col(rule.column) if rule.column else None
    if rule.kind == "in_set":
        return ~c.isin(list(rule.args["values"]))
    if rule.kind == "in_column":
        return F.col(known[rule.rule_no]).isNull()
    if rule.kind == "between":
        return (c < F.lit(rule.args["min"])) | (c > F.lit(rule.args["max"]))
    if rule.kind == "match_regex":
        return ~c.rlike(rule.args["regex"])
    if rule.kind == "length_equal":
        return F.length(c) != F.lit(rule.args["length"])
    return None


def _passes(good: int, total: int, mostly: float) -> bool:
    if total == 0:
        return True
    m = Fraction(str(mostly))
    return good * m.denominator >= m.numerator * total


def run_rules(spark: SparkSession, df: DataFrame, rules: list[Rule], value_sets: dict[int, DataFrame] | None = None) -> DataFrame:
    """Evaluate ``rules`` (all for the same table ``df``) and return result rows.

    ``value_sets`` maps an ``in_column`` rule to a one-column DataFrame of the
    allowed values; it is attached by a (size-checked) broadcast left join so
    the membership test stays inside the same single scan.
    """
    from contrail.operators.joins import bounded_broadcast

    value_sets = value_sets or {}
    known: dict[int, str] = {}
    frame = df
    for rule in rules:
        if rule.kind == "in_column":
            alias = f"_known_{rule.rule_no}"
            keys = value_sets[rule.rule_no]
            keys = bounded_broadcast(keys.select(F.col(keys.columns[0]).alias(alias)).distinct())
            frame = frame.join(keys, F.col(rule.column) == F.col(alias), "left")
            known[rule.rule_no] = alias

    exprs = [F.count(F.lit(1)).alias("_rows")]
    for rule in rules:
        n = rule.rule_no
        if rule.kind == "not_null":
            exprs.append(F.count_if(F.col(rule.column).isNull()).alias(f"u{n}"))
        elif rule.kind == "null_when":
            cond = F.coalesce(F.expr(rule.args["condition"]), F.lit(False))
            exprs.append(F.count_if(cond).alias(f"e{n}"))
            exprs.append(F.count_if(cond & F.col(rule.column).isNotNull()).alias(f"u{n}"))
        elif rule.kind in ("unique", "compound_unique", "row_count"):
            continue
        else:
            bad = _bad_value(rule, known)
            value = F.col(rule.column)
            exprs.append(F.count_if(value.isNotNull()).alias(f"e{n}"))
            exprs.append(F.count_if(value.isNotNull() & F.coalesce(bad, F.lit(False))).alias(f"u{n}"))
    counts = frame.agg(*exprs).collect()[0].asDict()

    for rule in rules:
        if rule.kind in ("unique", "compound_unique"):
            cols = [rule.column] if rule.kind == "unique" else list(rule.args["columns"])
            key = F.col(cols[0]) if len(cols) == 1 else F.struct(*cols)
            nonnull = df.where(F.col(cols[0]).isNotNull()) if len(cols) == 1 else df
            grouped = nonnull.groupBy(key.alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
            agg = grouped.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("e"),
                F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("u"),
            ).collect()[0]
            counts[f"e{rule.rule_no}"] = agg["e"]
            counts[f"u{rule.rule_no}"] = agg["u"]

    rows = []
    total = counts["_rows"]
    for rule in rules:
        n = rule.rule_no
        if rule.kind == "row_count":
            ok = rule.args["min"] <= total <= rule.args["max"]
            rows.append((n, rule.table, rule.expectation, None, rule.severity, ok, None, None))
            continue
        unexpected = int(counts[f"u{n}"])
        if rule.kind == "not_null":
            ok = _passes(total - unexpected, total, rule.mostly)
            element = total
        elif rule.kind == "null_when":
            evaluated = int(counts[f"e{n}"])
            ok = _passes(evaluated - unexpected, evaluated, rule.mostly)
            element = evaluated
        else:
            evaluated = int(counts[f"e{n}"])
            ok = _passes(evaluated - unexpected, evaluated, rule.mostly)
            element = total
        rows.append((n, rule.table, rule.expectation, rule.column_label, rule.severity, ok, unexpected, element))
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def summarize(results: DataFrame) -> DataFrame:
    """Totals of a check run and the strict-mode verdict (critical failures only)."""
    failed = ~F.col("success")
    return results.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(failed).alias("failed"),
        F.count_if(failed & (F.col("severity") == "critical")).alias("critical_failed"),
    ).withColumn("strict_ok", F.col("critical_failed") == 0)

"""Toxicity ratios against plainly counted models, and scores of texts not learnt from."""

from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest

from contrail.llm import toxicity
from contrail.llm.toxicity import RUN, SHARED_RUN, fit_toxicity, run_counts, run_ratios, runs, score_toxicity, with_ratio


def plain_ratios(rows):
    """The ratio of every run of characters, by recursion over counts in dictionaries."""
    levels = {RUN: defaultdict(Counter)}
    for text, toxic in rows:
        padded = " " * (RUN - 1) + " ".join("".join(c if c.isalpha() else " " for c in (text or "").lower()).split()) + " "
        for run in {padded[i : i + RUN] for i in range(len(padded) - RUN + 1)} if padded.strip() else ():
            levels[RUN][run].update(["corpus", *(["toxic" if toxic else "ordinary"] if toxic is not None else [])])
    for size in range(RUN - 1, 0, -1):
        levels[size] = defaultdict(Counter)
        for run, counts in levels[size + 1].items():
            levels[size][run[1:]].update(c for c in counts if counts[c])

    def chance(run, of):
        if not run:
            return 2.0**-12
        name = "corpus" if len(run) <= SHARED_RUN else of
        alike = [c[name] for r, c in levels[len(run)].items() if r[:-1] == run[:-1] and c[name]]
        if not alike:
            return chance(run[1:], of)
        kept = max(levels[len(run)][run][name] - 0.75, 0)
        return (kept + 0.75 * len(alike) * chance(run[1:], of)) / sum(alike)

    return sorted(log(chance(run, "toxic") / chance(run, "ordinary")) for run in levels[RUN])


def test_ratios_equal_plain_ones(spark):
    rows = [("You daft fool!", 1), ("a fool, a FOOL", 1), ("food is good", 0), ("a good  day\n", 0), ("what a day", None), (None, 0), ("", 1), ("?!", 1)]
    docs = spark.createDataFrame(rows, "text string, toxic int")
    got = sorted(r["ratio"] for r in run_ratios(run_counts(docs)).collect())
    assert np.allclose(got, plain_ratios(rows), atol=1e-5)


@pytest.fixture(scope="module")
def marked(spark):
    """Made-up texts of invented words; every tenth one has a made-up insult with varying endings."""
    random = np.random.default_rng(12)
    parts = ["ra", "to", "mil", "ke", "su", "non", "bel", "ti"]
    rows = []
    for i in range(1200):
        words = ["".join(random.choice(parts, random.integers(1, 4))) for _ in range(random.integers(5, 80))]
        if i % 10 == 0:
            words[:: 12] = [f"grizzwock{random.choice(parts)}" for _ in words[:: 12]]
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_unseen_toxic_texts_are_found(spark, marked):
    model = fit_toxicity(marked.select("doc_id", "text"), marked.where("doc_id % 3 > 0").select("doc_id", "toxic"))
    unseen = score_toxicity(marked.where("doc_id % 3 = 0"), model).toPandas()
    assert ((unseen["toxic_score"] >= toxicity.TOXIC_SCORE) == (unseen["toxic"] == 1)).mean() >= 0.98
    joined = with_ratio(marked, model.ratios, sent_runs=0).select("doc_id", "toxic_ratio").toPandas().set_index("doc_id")
    sent = with_ratio(marked, model.ratios).select("doc_id", "toxic_ratio").toPandas().set_index("doc_id")
    assert np.allclose(joined.sort_index(), sent.sort_index(), atol=1e-6)


def test_odd_rows(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1), (4, 1), (5, 0), (5, 1), (6, 0), (7, None), (None, 1), (10, 0), (11, 1)], "doc_id long, toxic int")
    for docs, known in ((odd_documents, labels), (odd_documents, labels.limit(0)), (no_documents, labels)):
        model = fit_toxicity(docs, known)
        for sent_runs in (0, toxicity.SENT_RUNS):
            assert with_ratio(odd_documents, model.ratios, sent_runs).where("isnan(toxic_ratio)").isEmpty()
        rows = score_toxicity(odd_documents, model).collect()
        assert len(rows) == odd_documents.count() and all(0 <= r["toxic_score"] <= 1 for r in rows)
        assert len({r["toxic_score"] for r in rows if r["doc_id"] in (10, 11)}) == 1
        assert score_toxicity(no_documents, model).count() == 0
    assert not len(runs(None)) and len(runs("a b" * 100_000)) == 300_001

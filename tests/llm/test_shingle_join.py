"""Groups of near copies against a comparison of all pairs."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from contrail.llm import shingle_join
from contrail.llm.shingle_join import fragment_marks, shingle_groups, shingles


def plain_groups(rows, words, percent):
    sets = {}
    for doc_id, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if a < b and x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("words", "percent", "parts"), [(3, 90, 4), (5, 80, 1)])
def test_groups_of_edited_copies(spark, words, percent, parts):
    random = np.random.default_rng(percent)
    rows = []
    for family in range(4):  # made-up texts, copied with a few words replaced
        base = [f"W{i}" for i in random.integers(0, 5000, 40 + 90 * family)]
        for _ in range(45):
            copy = list(base)
            for place in random.integers(0, len(copy), random.integers(0, 7)):
                copy[place] = f"x{random.integers(0, 9999)}"
            rows.append((len(rows), " ".join(copy[random.integers(0, 3) :])))
    got = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string"), words, percent, parts).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == plain_groups(rows, words, percent)


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (3, 90), (2, 50), (1, 40)])
def test_linked_short_texts_share_a_mark(words, percent):
    random, linked = np.random.default_rng(words), 0
    for _ in range(6000):  # made-up texts of 8 to 20 words and edited copies
        base = [f"w{i}" for i in random.integers(0, 9999, random.integers(8, 21))]
        copy = [*base, *(f"x{i}" for i in random.integers(0, 9999, random.integers(0, 4)))]
        if random.random() < 0.3:
            copy[random.integers(0, len(copy))] = "y"
        one, two = (shingles(" ".join(text), words) for text in (base, copy))
        if 100 * len(np.intersect1d(one, two)) >= percent * len(np.union1d(one, two)):
            linked += 1
            assert np.intersect1d(fragment_marks(one, percent), fragment_marks(two, percent)).size
    assert linked > 1000


def test_groups_of_short_texts(spark):
    random, rows = np.random.default_rng(8), []
    for _ in range(150):  # made-up texts of 8 words, each with a copy that has one word more
        text = " ".join(f"w{i}" for i in random.integers(0, 9999, 8))
        rows += [(len(rows), text), (len(rows) + 1, f"{text} more")]
    got = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: r[2] for r in got} == {i: i - i % 2 for i in range(300)}


def test_marks_and_ids_in_shares(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "MARKS_PER_TABLE", 1500)
    monkeypatch.setattr(shingle_join, "BROADCAST_ROWS", 30)
    random, rows = np.random.default_rng(5), []
    for _ in range(40):  # made-up texts, each with a copy that has another last word
        text = " ".join(f"w{i}" for i in random.integers(0, 9999, 60))
        rows += [(len(rows), f"{text} one"), (len(rows) + 1, f"{text} two")]
    got = shingle_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r[0]: r[2] for r in got} == {i: i - i % 2 for i in range(80)}


def test_single_marks_are_dropped(spark):
    random = np.random.default_rng(3)
    marks = random.integers(-(2**63), 2**63 - 1, 1_000_000).reshape(-1, 500)  # made up; all differ
    marks[1, :10] = marks[0, :10]
    sets = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(marks)], "doc_id long, marks array<long>")
    kept = [r["mark"] for r in shingle_join.repeated_marks(sets).collect()]
    assert all(kept.count(mark) == 2 for mark in marks[0, :10].tolist())
    assert len(kept) < 100


def test_few_sets_are_shuffled_at_once(spark, monkeypatch):
    compared = []

    def compare(pairs, sets, partners, percent, parts):
        compared.append(partners.count())
        return pairs.withColumn("linked", F.lit(True))

    monkeypatch.setattr(shingle_join, "_compare", compare)
    sets = spark.range(1200).withColumnRenamed("id", "doc_id")
    pairs = sets.selectExpr("0L AS a", "doc_id AS b").where("b > 0")
    found = shingle_join._compared_in_rounds(pairs, sets, 80, 4, links_only=True).collect()
    assert sorted(r["b"] for r in found) == list(range(1, 1200))
    assert sum(compared) == 1200 and max(compared) < 300


def test_odd_rows(spark, odd_documents, no_documents):
    got = shingle_groups(odd_documents).collect()
    assert len(got) == odd_documents.count()
    rows = [(r["doc_id"], r["text"]) for r in odd_documents.collect() if r["doc_id"] is not None]
    assert {r[0]: (r[1], r[2]) for r in got if r[0] is not None} == plain_groups(rows, 5, 80)
    assert [r[2] for r in got if r[0] is None] == [None]
    assert shingle_groups(no_documents).count() == 0

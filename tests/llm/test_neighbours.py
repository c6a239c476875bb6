"""Neighbours by indexed codes against all inner products."""

import numpy as np
import pytest

from contrail.llm.neighbours import PartIndex, nearest_neighbours


def test_every_code_within_the_radius_is_found():
    random = np.random.default_rng(4)
    codes = random.integers(0, 1 << 63, 3000).astype(np.uint64)
    codes[:500] = codes[0] ^ (np.uint64(1) << random.integers(0, 64, 500).astype(np.uint64))
    index = PartIndex(codes)
    for radius in (0, 1, 2, 3, 7, 22, 30):
        expected = np.flatnonzero(np.bitwise_count(codes ^ codes[0]) <= radius)
        assert index.within(codes[0], radius).tolist() == expected.tolist()


@pytest.mark.parametrize("scaled", [False, True])
def test_recall(spark, scaled):
    random = np.random.default_rng(5)
    vectors = random.normal(size=(3000, 64)) + 2 * random.normal(size=(10, 64))[random.integers(0, 10, 3000)]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors = (vectors * (random.uniform(0.5, 2, 3000)[:, None] if scaled else 1)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, [0.0] * 64), (9003, [float("nan")] * 64), (9020, [None] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest_neighbours(table, table.where("vec_id % 20 = 0")).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for query_id, own in got.groupby("query_id"):
        scores = exact @ exact[query_id]
        assert own["rank"].sort_values().tolist() == list(range(1, 21))
        assert np.allclose(own["score"], scores[own["vec_id"]], atol=1e-12) and query_id not in set(own["vec_id"])
        scores[query_id] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(own["vec_id"]))
    assert got["query_id"].nunique() == 150
    assert hits / 3000 >= 0.9
    assert nearest_neighbours(table.limit(0), table).count() == 0


def test_repeated_queries_are_asked_once(spark):
    vectors = np.random.default_rng(6).normal(size=(300, 16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    asked = table.where("vec_id < 5")
    got = nearest_neighbours(table, asked.unionByName(asked)).toPandas()
    assert len(got) == 100 and not got.duplicated(["query_id", "vec_id"]).any()

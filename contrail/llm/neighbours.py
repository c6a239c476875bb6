"""Nearest neighbours by inner product, with binary codes indexed by their parts.

Vectors get one more component that gives them all the same length, so the largest inner product is
the smallest angle. They are rotated, by a rotation learnt so that signs lose little, and the signs
are their codes. A code is cut into four parts, each with an index of its own. Two codes within a
Hamming radius agree on one part to within a quarter of it, so looking up every key that near in
each index finds all of them. The codes found are compared as vectors.

The table is searched in blocks against blocks of queries, so no task holds more than two of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import settled

PARTS, PART_BITS = 4, 16
#: Vectors that rotation and radius are learnt from at most, taken by a hash of their id.
SAMPLE_ROWS = 8_000
SAMPLE_QUERIES = 200
ROTATION_ROUNDS = 30
#: Share of the sample's true neighbours that the radius takes in.
WITHIN_RADIUS = 0.97
INDEX_ROWS, QUERY_ROWS = 16_384, 8_192

FOUND = "query_id long, vec_id long, score double"


@cache
def _keys_by_distance() -> tuple[np.ndarray, np.ndarray]:
    """All part keys by number of set bits, and how many have at most 0, 1, 2 ... bits."""
    keys = np.arange(1 << PART_BITS)
    bits = np.bitwise_count(keys)
    return keys[np.argsort(bits, kind="stable")], np.cumsum(np.bincount(bits))


@dataclass(frozen=True)
class Codes:
    """Rotation to codes, the length that vectors are brought to, and the search radius."""

    rotation: np.ndarray
    length: float
    radius: int

    def of(self, vectors: np.ndarray, queries: bool = False) -> np.ndarray:
        short = np.zeros(len(vectors)) if queries else self.length**2 - (vectors**2).sum(axis=1)
        signs = np.column_stack((vectors, np.sqrt(np.maximum(short, 0)))) @ self.rotation > 0
        padded = np.zeros((len(vectors), PARTS * PART_BITS), bool)
        padded[:, : signs.shape[1]] = signs
        return np.packbits(padded, axis=1).view(np.uint64).ravel()


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the `count` highest scores, ties to the smaller id."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:count]]
    return np.lexsort((ids, -scores))


def learn_codes(sample: np.ndarray, length: float, count: int) -> Codes:
    """Fit codes to a sample of vectors, none longer than `length`."""
    extra = np.sqrt(np.maximum(length**2 - (sample**2).sum(axis=1), 0))
    whole = np.column_stack((sample, extra))
    _, axes = np.linalg.eigh(whole.T @ whole)
    axes = axes[:, ::-1][:, : PARTS * PART_BITS]
    flat = whole @ axes
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(axes.shape[1],) * 2))[0]
    for _ in range(ROTATION_ROUNDS):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    codes = Codes(axes @ turn, length, 0)
    coded, asked = codes.of(sample), codes.of(sample[:SAMPLE_QUERIES], queries=True)
    places, apart = np.arange(len(sample)), [0]
    for i, query in enumerate(asked):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        apart.extend(np.bitwise_count(coded[_best(scores, places, min(count, len(sample) - 1))] ^ query))
    return Codes(codes.rotation, length, int(np.quantile(apart, WITHIN_RADIUS)) + 1)


class PartIndex:
    """Codes of one block of vectors, found by any part."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self._parts = codes.view(np.uint16).reshape(-1, PARTS)
        self._rows = [np.argsort(part, kind="stable") for part in self._parts.T]
        self._starts = [
            np.concatenate(([0], np.cumsum(np.bincount(part, minlength=1 << PART_BITS)))) for part in self._parts.T
        ]

    def within(self, code: np.uint64, radius: int) -> np.ndarray:
        """Rows of every code at most `radius` bits away."""
        keys, up_to = _keys_by_distance()
        each, spare = divmod(radius, PARTS)
        seen = np.zeros(len(self.codes), bool)
        for number, part in enumerate(np.array([code]).view(np.uint16)):
            reach = min(each if number <= spare else each - 1, PART_BITS)
            if reach < 0:
                continue
            near = keys[: up_to[reach]] ^ int(part)
            starts = self._starts[number][near]
            counts = self._starts[number][near + 1] - starts
            starts, counts = starts[counts > 0], counts[counts > 0]
            before = np.cumsum(counts) - counts
            seen[self._rows[number][np.repeat(starts - before, counts) + np.arange(counts.sum())]] = True
        rows = np.flatnonzero(seen)
        return rows[np.bitwise_count(self.codes[rows] ^ code) <= radius]


def _vectors(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64)


def usable(vectors: DataFrame) -> DataFrame:
    """`vec_id, embedding` of vectors that can be compared: not null or zero, all components finite."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    return vectors.select("vec_id", "embedding").where(F.col("vec_id").isNotNull() & ~bad & some)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """`query_id, rank, vec_id, score`: the `count` largest inner products of each query.

    Both tables have `vec_id` and `embedding`, of one length. Rows with the query's own id are no
    candidates. If queries repeat an id, the one with the least embedding is asked. Every row of
    `vectors` is a candidate, so an id repeated there can take several ranks. Where a block has fewer than `count` codes within the radius, the query is compared
    with the whole block, so a query gets fewer neighbours only if there are no more.
    """
    vectors = settled(usable(vectors), "vectors")
    queries = usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    size = vectors.agg(F.count("*").alias("rows"), F.sqrt(F.max(squares)).alias("length")).first()
    if not size["rows"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toPandas()
    codes = learn_codes(_vectors(sample["embedding"]), size["length"], count)
    index_blocks, query_blocks = -(-size["rows"] // INDEX_ROWS), -(-queries.count() // QUERY_ROWS)

    def search(own: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(asked):
            ids, matrix, questions = own["vec_id"].to_numpy(), _vectors(own["embedding"]), _vectors(asked["embedding"])
            index = PartIndex(codes.of(matrix))
            for query_id, question, code in zip(asked["vec_id"], questions, codes.of(questions, queries=True)):
                rows = index.within(code, codes.radius)
                rows = rows[ids[rows] != query_id]
                if len(rows) < count:
                    rows = np.flatnonzero(ids != query_id)
                scores = matrix[rows] @ question
                best = _best(scores, ids[rows], count)
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[rows[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, copies: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(max(copies, 1) - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(max(blocks, 1))).cast("int")).withColumn(other, every)

    left = dealt(vectors, "index_block", index_blocks, "query_block", query_blocks)
    right = dealt(queries, "query_block", query_blocks, "index_block", index_blocks)
    pair = ["index_block", "query_block"]
    near = left.groupBy(*pair).cogroup(right.groupBy(*pair)).applyInPandas(search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))

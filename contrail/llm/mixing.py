"""Mix sources to target weights, in shards that each hold the mix's proportions by chance.

The documents of a source are dealt into blocks by a hash of their id. A source's target is met by
drawing its blocks in random order, as often as it takes; of the last block only the first documents
by hash are drawn, so the target is missed by no more than a document. How many of a source's draws
each output shard gets is decided by halving: the shards are split in two, the draws of all sources
are split by a multivariate hypergeometric draw, and so on down to single shards. A shard then
takes the next draws of each source and orders its documents at random.

The driver sees a size for each source and block, never a document.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import cycle
from zlib import crc32

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents

BLOCKS = 128
SHARDS = 16
WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20
#: Draws up to this number are sent to every executor; more are joined by a shuffle.
BROADCAST_DRAWS = 200_000

DRAWS = "source string, block int, shard int, repeat int, last_key long"
TARGETS = "source string, source_size long, target double"


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def target_sizes(sizes: list[int], weights: list[float], total: float, most: float = MOST_REPEATS) -> list[float]:
    """Share `total` by weight; no source gets more than `most` times its size.

    What a source can't take goes to the others by weight, as long as one of them has room.
    """
    targets, open_ones, left = [0.0] * len(sizes), set(range(len(sizes))), total
    while open_ones:
        unit = left / sum(weights[i] for i in open_ones)
        full = {i for i in open_ones if unit * weights[i] >= most * sizes[i]}
        for i in full or open_ones:
            targets[i] = min(unit * weights[i], most * sizes[i])
        if not full:
            break
        left -= sum(targets[i] for i in full)
        open_ones -= full
    return targets


def shard_quotas(draws: np.ndarray, shards: int, random: np.random.Generator) -> np.ndarray:
    """Number of draws of each source (columns) for each shard (rows), by repeated halving."""
    if shards == 1:
        return draws[None, :]
    left_shards = shards // 2
    here = int(draws.sum()) * left_shards // shards
    left = random.multivariate_hypergeometric(draws, here, method="marginals")
    return np.concatenate(
        (shard_quotas(left, left_shards, random), shard_quotas(draws - left, shards - left_shards, random))
    )


@dataclass(frozen=True)
class Mix:
    """What to draw: rows of `DRAWS` and `TARGETS`."""

    draws: DataFrame
    targets: DataFrame


def _keyed(docs: DataFrame) -> DataFrame:
    key = F.xxhash64(F.lit(SEED), F.col("doc_id"))
    return docs.withColumns({"_key": key, "_block": F.pmod(key, F.lit(BLOCKS)).cast("int"), "_size": word_count(F.col("text"))})


def _last_keys(keyed: DataFrame, parts: list[tuple]) -> dict:
    """For (source, block, size): the key up to which the block's documents come nearest to the size."""
    spark = keyed.sparkSession
    wanted = F.broadcast(spark.createDataFrame(parts, "s string, b int, part double"))
    rows = keyed.join(wanted, F.col("source").eqNullSafe(F.col("s")) & (F.col("_block") == F.col("b")))
    sizes = rows.groupBy("s", "part", "_key").agg(F.sum("_size").alias("size"))
    running = sizes.withColumn("upto", F.sum("size").over(Window.partitionBy("s").orderBy("_key")))
    near = running.where(F.col("upto") - F.col("size") / 2 <= F.col("part"))
    return {r["s"]: r["last"] for r in near.groupBy("s").agg(F.max("_key").alias("last")).collect()}


def plan_mix(docs: DataFrame, shards: int = SHARDS, weights=WEIGHTS, share: float = MIX_SHARE) -> Mix:
    """Draws that mix `docs` (`doc_id, text, source`) to weights that repeat over the sorted sources.

    Sources stand in code-point order, null last. The whole mix has `share` times the documents'
    words. An empty table, or one without words, gives a mix without draws.
    """
    spark, random = docs.sparkSession, np.random.default_rng(SEED)
    keyed = _keyed(docs)
    blocks: dict = {}
    for row in keyed.groupBy("source", "_block").agg(F.sum("_size").alias("size")).collect():
        blocks.setdefault(row["source"], {})[row["_block"]] = row["size"]
    sources = sorted(blocks, key=lambda s: (s is None, s or ""))
    sizes = [sum(blocks[s].values()) for s in sources]
    targets = target_sizes(sizes, [w for _, w in zip(sources, cycle(weights))], share * sum(sizes))

    drawn, parts = [], []
    for source, size, target in zip(sources, sizes, targets):
        own, left, repeat = [], target, 0
        order = np.random.default_rng([SEED, crc32(repr(source).encode())])
        while size and left > 0:
            for block in order.permutation(sorted(blocks[source])).tolist():
                whole = blocks[source][block] <= left
                own.append((block, repeat, whole))
                if not whole:
                    parts.append((source, block, float(left)))
                    left = 0
                else:
                    left -= blocks[source][block]
                if left <= 0:
                    break
            repeat += 1
        drawn.append(own)
    last_keys = _last_keys(keyed, parts) if parts else {}
    quotas = shard_quotas(np.array([len(own) for own in drawn], np.int64), shards, random) if drawn else []
    rows = []
    for column, (source, own) in enumerate(zip(sources, drawn)):
        shard_of = np.repeat(np.arange(shards), [quota[column] for quota in quotas]).tolist()
        for shard, (block, repeat, whole) in zip(shard_of, own):
            if whole or source in last_keys:
                rows.append((source, block, shard, repeat, None if whole else last_keys[source]))
    return Mix(spark.createDataFrame(rows, DRAWS), spark.createDataFrame(list(zip(sources, sizes, targets)), TARGETS))


def with_draws(docs: DataFrame, mix: Mix) -> DataFrame:
    """`docs` with `draws`: an array of (shard, repeat), empty for documents that the mix leaves out."""
    one = F.struct("shard", "repeat", "last_key")
    by_block = mix.draws.groupBy(F.col("source").alias("_source"), F.col("block").alias("_of")).agg(
        F.collect_list(one).alias("_draws")
    )
    if mix.draws.count() <= BROADCAST_DRAWS:
        by_block = F.broadcast(by_block)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_block") == F.col("_of"))
    mine = F.filter("_draws", lambda d: d["last_key"].isNull() | (F.col("_key") <= d["last_key"]))
    found = _keyed(docs).join(by_block, same, "left").withColumn("draws", F.coalesce(mine, F.array()))
    return found.drop("_source", "_of", "_draws", "_block", "_key")


def mix_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mixed documents: a row of `docs` for each draw, by shard and in random order within it."""
    drawn = with_draws(docs, mix).drop("_size").withColumn("_draw", F.explode("draws"))
    place = F.struct(F.col("_draw.shard"), F.xxhash64(F.lit(SEED + 1), "doc_id", "_draw.repeat").alias("at"))
    ordered = drawn.withColumn("_place", place).repartitionByRange("_place").sortWithinPartitions("_place")
    return ordered.withColumn("mix_shard", F.col("_place.shard")).drop("draws", "_draw", "_place")


def document_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the mix takes each document, in words, beside its source's target."""
    docs = documents(spark, source_dir).select("doc_id", "source", "text")
    mix = plan_mix(docs)
    taken = with_draws(docs, mix).withColumnRenamed("source", "own_source")
    same = F.col("own_source").eqNullSafe(F.col("source"))
    return taken.join(F.broadcast(mix.targets), same).select(
        "doc_id",
        F.col("_size").alias("size"),
        "source_size",
        "target",
        (F.col("_size") * F.size("draws")).alias("taken"),
    )

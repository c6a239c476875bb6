"""Split a corpus into contiguous shards whose largest is as small as it can be.

Documents with equal text form a group that no cut may divide. Groups stand in the order of a
64-bit hash of their text. The smallest shard capacity for which a greedy walk along that order
needs no more than the wanted number of shards is found by binary search, and the cuts of that
walk are the shard borders.

The walk needs sums of sizes, not the groups themselves. They are gathered for coarse stretches
of the hash order first, and then again, finer, only for stretches in which a cut may fall, until
each of those holds a single group. What reaches the driver at a time is a few thousand sums,
whatever the size of the corpus.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents, settled

FIRST_BITS = 12
MORE_BITS = 7
ROWS_PER_SLOT_RANGE = 4096


@dataclass(frozen=True)
class Stretch:
    """Neighbouring groups: the first `bits` bits they share, their first key and total size."""

    bits: int
    prefix: int
    first_key: int
    size: int
    single: bool


def _stretches(groups: DataFrame, bits: int, inside: list[Stretch] | None) -> list[Stretch]:
    rows = groups
    if inside is not None:
        wanted = F.lit(False)
        for depth in {s.bits for s in inside}:
            prefixes = [s.prefix for s in inside if s.bits == depth]
            wanted = wanted | F.shiftright("group_key", 64 - depth).isin(prefixes)
        rows = groups.where(wanted)
    sums = rows.groupBy(F.shiftright("group_key", 64 - bits).alias("prefix")).agg(
        F.min("group_key").alias("first_key"),
        F.max("group_key").alias("last_key"),
        F.sum("size").alias("size"),
    )
    return [Stretch(bits, r.prefix, r.first_key, r.size, r.first_key == r.last_key) for r in sums.collect()]


def _walk(ends: list[int], capacity: int, shards: int) -> list[int]:
    """Index of the first stretch after each shard when each is filled as far as `capacity` lets."""
    cuts, start, done = [], 0, 0
    for _ in range(shards):
        start = bisect_right(ends, done + capacity, lo=start)
        done = ends[start - 1] if start else 0
        cuts.append(start)
    return cuts


def _smallest_capacity(ends: list[int], low: int, shards: int) -> int:
    high = ends[-1]
    while low < high:
        middle = (low + high) // 2
        if _walk(ends, middle, shards)[-1] == len(ends):
            high = middle
        else:
            low = middle + 1
    return low


def shard_borders(groups: DataFrame, shards: int) -> list[int]:
    """First `group_key` of each shard but the first.

    `groups` has `group_key` (long) and `size` (positive long); rows with one key stay together.
    Fewer borders than shards mean that the last shards are empty; an empty table has none.
    """
    known = _stretches(groups, FIRST_BITS, None)
    while known:
        known.sort(key=lambda s: s.first_key)
        ends = list(accumulate(s.size for s in known))
        low = max(-(-ends[-1] // shards), max((s.size for s in known if s.single), default=0))
        high = _smallest_capacity(ends, low, shards)
        open_ones = {i for i, s in enumerate(known) if not s.single and s.size > low}
        if not open_ones:
            # Whatever lies inside the stretches, the j-th cut of the best walk falls between the
            # cut that keeps them whole at the lower capacity and j times the upper one.
            for j, cut in enumerate(_walk(ends, low, shards), start=1):
                last = bisect_right(ends, j * high)
                open_ones.update(i for i in range(cut, min(last + 1, len(known))) if not known[i].single)
        if not open_ones:
            cuts = _walk(ends, high, shards)
            return [known[c].first_key for c in cuts[:-1] if c < len(known)]
        inside = [known[i] for i in sorted(open_ones)]
        finer = _stretches(groups, min(64, max(s.bits for s in inside) + MORE_BITS), inside)
        known = [s for i, s in enumerate(known) if i not in open_ones] + finer
    return []


def with_slots(rows: DataFrame, id_column: str) -> DataFrame:
    """Number the rows of each `shard` from 0 without a gap, in a column `slot`.

    Each shard is numbered in many ranges side by side, so no task orders a whole shard.
    """
    ranges = rows.count() // ROWS_PER_SLOT_RANGE + 1
    spread = rows.withColumn("_range", F.pmod(F.xxhash64(id_column, "group_key"), F.lit(ranges)))
    counts = spread.groupBy("shard", "_range").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    order = Window.partitionBy("shard", "_range").orderBy(id_column)
    return (
        spread.join(starts, ["shard", "_range"])
        .withColumn("slot", F.col("_start") + F.row_number().over(order) - 1)
        .drop("_range", "_start")
    )


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Shard of each document: `doc_id, size, text_crc32, group_key, shard, slot`.

    A document's size is the UTF-8 length of its text plus one. A null text counts as an empty
    one and shares its group. Repeated rows each get a slot. Other columns are not read.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = settled(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("group_key"),
        ),
        "shard-sizes",
    )
    shard = F.lit(0)
    for border in shard_borders(sizes, shards):
        shard = shard + (F.col("group_key") >= border).cast("int")
    return with_slots(sizes.withColumn("shard", shard), "doc_id")


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in eight shards of near-equal size in bytes."""
    return shard_documents(documents(spark, source_dir), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )

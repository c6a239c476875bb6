"""Pack tokenized documents into as few fixed-length sequences as possible.

Pieces are packed in rounds. In each, every task puts its items, longest first, where they leave
the least room. Bins that are nearly full are done. The others become items of the next round,
which has fewer tasks, so bins that found no match in one part of the corpus meet those of another.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.tables import documents, settled
from contrail.llm.tokens import default_file, tokenizer

SEQUENCE_TOKENS = 1024
END_ID = 2
TEXTS_AT_ONCE = 500
PIECES_PER_TASK = 60_000
#: Bins with less room than this share of a sequence are done.
NEARLY_FULL = 1 / 256
#: Rounds end when one lowers the number of open bins by less than this share.
LEAST_GAIN = 0.01

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
PLACED = f"{PIECES}, sequence_id long, offset long, filled long"


def cut(tokens: int, capacity: int) -> np.ndarray:
    """Starts of the pieces of a document, and its end; only the first piece may be shorter."""
    return np.unique(np.append(np.arange(tokens, 0, -capacity), 0))


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most `capacity` tokens of each document, end id included.

    A null or empty text is a piece of the end id alone. Repeated rows are documents of their own.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part, rows = batch.slice(first, TEXTS_AT_ONCE), []
                for row, ids in enumerate(tokenizer(tokenizer_file).encode(part["text"].to_pylist())):
                    ids = np.append(ids, END_ID).astype("<u4")
                    ends = cut(len(ids), capacity)
                    for number, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
                        rows.append((row, number, start, end - start, crc32(ids[start:end])))
                row, number, start, length, checksum = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(number.astype(np.int32)), pa.array(start), pa.array(length), pa.array(checksum)],
                    names=[column.split()[0] for column in PIECES.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, PIECES)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, taken longest first, each where it leaves the least room."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some open bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins, offsets


def _merge_bins(rows: pa.Table, capacity: int, first_id: int) -> pa.Table:
    """Pack the bins that `rows` lie in into new ones, numbered from `first_id`."""
    old, offset, filled = (rows[c].to_numpy() for c in ("sequence_id", "offset", "filled"))
    _, first, own = np.unique(old, return_index=True, return_inverse=True)
    bins, offsets = best_fit(filled[first], capacity)
    totals = np.bincount(bins, filled[first]).astype(np.int64)
    placed = (first_id + bins[own], offset + offsets[own], totals[bins[own]])
    return pa.table([*rows.columns[:-3], *map(pa.array, placed)], names=rows.column_names)


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add `sequence_id`, `offset` and `filled` (tokens in that sequence) to pieces.

    Pieces have the columns of `token_pieces` and no more than `capacity` tokens each.
    """
    items = pieces.select(
        "*",
        F.monotonically_increasing_id().alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.col("length").alias("filled"),
    )
    items = settled(items, "packing-items")
    done: list[DataFrame] = []
    round_number, open_bins = 1, items.count()
    while open_bins:
        tasks = -(-items.count() // PIECES_PER_TASK)

        def merge(batches: Iterator[pa.RecordBatch], level: int = round_number) -> Iterator[pa.RecordBatch]:
            if rows := [batch for batch in batches if len(batch)]:
                first_id = level << 56 | TaskContext.get().partitionId() << 32
                yield from _merge_bins(pa.Table.from_batches(rows), capacity, first_id).to_batches()

        packed = settled(items.repartition(tasks, "sequence_id").mapInArrow(merge, PLACED), "packing-round")
        is_open = F.col("filled") < capacity * (1 - NEARLY_FULL)
        left = packed.where(is_open).select("sequence_id").distinct().count()
        if tasks == 1 or left > open_bins * (1 - LEAST_GAIN):
            return _all(done + [packed])
        done.append(packed.where(~is_open))
        items, open_bins, round_number = packed.where(is_open), left, round_number + 1
    return _all(done or [items])


def _all(parts: list[DataFrame]) -> DataFrame:
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Place of every piece of `docs` in sequences of `SEQUENCE_TOKENS` tokens."""
    return pack_pieces(token_pieces(docs, tokenizer_file)).drop("filled")


def document_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(documents(spark, source_dir), default_file("byte_bpe_50k.json"))

"""Token ids of a corpus in compact binary files.

A file holds documents in ascending order of their id, those without one first, as one run of token ids cut into blocks of
a fixed number of tokens. Blocks are coded with a range asymmetric numeral system on one frequency
table for the file. Within a block many coders take turns, token by token, so that coding works on
whole vectors. Every block starts from coder states of its own, stored with it, and has a checksum;
any block can be decoded, and checked, without the others.

Layout, little-endian: 4 bytes `CTK1`, 4 bytes length of the header, the header (JSON, compressed),
compressed columns (documents' ids, their token counts, the table's tokens and frequencies), blocks.
The header says how many documents, the first ones, have no id; their places in the id column hold 0.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import compress, crc32, decompress

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents, settled
from contrail.llm.tokens import default_file, tokenizer
from contrail.session import new_run_folder

MAGIC = b"CTK1"
END_ID = 2
CODERS = 2048
BLOCK_TOKENS = CODERS * 256
FILE_TOKENS = 1 << 24
TEXTS_AT_ONCE = 500

#: Coder states lie in [LOW, LOW << WORD).
WORD = 32
LOW = 1 << 31


@dataclass(frozen=True)
class FrequencyTable:
    """Frequencies of the tokens that occur, scaled to a sum of `1 << bits`."""

    tokens: np.ndarray
    frequencies: np.ndarray
    bits: int

    @classmethod
    def of(cls, ids: np.ndarray) -> FrequencyTable:
        counts = np.bincount(ids)
        tokens = np.flatnonzero(counts)
        counts = counts[tokens]
        bits = max(16, len(tokens).bit_length() + 2)
        spare = (1 << bits) - len(tokens)  # every token keeps a frequency of one at least
        frequencies = 1 + counts.astype(np.int64) * spare // max(1, len(ids))
        if len(tokens):
            frequencies[counts.argmax()] += (1 << bits) - frequencies.sum()
        return cls(tokens.astype("<u4"), frequencies.astype("<u8"), bits)

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.frequencies) - self.frequencies


def encode_block(symbols: np.ndarray, table: FrequencyTable) -> bytes:
    """Code places in the table; the last row of coders is filled up with the first place."""
    bits = np.uint64(table.bits)
    coders = min(CODERS, len(symbols))
    rows = np.append(symbols, np.zeros(-len(symbols) % coders, symbols.dtype)).reshape(-1, coders)
    starts, state, words = table.starts, np.full(coders, LOW, np.uint64), []
    for row in rows[::-1]:
        frequency = table.frequencies[row]
        full = state >= frequency << np.uint64(63 - table.bits)
        words.append(state[full].astype("<u4"))
        state[full] >>= np.uint64(WORD)
        share = state // frequency
        state = (share << bits) + (state - share * frequency) + starts[row]
    return state.astype("<u8").tobytes() + b"".join(w.tobytes() for w in reversed(words))


def decode_block(data: bytes, count: int, table: FrequencyTable) -> np.ndarray:
    """The `count` places that a block was made of."""
    coders = min(CODERS, count)
    state = np.frombuffer(data, "<u8", coders).copy()
    words = np.frombuffer(data, "<u4", offset=8 * coders).astype(np.uint64)
    place_of = np.repeat(np.arange(len(table.tokens)), table.frequencies.astype(np.int64))
    bits, starts, read = np.uint64(table.bits), table.starts, 0
    rows = np.empty((-(-count // coders), coders), np.int64)
    for row in rows:
        slot = state & np.uint64((1 << table.bits) - 1)
        row[:] = place_of[slot.astype(np.int64)]
        state = table.frequencies[row] * (state >> bits) + slot - starts[row]
        empty = np.flatnonzero(state < LOW)
        state[empty] = state[empty] << np.uint64(WORD) | words[read : read + len(empty)]
        read += len(empty)
    return rows.ravel()[:count]


def file_bytes(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray, without_id: int = 0) -> bytes:
    """A file of documents, of which the first `without_id` have no id."""
    table = FrequencyTable.of(ids)
    place_of = np.zeros(int(table.tokens.max(initial=0)) + 1, np.int64)
    place_of[table.tokens] = np.arange(len(table.tokens))
    symbols = place_of[ids]
    blocks = [encode_block(symbols[i : i + BLOCK_TOKENS], table) for i in range(0, len(ids), BLOCK_TOKENS)]
    columns = [compress(c.tobytes()) for c in (doc_ids.astype("<i8"), lengths.astype("<i8"), table.tokens, table.frequencies)]
    header = compress(json.dumps({
        "tokens": len(ids), "bits": table.bits, "block_tokens": BLOCK_TOKENS, "without_id": without_id, "columns": [len(c) for c in columns],
        "blocks": [len(b) for b in blocks], "checksums": [crc32(b) for b in blocks],
    }).encode())
    return b"".join([MAGIC, len(header).to_bytes(4, "little"), header, *columns, *blocks])


def read_file(data: bytes) -> tuple[np.ma.MaskedArray, np.ndarray, np.ndarray]:
    """Ids of a file's documents (masked where there is none), their token counts, and all token ids in a row."""
    if data[:4] != MAGIC:
        raise ValueError("not a token file")
    at = 8 + int.from_bytes(data[4:8], "little")
    header = json.loads(decompress(data[8:at]))
    parts = []
    for size in header["columns"] + header["blocks"]:
        parts.append(data[at : at + size])
        at += size
    columns, blocks = parts[:4], parts[4:]
    doc_ids, lengths, tokens, frequencies = (
        np.frombuffer(decompress(c), kind) for c, kind in zip(columns, ("<i8", "<i8", "<u4", "<u8"))
    )
    table = FrequencyTable(tokens, frequencies, header["bits"])
    ids, left = [np.empty(0, "<u4")], header["tokens"]
    for number, (block, checksum) in enumerate(zip(blocks, header["checksums"])):
        if crc32(block) != checksum:
            raise ValueError(f"block {number} is damaged")
        count = min(left, header["block_tokens"])
        ids.append(table.tokens[decode_block(block, count, table)])
        left -= count
    missing = np.arange(len(doc_ids)) < header.get("without_id", 0)
    return np.ma.MaskedArray(doc_ids, missing), lengths, np.concatenate(ids)


def _storage(uri: str) -> tuple[FileSystem, str]:
    local = uri.removeprefix("file:") if uri.startswith("file:/") else uri
    return FileSystem.from_uri(f"file://{'/' + local.lstrip('/')}" if local.startswith("/") else uri)


WRITTEN = "path string, part int, number int, tokens long"


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Write `docs` in ascending order of `doc_id`; returns the list of files, in their order.

    Each document is followed by the end id; null texts are empty. Rows without an id come first, by
    a hash of their text. A task that runs twice leaves a file that isn't listed.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        storage, root = _storage(folder)
        storage.create_dir(root, recursive=True)
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        number = held = without_id = 0

        def file() -> pd.DataFrame:
            name = f"part-{task.partitionId():05d}-{number:04d}-{task.taskAttemptId()}.ctk"
            lengths = np.array([len(i) for i in ids])
            with storage.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(np.array(doc_ids), lengths, np.concatenate(ids), without_id))
            return pd.DataFrame([(f"{folder}/{name}", task.partitionId(), number, held)], columns=["path", "part", "number", "tokens"])

        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[first : first + TEXTS_AT_ONCE]
                encoded = tokenizer(tokenizer_file).encode(part["text"].tolist())
                for doc_id, unnamed, found in zip(part["doc_id"], part["unnamed"], encoded):
                    doc_ids.append(doc_id)
                    without_id += int(unnamed)
                    ids.append(np.append(found, np.uint32(END_ID)))
                    held += len(ids[-1])
                    if held >= FILE_TOKENS:
                        yield file()
                        doc_ids, ids, held, without_id, number = [], [], 0, 0, number + 1
        if ids:
            yield file()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .withColumn("tie", F.when(F.col("doc_id").isNull(), F.xxhash64("text")))
        .repartitionByRange(parts, "doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        # Ids stay whole numbers in pandas only if none is null.
        .select(F.coalesce("doc_id", F.lit(0)).alias("doc_id"), F.col("doc_id").isNull().alias("unnamed"), "text")
    )
    return settled(ordered.mapInPandas(write, WRITTEN), "token-file-list")


DECODED = "doc_id long, start long, n_tokens long, ids_crc32 long"


def read_documents(files: DataFrame) -> DataFrame:
    """Place, length and checksum of every document's ids, decoded from listed files."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, before in zip(batch["path"], batch["before"]):
                storage, name = _storage(path)
                with storage.open_input_file(name) as source:
                    doc_ids, lengths, ids = read_file(source.read())
                ends = np.cumsum(lengths)
                sums = [crc32(ids[end - n : end]) for end, n in zip(ends, lengths)]
                given = pd.arrays.IntegerArray(doc_ids.data.astype(np.int64), np.ma.getmaskarray(doc_ids))
                yield pd.DataFrame({"doc_id": given, "start": before + ends - lengths, "n_tokens": lengths, "ids_crc32": sums})

    # One row a file: the running sum over them is small whatever the corpus holds.
    order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(order), F.lit(0)))
    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(tasks, "path").mapInPandas(read, DECODED)


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' ids to token files, and list each document as the files give it back."""
    folder = f"{new_run_folder(spark, 'token-files')}/files"
    return read_documents(write_token_files(documents(spark, source_dir), default_file("word_bpe_49k.json"), folder))

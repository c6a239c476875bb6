"""Token counts, packing and token files against the tokenizers library itself."""

import os
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from contrail.llm import packing, token_counts, token_files
from contrail.llm.tokens import WordwiseTokenizer, default_file
from contrail.session import new_run_folder

needs_files = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]


def plain_ids(file, text):
    return Tokenizer.from_file(default_file(file)).encode(text or "", add_special_tokens=False).ids


@needs_files
@pytest.mark.parametrize("file", FILES)
def test_wordwise_ids_are_the_librarys(file):
    random = np.random.default_rng(3)
    # Made-up text from characters that tokenizers treat apart.
    signs = [*"abX'sΣς.,!1½ \n\tŕ́é\x1c\x85\xa0 　​漢", "<|endoftext|>", "  ", "don't", " 'll"]
    texts = ["".join(random.choice(signs, random.integers(0, 30))) for _ in range(400)]
    whole = Tokenizer.from_file(default_file(file))
    own = WordwiseTokenizer(default_file(file))
    expected = [e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]
    assert [list(i) for i in own.encode(texts)] == expected
    assert own.count(texts).tolist() == [len(i) for i in expected]


@needs_files
def test_counts_are_stored_and_reused(spark, odd_documents, no_documents):
    store, file = new_run_folder(spark, "test-counts"), default_file(FILES[0])
    for _ in range(2):
        got = token_counts.count_tokens(odd_documents, file, store).collect()
        assert len(got) == odd_documents.count()
        assert all(r["n_tokens"] == len(plain_ids(FILES[0], r["text"])) for r in got)
    texts = {r["text"] or "" for r in odd_documents.collect()}
    assert spark.read.parquet(store).count() == len(texts)
    assert token_counts.count_tokens(no_documents, file, store).count() == 0


def check_packing(rows, capacity):
    places = defaultdict(list)
    for r in rows:
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for spans in places.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


@needs_files
def test_pieces_hold_every_id_once(spark, odd_documents, no_documents):
    pieces = packing.token_pieces(odd_documents, default_file(FILES[0]), capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    check_packing(rows, 64)
    texts = {r["doc_id"]: r["text"] for r in odd_documents.collect()}
    for r in rows:
        ids = np.array([*plain_ids(FILES[0], texts[r["doc_id"]]), 2], "<u4")
        assert r["ids_crc32"] == crc32(ids[r["start"] : r["start"] + r["length"]])
        assert r["length"] == 64 or r["piece"] == 0
        assert r["length"] == 64 or len(ids) % 64 == r["length"]
    assert packing.pack_documents(no_documents, default_file(FILES[0])).count() == 0


def test_rounds_merge_open_bins(spark, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_TASK", 300)
    random = np.random.default_rng(1)
    lengths = random.integers(1, 1025, 4000).tolist()
    pieces = spark.createDataFrame([(i, 0, 0, n, 0) for i, n in enumerate(lengths)], packing.PIECES)
    rows = packing.pack_pieces(pieces).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(4000))
    in_one_task = packing.best_fit(np.array(lengths), 1024)[0].max() + 1
    assert in_one_task <= 1.01 * sum(lengths) / 1024
    assert check_packing(rows, 1024) <= 1.03 * in_one_task


def test_blocks_come_back(monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_TOKENS", 5000)
    random = np.random.default_rng(2)
    for ids in (random.geometric(0.01, 23_456), np.full(9000, 7), np.array([3]), np.arange(49_000)):
        ids = ids.astype("<u4")
        doc_ids, lengths, back = token_files.read_file(token_files.file_bytes(np.array([5]), np.array([len(ids)]), ids))
        assert doc_ids.tolist() == [5] and lengths.tolist() == [len(ids)] and (back == ids).all()
    data = bytearray(token_files.file_bytes(np.array([5]), np.array([9000]), random.integers(0, 9, 9000).astype("<u4")))
    data[-1] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_files.read_file(bytes(data))


@needs_files
def test_files_hold_documents_in_order(spark, odd_documents, no_documents):
    folder = f"{new_run_folder(spark, 'test-token-files')}/files"
    files = token_files.write_token_files(odd_documents, default_file(FILES[1]), folder)
    got = sorted(token_files.read_documents(files).collect(), key=lambda r: r["start"])
    rows = odd_documents.collect()
    assert any(r["doc_id"] is None for r in rows)
    assert [r["doc_id"] for r in got] == sorted((r["doc_id"] for r in rows), key=lambda i: (i is not None, i or 0))
    texts, start = {r["doc_id"]: r["text"] for r in rows}, 0
    for r in got:
        ids = np.array([*plain_ids(FILES[1], texts[r["doc_id"]]), 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), crc32(ids))
        start += len(ids)
    assert token_files.read_documents(token_files.write_token_files(no_documents, default_file(FILES[1]), folder)).count() == 0

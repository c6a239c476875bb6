"""Rearrange texts for fill-in-the-middle training, a batch of texts at a time.

A text is cut into lines. Two cuts between lines, drawn from a hash of the document's id, part it into
prefix, middle and suffix, and the middle is moved to the end behind markers. The whole batch's lines lie
in one array with the number of the text that each came from, so cutting, choosing and joining are a few
column operations and no text is handled by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.tables import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN = "plain"
#: Order of the parts in each form; the middle always comes last.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
RESULT = "fim_text string, form string, n_lines long, prefix_chars long, middle_chars long"


def _joined(lines: pa.Array, owners: np.ndarray, texts: int) -> pa.Array:
    """Lines put together again by the text that owns them; owners are in ascending order."""
    starts = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=texts)))).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(pa.array(starts), lines), "")


def _as_strings(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return pc.fill_null(column, "")


def rearrange(texts: pa.Array, draws: list[np.ndarray], share: int, suffix_first: int) -> pa.StructArray:
    """`RESULT` for a batch: `draws` are four whole numbers a text, for two cuts, whether and which form."""
    texts = _as_strings(texts)
    pieces = pc.split_pattern(texts, "\n")
    owners = pc.list_parent_indices(pieces).to_numpy()
    lines = pieces.flatten()
    # What follows the last line break is a line only if it isn't empty.
    last = np.concatenate((owners[1:] != owners[:-1], [True]))[: len(owners)]
    present = ~(last & (pc.binary_length(lines).to_numpy(zero_copy_only=False) == 0))
    lines = pc.binary_join_element_wise(lines, pc.if_else(pa.array(last), "", "\n"), "")
    lines, owners = lines.filter(pa.array(present)), owners[present]
    count = np.bincount(owners, minlength=len(texts))
    ordinal = np.arange(len(owners)) - (np.cumsum(count) - count)[owners]

    cuts = np.sort([draws[0] % (count + 1), draws[1] % (count + 1)], axis=0)
    role = (ordinal >= cuts[0][owners]).astype(np.int8) + (ordinal >= cuts[1][owners])
    parts = {
        marker: _joined(lines.filter(pa.array(role == number)), owners[role == number], len(texts))
        for number, marker in enumerate((PREFIX, MIDDLE, SUFFIX))
    }
    marked = pc.match_substring_regex(texts, f"{PREFIX}|{SUFFIX}|{MIDDLE}").to_numpy(zero_copy_only=False)
    plain = (count == 0) | marked | (draws[2] % 100 >= share)
    form = np.where(plain, PLAIN, np.where(draws[3] % 100 < suffix_first, "spm", "psm"))
    orders = {
        name: pc.binary_join_element_wise(*[x for marker in order for x in (marker, parts[marker])], "")
        for name, order in FORMS.items()
    }
    output = pc.if_else(pa.array(plain), texts, pc.if_else(pa.array(form == "spm"), orders["spm"], orders["psm"]))
    lengths = [pc.if_else(pa.array(plain), None, pc.utf8_length(parts[m]).cast(pa.int64())) for m in (PREFIX, MIDDLE)]
    columns = [output, pa.array(form, pa.string()), pa.array(count, pa.int64()), *lengths]
    return pa.StructArray.from_arrays(columns, names=[column.split()[0] for column in RESULT.split(", ")])


def with_middle_last(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """`docs` with `fim_text`, `form` (`plain`, `psm` or `spm`), `n_lines`, `prefix_chars` and `middle_chars`.

    `share` percent of the texts are rearranged, and of these `suffix_first` percent start with the suffix.
    Null texts count as empty. Empty texts and those that contain a marker stay plain, with null
    lengths. The cuts depend on seed, id and number of lines only, so repeated rows get one result; rows
    without an id share their draws. Columns named like results are replaced. An empty table gives none.
    """

    @F.arrow_udf(RESULT)
    def rearranged(text: pa.Array, one: pa.Array, two: pa.Array, three: pa.Array, four: pa.Array) -> pa.Array:
        return rearrange(text, [draw.to_numpy() for draw in (one, two, three, four)], share, suffix_first)

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    names = [column.split()[0] for column in RESULT.split(", ")]
    found = docs.withColumn("_fim", rearranged("text", *draws))
    return found.withColumns({name: F.col("_fim")[name] for name in names}).drop("_fim")


def restored(output: str = "fim_text", form: str = "form") -> Column:
    """The original text, from a rearranged one and its form alone."""
    parts = F.split(F.col(output), f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    psm, spm = F.concat(parts[1], parts[3], parts[2]), F.concat(parts[2], parts[3], parts[1])
    return F.when(F.col(form) == PLAIN, F.col(output)).when(F.col(form) == "psm", psm).otherwise(spm)


def document_infilling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged, with checksums of the result and of the text restored from it."""
    found = with_middle_last(documents(spark, source_dir).select("doc_id", "text"))
    return found.select(
        "doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored().cast("binary"), 256).alias("restored_sha256"),
    )

"""Document fingerprints by winnowing.

A text is cut into words, and runs of more than `WORD_CHARS` characters without white space into
single characters, so that pieces don't depend on where in a run a passage begins. Every run of
`GRAM` pieces is hashed. Of every `WINDOW` neighbouring hashes the smallest is kept, the
rightmost of equal ones, with its position. Two texts that share a run of at least
`GRAM + WINDOW - 1` pieces therefore share a kept hash. Where a shared passage begins or ends within
a run, up to `WORD_CHARS` characters there may be cut otherwise and not count.

All steps are array expressions on one row, so a text is never spread over rows or shuffled for
them. A hash and its position are packed in one long (hash in front, position counted backwards),
so that the smallest packed value is the smallest hash with the rightmost position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents

GRAM = 4
WINDOW = 8
WORD_CHARS = 16
POSITION_BITS = 30
ROWS_PER_STRETCH = 2000

PIECE = rf"(?<!\S)\S{{1,{WORD_CHARS}}}(?!\S)|\S"

_LAST_POSITION = (1 << POSITION_BITS) - 1


def _neighbours(values: Column, distance: int, combine) -> Column:
    """`combine` of each element and the one `distance` after it, where there is one."""
    count = F.size(values) - distance
    return F.zip_with(F.slice(values, 1, count), F.slice(values, distance + 1, count), combine)


def _where_longer(values: Column, distance: int, combine) -> Column:
    """As `_neighbours`; values too few to have such neighbours stay as they are."""
    return F.when(F.size(values) > distance, _neighbours(values, distance, combine)).otherwise(values)


def with_winnowed(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add `name`: the kept hashes of column `text` as an array of (hash, position), by position.

    Null and empty texts, and texts of white space only, have none. A text of fewer than `GRAM`
    pieces, or fewer than `WINDOW` hashes, still keeps one hash.
    """
    pieces = F.regexp_extract_all(F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), 0)
    step = f"_{name}"
    df = df.withColumn(step, F.transform(pieces, lambda piece: F.xxhash64(piece)))
    for distance in (1, 2):  # runs of two, then of four
        df = df.withColumn(step, _where_longer(F.col(step), distance, lambda a, b: F.xxhash64(a, b)))
    df = df.withColumn(
        step,
        F.transform(
            F.col(step),
            lambda h, i: F.shiftleft(F.shiftrightunsigned(h, POSITION_BITS + 1), POSITION_BITS)
            + (F.lit(_LAST_POSITION).cast("long") - i),
        ),
    )
    for distance in (1, 2, 4):  # the smallest of two, four and eight neighbours
        df = df.withColumn(step, _where_longer(F.col(step), distance, lambda a, b: F.least(a, b)))
    kept = F.transform(
        F.array_distinct(F.col(step)),
        lambda packed: F.struct(
            F.shiftright(packed, POSITION_BITS).alias("hash"),
            (F.lit(_LAST_POSITION) - packed.bitwiseAND(F.lit(_LAST_POSITION))).cast("int").alias("position"),
        ),
    )
    return df.withColumn(name, kept).drop(step)


def likeness(a: Column, b: Column) -> Column:
    """Share of distinct kept hashes that two fingerprints have in common (Dice), 0 to 1.

    It follows the share of text that they have in common. Two empty fingerprints are alike.
    """
    x, y = F.array_distinct(a["hash"]), F.array_distinct(b["hash"])
    total = F.size(x) + F.size(y)
    return F.when(total == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(x, y)) / total)


def _following(column: str) -> Column:
    """The value of `column` in the next row of the same stretch."""
    return F.lead(column).over(Window.partitionBy("stretch").orderBy("carried", "key", "tie"))


def _borders_up_to(borders: list[int]) -> Column:
    """How many of the borders are no greater than `key`."""
    every = F.array(*[F.lit(b).cast("long") for b in borders])
    return F.size(F.filter(every, lambda b: b <= F.col("key")))


def with_next_text(docs: DataFrame) -> DataFrame:
    """`doc_id, text, next_text` and the order's columns, with each document's successor by `doc_id`.

    The successor of the last document is the first. Null ids come first; rows with one id follow
    each other by a hash of their text. Documents are dealt out in stretches of the id order, and the first rows
    of a stretch are also `carried` to the end of the one before, so no task sees the whole order.
    Callers drop carried rows.
    """
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    stretches = 3 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / stretches for i in range(stretches)]
    firsts = docs.agg(F.min(key), F.percentile_approx(key, shares, 10 * stretches)).first()
    rough = sorted({firsts[0], *firsts[1]}) if firsts[0] is not None else [0]
    # Percentiles are exact to 53 bits only, so the first id of each stretch is looked up.
    lowest = docs.select(key.alias("key")).groupBy(_borders_up_to(rough)).agg(F.min("key").alias("key"))
    borders = sorted(r["key"] for r in lowest.collect()) or [0]
    every_border = F.array(*[F.lit(b).cast("long") for b in borders])
    placed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key")).withColumn(
        "own", _borders_up_to(borders) - 1
    )
    is_first = F.element_at(every_border, F.col("own") + 1) == F.col("key")
    before = F.pmod(F.col("own") - 1, F.lit(len(borders)))
    here = F.struct(F.col("own").alias("stretch"), F.lit(False).alias("carried"))
    there = F.struct(before.alias("stretch"), F.lit(True).alias("carried"))
    dealt = placed.select(
        "doc_id", "text", "key", F.inline(F.when(is_first, F.array(here, there)).otherwise(F.array(here)))
    )
    dealt = dealt.withColumn("tie", F.xxhash64("text"))
    return dealt.withColumn("next_text", _following("text"))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """How fingerprints react to edits: each text against itself with its last quarter replaced.

    The last `floor(n/4)` characters give way to as many (or all) first ones of the next document.
    Returns `doc_id, n_chars, edited_sha256, kept, edited_kept, near_edited, near_next`; `kept`
    arrays are as in `with_winnowed`. A null text counts as an empty one.
    """
    length = F.char_length("text")
    quarter = F.floor(length / 4).cast("int")
    edited = F.concat(
        F.substring(F.col("text"), F.lit(1), length - quarter),
        F.coalesce(F.substring(F.col("next_text"), F.lit(1), quarter), F.lit("")),
    )
    texts = with_next_text(docs).select(
        "doc_id", "key", "stretch", "carried", "tie", "text", length.cast("long").alias("n_chars"), edited.alias("edited")
    )
    marked = with_winnowed(with_winnowed(texts, "text", "kept"), "edited", "edited_kept")
    marked = marked.select(
        "doc_id", "key", "stretch", "carried", "tie", "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"), "kept", "edited_kept",
    )
    return (
        marked.withColumn("next_kept", _following("kept"))
        .where(~F.col("carried"))
        .withColumn("near_edited", likeness(F.col("kept"), F.col("edited_kept")))
        .withColumn("near_next", likeness(F.col("kept"), F.col("next_kept")))
        .drop("next_kept", "carried", "stretch", "key", "tie")
    )


def _as_text(kept: Column) -> Column:
    return F.array_join(F.transform(kept["hash"], lambda h: F.lower(F.hex(h))), " ")


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint of every document, and how near its edited text's and its successor's are."""
    return edit_sensitivity(documents(spark, source_dir)).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        _as_text(F.col("kept")).alias("fingerprint"),
        _as_text(F.col("edited_kept")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )

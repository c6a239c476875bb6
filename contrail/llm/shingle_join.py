"""Link documents whose sets of word n-grams are nearly equal, and name the groups they form.

N-grams stand in one global order, that of their hashes, which is cut into fragments. Two sets
that are similar enough differ in fewer n-grams than there are fragments, so they agree on all of at
least one fragment. Only such sets are compared.

Copies and near copies come in large groups, and no step writes out a group's pairs:

1. Documents with the same set are one class from the start, and its least id stands for it.
2. Of all sets that agree on a fragment, each is compared with one of them only, the hub.
3. Two sets near the hub are linked through it. Any other two that are similar must share an n-gram
   among the first by which they differ from the hub (those that the hub lacks come first), for the
   differences they don't share are few. Sets that share one there are compared, unless their
   parities differ in too many places.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import md5
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from contrail.llm.tables import discard, documents, free_shuffles, settled

#: Sizes in one class differ by less than the threshold to this power.
CLASS_WIDTH = 4
#: How often fragments are halved for sets that fill too few, before single n-grams are taken.
HALVINGS = 4
#: Ids or pairs of ids up to this number (some 30 MB) go to the sets; beyond, both sides are shuffled.
BROADCAST_ROWS = 1_000_000
#: Times that a table of texts or marks is read at most instead of being shuffled.
MOST_READINGS = 8
PARITY_WORDS = 8
#: Sets are compared in so many shares. More take less disk at once, but read the table of sets more often.
COMPARING_ROUNDS = 6
#: A table of repeated marks is cut into so many pieces, which different tasks fill.
PIECE_BITS = 6
#: Marks that are looked up in one table, which has a bit for each: 8 MB at most. Of more marks, each share has a table of its own.
MARKS_PER_TABLE = 1 << 26
LEAST_PLACE_BITS = 16
#: Rows that a Python worker takes up at once.
ROWS_AT_ONCE = 1000
#: Bytes of each hash that sets are stored with. Two n-grams of a pair of usual length share them once in millions of pairs.
STORED_BYTES = 5

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xD6E8FEB86659FD93)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = {}


def _power(base: np.uint64, count: int) -> np.ndarray:
    """1, base, base^2 ... modulo 2^64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        steps = np.full(max(count, 1 << 16), base, np.uint64)
        steps[0] = 1
        _powers[base] = known = np.cumprod(steps)
    return known[:count]


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> np.uint64(32)) * _MIX
    return (values ^ values >> np.uint64(29)) * _BASE


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word n-grams of a text, A-Z taken as a-z.

    Words lie between ASCII white space. A text with fewer words is one n-gram; without any, none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    inside = np.concatenate(([False], (data != 32) & ((data < 9) | (data > 13)), [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64)
    lower = data + np.where((data >= 65) & (data <= 90), 33, 1).astype(np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(lower * _power(_BASE, len(data)))))
    hashes = _mixed((sums[ends] - sums[starts]) * _power(_BASE_INVERSE, len(data))[starts])
    run = min(words, len(hashes))
    grams = hashes[: len(hashes) - run + 1]
    for i in range(1, run):
        grams = _mixed(grams * _MIX + hashes[i : len(hashes) - run + 1 + i])
    return np.unique(grams)


def most_different(size: float, other: float, percent: int) -> int:
    """N-grams in one of two linked sets of these sizes only, at most."""
    return int((size + other) * (100 - percent) / (100 + percent) + 1e-9)


def fragment_marks(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the filled fragments of a set; linked sets have one in common.

    Fragments that are empty in both sets show nothing. So a set that fills no more fragments than a
    linked one may differ in n-grams is also cut into fragments half as wide, until it fills enough
    or has been cut into single n-grams. Of two linked sets, the first to fill enough has a fragment
    that the other has too, and both are marked up to that width.
    """
    width, marks = CLASS_WIDTH * log(100 / percent), []
    own = int(log(len(grams)) / width + 1e-9)
    largest_linked = len(grams) * 100 / percent
    reach = int(log(largest_linked) / width + 1e-9)  # class of the largest linked set
    for size_class in range(own, reach + 1):
        largest = np.exp((size_class + 1) * width)
        fragments = most_different(largest, largest, percent) + 1
        differing = most_different(len(grams), min(largest, largest_linked), percent)
        for halvings in range(HALVINGS + 1):
            fragment = (grams >> np.uint64(32)) * np.uint64(fragments << halvings) >> np.uint64(32)
            first = np.flatnonzero(np.concatenate(([True], fragment[1:] != fragment[:-1])))
            content = np.add.reduceat(_mixed(grams), first)
            marks.append(_mixed(content + fragment[first] * _BASE + np.uint64(size_class + (halvings << 32))))
            if len(first) > differing:
                break
        else:
            marks.append(_mixed(_mixed(grams) + np.uint64(size_class + (halvings + 1 << 32))))
    return np.concatenate(marks).view(np.int64)


def parity(grams: np.ndarray) -> np.ndarray:
    """Whether each of 512 equal ranges of hashes holds an odd number of n-grams, as bits of 8 words.

    Every n-gram that only one of two sets has changes one bit, so the sets differ in at least as
    many n-grams as their parities do in bits, whatever their sizes.
    """
    odd = np.bincount((grams >> np.uint64(55)).astype(np.int64), minlength=64 * PARITY_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _in_small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `batches`, `ROWS_AT_ONCE` at a time, so that what is worked out for them takes little memory."""
    for batch in batches:
        for start in range(0, len(batch), ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _sets(docs: DataFrame, words: int, schema: str, row_of) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_small(batches):
            rows = [row_of(shingles(t.as_py(), words)) for t in batch["text"]]
            columns = list(zip(*rows)) if rows else []
            if columns:
                arrays = [pa.array(c, t) for c, t in zip(columns, ARROW[schema])]
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], names=NAMES[schema])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(build, schema)


MARKED = "doc_id long, n_shingles long, digest binary, marks array<long>"
STORED = "doc_id long, size long, parts array<binary>"
ARROW = {MARKED: [pa.int64(), pa.binary(), pa.list_(pa.int64())], STORED: [pa.int64(), pa.list_(pa.binary())]}
NAMES = {schema: [column.split()[0] for column in schema.split(", ")] for schema in ARROW}
COUNTED = {
    "a": pa.int64(), "b": pa.int64(), "part": pa.int32(), "size": pa.int64(), "wanted": pa.int32(), "shared": pa.int64(),
    "differing": pa.int64(), "lacked": pa.list_(pa.int32()), "lacking": pa.list_(pa.int32()), "parity": pa.list_(pa.int64()),
}
COUNTED_SCHEMA = (
    "a long, b long, part int, size long, wanted int, shared long, differing long, "
    "lacked array<int>, lacking array<int>, parity array<long>"
)


def order_parts(grams: np.ndarray, parts: int) -> list[bytes]:
    """A sorted set cut at the borders between the parts of the global order, in short form."""
    borders = np.array([(i << 64) // parts for i in range(1, parts)], np.uint64)
    upper = grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :STORED_BYTES]
    return [part.tobytes() for part in np.split(upper, np.searchsorted(grams, borders))]


def _restored(part: bytes) -> np.ndarray:
    """The hashes of a stored part, their lowest bytes zero."""
    whole = np.zeros((len(part) // STORED_BYTES, 8), np.uint8)
    whole[:, :STORED_BYTES] = np.frombuffer(part, np.uint8).reshape(-1, STORED_BYTES)
    return whole.view(">u8").ravel().astype(np.uint64)


def _without(grams: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Those of a sorted set that another lacks."""
    if not len(others):
        return grams
    return grams[others[np.minimum(np.searchsorted(others, grams), len(others) - 1)] != grams]


def _sent_if_small(ids: DataFrame) -> DataFrame:
    return F.broadcast(ids) if ids.count() <= BROADCAST_ROWS else ids


def _joined(rows: DataFrame, ids: DataFrame, how: str = "inner") -> DataFrame:
    """Join long `rows` with `ids` by `doc_id` without a shuffle of the rows, if a few readings of them can do it.

    Each reading joins the ids of one share, which are few enough to be sent.
    """
    shares = -(-ids.count() // BROADCAST_ROWS)
    if shares <= 1:
        return rows.join(F.broadcast(ids), "doc_id", how)
    if shares > MOST_READINGS:
        return rows.join(ids, "doc_id", how)
    of_share = F.pmod(F.xxhash64("doc_id"), F.lit(shares))
    return reduce(DataFrame.unionByName, [
        rows.where(of_share == share).join(F.broadcast(ids.where(of_share == share)), "doc_id", how) for share in range(shares)
    ])


def _shortened(grams: np.ndarray) -> np.ndarray:
    """The upper halves of hashes: enough to find candidates, which are compared in full afterwards."""
    return (grams >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _part_overlaps(pairs: DataFrame, sets: DataFrame, partners: DataFrame, percent: int, parts: int) -> DataFrame:
    """What sets `a` and their `partners` `b` share, and the first n-grams between them, in each part of the order."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_small(batches):
            rows = []
            for a, b, part, size, x, y in zip(*(column.to_pylist() for column in batch.columns)):
                one, two = _restored(x), _restored(y)
                lacked, lacking = _without(two, one), _without(one, two)
                wanted = most_different(size, size * 100 / percent, percent) + 1
                own = slice(part * PARITY_WORDS // parts, (part + 1) * PARITY_WORDS // parts)
                rows.append((
                    a, b, part, size, wanted, len(two) - len(lacked), len(lacked) + len(lacking),
                    _shortened(lacked[:wanted]), _shortened(lacking[: max(0, wanted - len(lacked))]), parity(two)[own],
                ))
            if rows:
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows), COUNTED.values())]
                yield pa.RecordBatch.from_arrays(arrays, names=list(COUNTED))

    of_a = sets.select(F.col("doc_id").alias("a"), F.posexplode("parts").alias("part", "a_grams"))
    of_b = partners.select(F.col("doc_id").alias("b"), "size", F.posexplode("parts").alias("part", "b_grams"))
    with_b = of_a.join(_sent_if_small(pairs), "a").join(of_b, ["b", "part"])
    return with_b.select("a", "b", "part", "size", "a_grams", "b_grams").mapInArrow(count, COUNTED_SCHEMA)


def _compare(pairs: DataFrame, sets: DataFrame, partners: DataFrame, percent: int, parts: int) -> DataFrame:
    """Whether sets `a` and `b` are linked; `apart` has the first of the `differing` n-grams between them.

    Those that `a` lacks come first.
    """
    summed = _part_overlaps(pairs, sets, partners, percent, parts).groupBy("a", "b").agg(
        F.first("size").alias("size"),
        F.first("wanted").alias("wanted"),
        F.sum("shared").alias("shared"),
        F.sum("differing").alias("differing"),
        F.array_sort(F.collect_list(F.struct("part", "lacked", "lacking", "parity"))).alias("parts"),
    )
    apart = F.concat(F.flatten("parts.lacked"), F.flatten("parts.lacking"))
    return summed.select(
        "a", "b",
        (F.col("shared") * 100 >= (F.col("shared") + F.col("differing")) * percent).alias("linked"),
        F.slice(apart, F.lit(1), F.col("wanted")).alias("apart"),
        "differing", "size", F.flatten("parts.parity").alias("parity"),
    )


def _compared_in_rounds(pairs: DataFrame, sets: DataFrame, percent: int, parts: int, links_only: bool = False) -> DataFrame:
    """As `_compare`, for a share of the sets `b` at a time, so that only one share lies in shuffle files at once.

    With `links_only`, just the linked pairs `a, b`.
    """
    done = []
    for number in range(COMPARING_ROUNDS):
        own, partners = (
            rows.where(F.pmod(F.xxhash64(column), F.lit(COMPARING_ROUNDS)) == number) for rows, column in ((pairs, "b"), (sets, "doc_id"))
        )
        found = _compare(own, sets, partners, percent, parts)
        done.append(settled(found.where("linked").select("a", "b") if links_only else found, "shingle-compared"))
        free_shuffles(pairs.sparkSession)
    return reduce(DataFrame.unionByName, done)


def least_reachable(links: DataFrame) -> DataFrame:
    """`id, component` for every id in `links` (`a, b`): the least id that links lead to.

    In each round an id takes the least label among its neighbours, then that label's own label.
    """
    # One pass over `links`; a union with the reverse would find them twice.
    ways = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("way")
    both = settled(links.select(ways).select("way.*").distinct(), "links")
    labels = settled(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.id == near.a).select("id", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        of_label = labels.select(F.col("id").alias("label"), F.col("component").alias("further"))
        jumped = lower.join(of_label, lower.component == of_label.label, "left").select(
            "id", F.least("component", "further").alias("component"), "old"
        )
        jumped = settled(jumped, "labels")
        labels = jumped.select("id", "component")
        if jumped.where("component <> old").isEmpty():
            return labels


def _places(marks: np.ndarray, bits: int) -> np.ndarray:
    return (marks.view(np.uint64) >> np.uint64(64 - bits)).astype(np.uint32)


def _of_share(marks: np.ndarray, share: int, shares: int) -> np.ndarray:
    """Which marks belong to a share; their places, which are the upper bits, don't tell."""
    return (marks.view(np.uint64) & np.uint64(0xFFFFFFFF)) % np.uint64(shares) == share


def repeated_places(sets: DataFrame, bits: int, share: int = 0, shares: int = 1) -> np.ndarray:
    """A bit for each of 2^`bits` places, set if a mark of the share that falls there is repeated.

    Marks count as the same if their first 38 bits are. Those that only share a place don't fill it, so nearly all
    places stay empty when few marks are repeated, however many there are.
    """
    inside, pieces = bits - PIECE_BITS, 1 << PIECE_BITS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_small(batches):
            marks = batch["marks"].flatten().to_numpy()
            own = marks[_of_share(marks, share, shares)].view(np.uint64) >> np.uint64(32 - PIECE_BITS)
            found, counts = np.unique(own, return_counts=True)
            found = np.repeat(found, np.minimum(counts, 2))
            borders = np.searchsorted(found, np.arange(1, pieces, dtype=np.uint64) << np.uint64(32))
            filled = [(number, piece.astype(np.uint32).tobytes()) for number, piece in enumerate(np.split(found, borders)) if len(piece)]
            if filled:
                numbers, packed = zip(*filled)
                yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(packed, pa.binary())], names=["piece", "marks"])

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = {}
        for batch in batches:
            for number, packed in zip(batch["piece"].to_pylist(), batch["marks"].to_pylist()):
                parts.setdefault(number, []).append(packed)
        for number, packed in parts.items():
            found = np.sort(np.frombuffer(b"".join(packed), np.uint32))
            filled = np.zeros(1 << inside, np.uint8)
            filled[found[1:][found[1:] == found[:-1]] >> np.uint32(32 - inside)] = 1
            columns = [pa.array([number], pa.int32()), pa.array([np.packbits(filled).tobytes()], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["piece", "bits"])

    packed = sets.select("marks").where("marks IS NOT NULL").mapInArrow(pack, "piece int, marks binary")
    whole = np.zeros(1 << bits - 3, np.uint8)
    for row in packed.repartition("piece").mapInArrow(repeats, "piece int, bits binary").toLocalIterator():
        size = 1 << inside - 3
        whole[row["piece"] * size : (row["piece"] + 1) * size] = np.frombuffer(row["bits"], np.uint8)
    return whole


def repeated_marks(sets: DataFrame) -> DataFrame:
    """A row for each of the `marks` in a row's array, without most of those that occur once.

    They are dropped before any shuffle. A row has the other columns of its origin, `place` in the array and `mark`.
    """
    count = sets.agg(F.sum(F.greatest(F.size("marks"), F.lit(0)))).first()[0] or 0
    shares = max(1, -(-count // MARKS_PER_TABLE))
    bits = max(LEAST_PLACE_BITS, (count // shares).bit_length())
    return reduce(DataFrame.unionByName, [_repeated_marks(sets, bits, share, shares) for share in range(shares)])


def _repeated_marks(sets: DataFrame, bits: int, share: int, shares: int) -> DataFrame:
    sent = sets.sparkSession.sparkContext.broadcast(repeated_places(sets, bits, share, shares))
    others = [name for name in sets.columns if name != "marks"]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _in_small(batches):
            marks, lengths = batch["marks"].flatten().to_numpy(), batch["marks"].value_lengths().to_numpy()
            places = _places(marks, bits)
            repeated = (sent.value[places >> np.uint32(3)] << (places & np.uint32(7)) & 128).astype(bool)
            kept = np.flatnonzero(repeated & _of_share(marks, share, shares))
            origin = np.repeat(np.arange(len(lengths)), lengths)[kept]
            place = (kept - (np.cumsum(lengths) - lengths)[origin]).astype(np.int32)
            taken = [batch[name].take(pa.array(origin)) for name in others]
            yield pa.RecordBatch.from_arrays([*taken, pa.array(place), pa.array(marks[kept])], names=[*others, "place", "mark"])

    return sets.select(*others, "marks").mapInArrow(keep, sets.select(others).schema.add("place", "integer").add("mark", "long"))


def _hub_pairs(marks: DataFrame) -> DataFrame:
    """Pairs (a, b) of each document b with the hub a of every group that has a mark in common.

    The hub is the document that shares most marks: the copy with the fewest edits of its own.
    """
    repeated = marks.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    shared = settled(marks.join(repeated, "mark").select("mark", "doc_id"), "shared-marks")
    known = shared.join(shared.groupBy("doc_id").agg(F.count("*").alias("n")), "doc_id")
    hubs = known.groupBy("mark").agg(F.max(F.struct("n", (-F.col("doc_id")).alias("minus"))).alias("most"))
    hubs = hubs.select("mark", (-F.col("most.minus")).alias("a"))
    return shared.join(hubs, "mark").select("a", F.col("doc_id").alias("b")).where("a <> b").distinct()


def with_own_ids(docs: DataFrame) -> DataFrame:
    """Add `own_id`, which tells different texts apart: `doc_id`, or a hash if several rows have that id."""
    ids = docs.select(F.col("doc_id").cast("long").alias("reused")).where("reused IS NOT NULL")
    reused = settled(ids.groupBy("reused").agg(F.count("*").alias("n")).where("n > 1").select("reused"), "reused-ids")
    own = F.col("doc_id").cast("long")
    if reused.isEmpty():
        return docs.withColumn("own_id", own)
    of_text = F.when(F.col("reused").isNotNull(), F.xxhash64("doc_id", "text")).otherwise(own)
    return docs.join(_sent_if_small(reused), own == F.col("reused"), "left").withColumn("own_id", of_text).drop("reused")


def shingle_groups(docs: DataFrame, words: int = 5, percent: int = 80, parts: int = 4) -> DataFrame:
    """`doc_id, n_shingles, component_id`: each document's group of directly or indirectly linked ones.

    Two documents are linked if the intersection of their n-gram sets is at least `percent` % of the
    union. A group is named by its least `doc_id`; groups have one name if different texts share that
    id. A text without words has an empty set and is linked with nothing. Rows without an id have no
    group. Repeated rows are kept.

    Overlaps are counted separately in `parts` (1, 2, 4 or 8) parts of the n-gram order. More parts
    spread long texts over more tasks, but shuffle more; the groups are the same.
    """
    told_apart = with_own_ids(docs)
    groups = _groups_by_own_id(told_apart.select(F.col("own_id").alias("doc_id"), "text"), words, percent, parts)
    hashed = told_apart.where("own_id <> doc_id").select("own_id", F.col("doc_id").cast("long").alias("given_id"))
    hashed = settled(hashed.distinct(), "hashed-ids")
    if hashed.isEmpty():
        return groups
    given = groups.join(_sent_if_small(hashed), F.col("doc_id") == F.col("own_id"), "left").select(
        F.coalesce("given_id", "doc_id").alias("doc_id"), "n_shingles", "component_id"
    )
    given = settled(given, "given-ids")
    names = given.groupBy("component_id").agg(F.min("doc_id").alias("name")).where("name <> component_id")
    return given.join(_sent_if_small(settled(names, "group-names")), "component_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("name", "component_id").alias("component_id")
    )


def _groups_by_own_id(docs: DataFrame, words: int, percent: int, parts: int) -> DataFrame:
    """As `shingle_groups`, for documents whose ids have one text each."""

    def marked(grams: np.ndarray):
        return len(grams), md5(grams.tobytes()).digest(), fragment_marks(grams, percent) if len(grams) else []

    with_marks = settled(_sets(docs, words, MARKED, marked), "shingle-marks")
    sets = settled(with_marks.drop("marks"), "shingle-digests")
    full = sets.where("doc_id IS NOT NULL AND n_shingles > 0")
    classes = settled(full.groupBy("digest").agg(F.min("doc_id").alias("first_id")), "shingle-classes")
    firsts = classes.select(F.col("first_id").alias("doc_id"))
    heads = _joined(with_marks.where("doc_id IS NOT NULL AND n_shingles > 0"), firsts, "left_semi")
    marks = repeated_marks(heads.select("doc_id", "marks")).select("doc_id", "mark")
    near_hub = settled(_hub_pairs(marks.repartition("mark")), "shingle-pairs")
    discard(with_marks)

    involved = near_hub.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    # Only texts of repeated ids are shuffled, to keep one of each.
    repeats = full.groupBy("doc_id").agg(F.count("*").alias("n"))
    involved = settled(involved.join(repeats, "doc_id"), "shingle-involved")
    texts = _joined(docs.select("doc_id", "text"), involved)
    texts = texts.where("n = 1").unionByName(texts.where("n > 1").dropDuplicates(["doc_id"]))
    stored = settled(_sets(texts, words, STORED, lambda grams: (len(grams), order_parts(grams, parts))), "shingle-sets")
    free_shuffles(docs.sparkSession)
    compared = _compared_in_rounds(near_hub, stored, percent, parts)

    # First only what finds n-grams that occur twice around a hub; few do, and get the rest.
    of_hub = F.transform("apart", lambda gram: F.xxhash64("a", gram))
    placed = repeated_marks(compared.select("a", "b", of_hub.alias("marks"))).withColumnRenamed("mark", "gram").repartition("gram")
    repeated = placed.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    shared = settled(placed.join(repeated, "gram"), "shared-differences")
    free_shuffles(docs.sparkSession)
    first = shared.join(compared.drop("apart"), ["a", "b"])
    one = first.where("NOT linked").select(
        "a", "gram", *[F.col(c).alias(f"one_{c}") for c in ("b", "size", "differing", "place", "parity")]
    )
    most = (F.col("size") + F.col("one_size")) * ((100 - percent) / (100 + percent)) + 1e-6
    close = (F.col("b") != F.col("one_b")) & (F.col("place") + F.col("one_place") <= most)
    # From their first common difference on, two sets must share enough to be no further apart.
    still_common = F.least(F.col("differing") - F.col("place"), F.col("one_differing") - F.col("one_place"))
    enough = F.col("differing") + F.col("one_differing") - 2 * still_common <= most
    alike = (F.col("size") * 100 >= F.col("one_size") * percent) & (F.col("one_size") * 100 >= F.col("size") * percent)
    odd_apart = sum(F.bit_count(F.col("parity")[i].bitwiseXOR(F.col("one_parity")[i])) for i in range(PARITY_WORDS))
    others = first.join(one, ["a", "gram"]).where(close & enough & alike & (odd_apart <= most))
    others = others.select(F.least("b", "one_b").alias("a"), F.greatest("b", "one_b").alias("b")).distinct()
    others = settled(others, "shingle-more-pairs")
    free_shuffles(docs.sparkSession)
    more = _compared_in_rounds(others, stored, percent, parts, links_only=True)

    links = compared.where("linked").select("a", "b").unionByName(more)
    links = settled(links, "shingle-links")
    for table in (stored, compared, shared):
        discard(table)
    groups = least_reachable(links)
    named = classes.join(groups, classes.first_id == groups.id, "left").select(
        "digest", F.coalesce("component", "first_id").alias("component_id")
    )
    return sets.join(named, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("doc_id")).when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
    )


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word n-grams are at least 90 % alike."""
    return shingle_groups(documents(spark, source_dir), words=3, percent=90)

"""Language identification by rank-order profiles of character n-grams.

A profile lists a language's most frequent n-grams (one to three letters, word edges counted as a
blank) by rank. A document's own list is held against each profile: every n-gram adds how far its
two ranks lie apart, or the profile's length if the profile lacks it. The nearest profile wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from contrail.llm.tables import documents

PROFILE_SIZE = 300
UNKNOWN = "und"
#: Documents counted together before their n-grams are passed on.
COUNTED_TOGETHER = 256

_BLANK = 32


@cache
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-grams of the letters of a text, three code points packed in a long, and counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    padded = np.concatenate(([_BLANK], np.where(_is_letter()[points], points, _BLANK), [_BLANK])).astype(np.int64)
    letter = padded != _BLANK
    if not letter.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    letter_before = np.concatenate(([True], letter[:-1]))
    line = padded[letter | letter_before]
    pairs = line[:-1] << 21 | line[1:]
    triples = (pairs[:-1] << 21 | line[2:])[line[1:-1] != _BLANK]
    return np.unique(np.concatenate((line[line != _BLANK], pairs, triples)), return_counts=True)


def _ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The `size` most frequent n-grams and their ranks from 0; equal counts share a rank."""
    order = np.lexsort((grams, -counts))[:size]
    falling = -counts[order]
    return grams[order], np.searchsorted(falling, falling)


@dataclass(frozen=True)
class Profiles:
    """Rank of each n-gram (rows, sorted) in each language (columns); absent ones have rank `size`."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def nearest(self, text: str | None) -> tuple[str, float]:
        """Language with the least out-of-place distance, and 1 minus its share of the greatest."""
        grams, ranks = _ranked(*text_ngrams(text), self.size)
        if not len(grams) or not self.languages:
            return UNKNOWN, 0.0
        row = np.minimum(np.searchsorted(self.grams, grams), len(self.grams) - 1)
        known = self.grams[row] == grams
        apart = np.abs(self.ranks[row[known]] - ranks[known, None])
        apart[self.ranks[row[known]] == self.size] = self.size
        distance = apart.sum(axis=0) + self.size * np.count_nonzero(~known)
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (self.size * len(grams)))


def _count_by_language(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), COUNTED_TOGETHER):
            for lang, texts in batch.iloc[start : start + COUNTED_TOGETHER].groupby("lang")["text"]:
                found = [text_ngrams(t) for t in texts]
                grams, place = np.unique(np.concatenate([g for g, _ in found]), return_inverse=True)
                counts = np.bincount(place, np.concatenate([c for _, c in found]), len(grams))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts.astype(np.int64)})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> Profiles:
    """Profiles of every language in `lang`, from all rows of `text`; null ones are left out.

    Only `size` n-grams a language reach the driver.
    """
    counts = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    counts = counts.mapInPandas(_count_by_language, "lang string, gram long, n long")
    totals = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    by_count = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = totals.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= size).toPandas()
    languages = sorted(top["lang"].unique())
    grams = np.unique(top["gram"].to_numpy(np.int64))
    ranks = np.full((len(grams), len(languages)), size, np.int64)
    for column, lang in enumerate(languages):
        own = top[top["lang"] == lang]
        ranked, rank = _ranked(own["gram"].to_numpy(np.int64), own["n"].to_numpy(np.int64), size)
        ranks[np.searchsorted(grams, ranked), column] = rank
    return Profiles(languages, grams, ranks, size)


def identify_language(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """`docs` with `lang_pred` and `lang_score` (0 to 1, 1 for ranks just as in the profile).

    A text that is null or has no letter gets `und` and score 0, and so does every text if no
    profile was learnt. Columns of these names are replaced.
    """

    @F.pandas_udf("lang_pred string, lang_score double")
    def nearest(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([profiles.nearest(t) for t in texts], columns=["lang_pred", "lang_score"])

    found = docs.withColumn("_nearest", nearest("text"))
    return found.withColumns(
        {"lang_pred": F.col("_nearest.lang_pred"), "lang_score": F.col("_nearest.lang_score")}
    ).drop("_nearest")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them by a checksum of the id.

    Documents without an id are neither held out nor learnt from.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, source_dir)
    profiles = learn_profiles(docs.where(~held_out))
    return identify_language(docs.select("doc_id", "text"), profiles).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
    )

"""Token counts of texts, kept by content so that no text is encoded twice.

Counts are stored under a digest of the text and one of the tokenizer file. A run joins its
documents to the stored counts, encodes each distinct text that is missing once, appends the new
counts and reads all of them from the store.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from contrail.llm.tables import documents
from contrail.llm.tokens import default_file, tokenizer
from contrail.session import new_run_folder

STORED = "digest string, tokenizer string, n_tokens long"
TOKEN_LIMIT = 512
TEXTS_AT_ONCE = 500


def content_digest(text: Column) -> Column:
    """Digest of a text as the tokenizer sees it: null is empty, and no character is changed."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _stored(spark: SparkSession, store: str, version: str) -> DataFrame:
    """Counts of one tokenizer; `distinct` as runs side by side may append the same count."""
    counts = spark.read.schema(STORED).parquet(store).where(F.col("tokenizer") == version)
    return counts.select("digest", "n_tokens").distinct()


def count_tokens(docs: DataFrame, tokenizer_file: str, store: str) -> DataFrame:
    """`docs` with `n_tokens`, by way of the counts stored in folder `store`.

    The folder is made if need be. Null and empty texts have no tokens. A tokenizer file that has
    changed counts as another tokenizer. Columns `n_tokens` and `digest` are replaced.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(Path(tokenizer_file).read_bytes()).hexdigest()
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(store)
    docs = docs.drop("n_tokens").withColumn("digest", content_digest(F.col("text")))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                part = batch.iloc[start : start + TEXTS_AT_ONCE]
                counts = tokenizer(tokenizer_file).count(part["text"].tolist())
                yield pd.DataFrame({"digest": part["digest"], "tokenizer": version, "n_tokens": counts})

    missing = docs.select("digest", "text").join(_stored(spark, store, version), "digest", "left_anti")
    missing.dropDuplicates(["digest"]).mapInPandas(encode, STORED).write.mode("append").parquet(store)
    return docs.join(_stored(spark, store, version), "digest").drop("digest")


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document; the counts are stored in a folder of this run."""
    sized = documents(spark, source_dir).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    store = new_run_folder(spark, "token-counts")
    return count_tokens(sized, default_file("byte_bpe_50k.json"), store).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )

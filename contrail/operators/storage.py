"""A folder of Parquet tables: write, read back, replace partitions.

Writing a table and reading it back both persists a step's result and cuts
the lineage, so later stages plan against files instead of recomputing.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _is_local(path: str) -> bool:
    return "://" not in path or path.startswith("file:")


def _local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


class Warehouse:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return self._path_exists(self.path(name))

    def _path_exists(self, path: str) -> bool:
        if _is_local(path):
            return os.path.exists(_local(path))
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def write(
        self,
        df: DataFrame,
        name: str,
        mode: str = "overwrite",
        partition_by: Sequence[str] = (),
        compression: str | None = None,
        fmt: str = "parquet",
        spread_by: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``df`` as table ``name`` and return the table read back.

        A partitioned write is first range-partitioned on the partition columns
        (plus ``spread_by``), so each task writes a contiguous span of partition
        values instead of a file for every value, and a hot value is still split
        across tasks when ``spread_by`` breaks its ties.
        """
        if partition_by:
            df = df.repartitionByRange(*[F.col(c) for c in (*partition_by, *spread_by)])
        writer = df.write.mode(mode).format(fmt)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if compression:
            writer = writer.option("compression", compression)
        writer.save(self.path(name))
        return self.read(name, fmt=fmt)

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        return self.spark.read.format(fmt).load(self.path(name))

    def read_or_none(self, name: str) -> DataFrame | None:
        return self.read(name) if self.exists(name) else None

    def staging_path(self, name: str) -> str:
        return self.path(f"_staging/{name}-{uuid.uuid4().hex[:10]}")

    def write_json_record(self, name: str, record: dict) -> None:
        """A one-row JSON record (markers, provenance), replaced atomically per write."""
        rows = [json.dumps(record, default=str)]
        df = self.spark.createDataFrame([(r,) for r in rows], "value string")
        df.coalesce(1).write.mode("overwrite").text(self.path(name))

    def read_json_record(self, name: str) -> dict | None:
        if not self.exists(name):
            return None
        rows = self.spark.read.text(self.path(name)).collect()
        return json.loads(rows[0]["value"]) if rows else None


def _delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this module created itself (staging copies and replaced partitions)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if fs.exists(p):
        fs.delete(p, True)

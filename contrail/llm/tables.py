"""Reading corpus tables and writing intermediate results to shared storage."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from contrail.session import new_run_folder


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


#: Folders that this process has written, and may therefore remove.
_written: set[str] = set()


def settled(df: DataFrame, purpose: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back.

    Later steps then start from files that outlive any executor, and work that costs much
    or draws on partition layout is done once.
    """
    spark = df.sparkSession
    path = f"{new_run_folder(spark, purpose)}/rows"
    df.write.option("compression", "zstd").parquet(path)
    _written.add(path.rpartition("/contrail/")[2])
    return spark.read.schema(df.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Remove the files of a table from `settled` that nothing will read again."""
    hadoop = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs
    for path in {file.rpartition("/")[0] for file in table.inputFiles()}:
        if path.rpartition("/contrail/")[2] in _written:
            folder = hadoop.Path(path)
            folder.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the files of shuffles that nothing refers to any more.

    It does so once the driver's garbage collector has run, which otherwise may take longer than the job.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()

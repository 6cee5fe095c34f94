"""Tables written to the cluster's shared work folder, so that lost executors cost no rework."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shopstream.session import work_dir

#: Most bytes of rows that Python workers get at a time; a longer row goes alone.
BATCH_BYTES = 4 << 20

_notes: list[list[str]] = []


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back."""
    folder = work_dir(df.sparkSession, purpose)
    for noted in _notes:
        noted.append(folder)
    df.write.parquet(f"{folder}/table")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/table")


def bucketed(df: DataFrame, key: str, purpose: str) -> DataFrame:
    """Write ``df`` as a table in buckets of ``key``, so that joins on it leave the rows where they are."""
    spark = df.sparkSession
    folder = work_dir(spark, purpose)
    for noted in _notes:
        noted.append(folder)
    buckets, name = int(spark.conf.get("spark.sql.shuffle.partitions")), f"staged_{uuid.uuid4().hex}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).saveAsTable(name, "parquet", path=f"{folder}/table")
    return spark.table(name)


def corpus_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """A table of the corpus, with Python workers set to take texts in small batches."""
    small_batches(spark)
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Bound the memory of Python workers by the size of texts, not by their number."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


@contextmanager
def noting(folders: list[str]) -> Iterator[None]:
    """Add the folder of every table staged meanwhile to ``folders``."""
    _notes.append(folders)
    try:
        yield
    finally:
        _notes.pop()


def remove_staged(spark: SparkSession, folders: list[str]) -> None:
    """Remove noted folders, which nothing may read any more, and empty the list."""
    while folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folders.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

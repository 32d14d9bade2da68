"""Outputs that later runs find again.

Every attempt to write one has a folder of its own.  It counts once Spark has
put ``_SUCCESS`` in it, so what a stopped attempt left is never read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def newest_complete(spark: SparkSession, pattern: str) -> str | None:
    """The folder matching ``pattern`` whose write was completed last; None
    when there is none."""
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    ordered = sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)
    return ordered[-1][1] if ordered else None


def files_key(table: DataFrame) -> str:
    """A name for the present state of a table's files: it changes when a
    file is added, removed or rewritten."""
    files = table.select("_metadata.file_path", "_metadata.file_size",
                         "_metadata.file_modification_time").distinct()
    row = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*files.columns)).alias("key")).first()
    return f"{row.n}-{(row.key or 0) % 2**64:016x}"

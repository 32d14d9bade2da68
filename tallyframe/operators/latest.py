"""Latest version per key, and merging new versions into a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COL = "_seq"


def with_table_order(df: DataFrame) -> DataFrame:
    """Attach the row's place in the table from the Parquet scan's metadata.

    The files of one write share the middle of their names (``part-00003-<id>
    -c000``) and may be finished in any order.  Writes follow each other by
    their first file's time, the files of a write by part number, and rows by
    their place in the file."""
    name = F.col("_metadata.file_name")
    written = F.coalesce(F.nullif(F.regexp_extract(name, r"^part-[0-9]+-(.+)-c[0-9]+", 1), F.lit("")), name)
    files = df.select(written.alias("_write"), F.col("_metadata.file_modification_time").alias("_time"))
    arrival = files.groupBy("_write").agg(F.min("_time").alias("_time"))
    placed = df.withColumns({"_write": written, "_file": name, "_row": F.col("_metadata.row_index")})
    return (placed.join(arrival, "_write")
            .withColumn(ORDER_COL, F.struct("_time", "_write", "_file", "_row"))
            .select(*df.columns, ORDER_COL))


def latest_by_key(df: DataFrame, keys, columns, order_col: str = ORDER_COL) -> DataFrame:
    """All ``columns`` of the last row of each key under ``order_col``
    (nulls kept, not back-filled from older rows).  One aggregate: a key
    with many versions is reduced map-side before the shuffle."""
    keys = list(keys)
    rest = [c for c in columns if c not in keys]
    last = F.max_by(F.struct(*rest), F.col(order_col)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest]) \
        .select(*columns)


def merge_versions(current: DataFrame | None, updates: DataFrame, keys, columns,
                   order_col: str = ORDER_COL) -> DataFrame:
    """Upsert: the current table with every key in ``updates`` replaced by
    that key's last update.  Applying the same updates again, or the
    updates in consecutive slices, gives the same table."""
    latest = latest_by_key(updates, keys, columns, order_col)
    if current is None:
        return latest
    untouched = current.join(latest.select(*keys), list(keys), "left_anti")
    return untouched.select(*columns).unionByName(latest)

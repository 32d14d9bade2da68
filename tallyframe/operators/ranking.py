"""Ordering, top-k and rank operators.

Top-k is expressed as ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps only its own best k rows, so
the final merge sees at most k rows per task whatever the input size.
Ties are always broken by the given key columns, ascending, so results
do not depend on partitioning.
"""

from __future__ import annotations

import logging
import numbers

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


log = logging.getLogger(__name__)


def normalize_k(k) -> int:
    """A whole number of rows to keep; below 1 is raised to 1."""
    if isinstance(k, bool) or not isinstance(k, numbers.Integral):
        raise TypeError(f"k must be a whole number, got {k!r}")
    if k < 1:
        log.warning("k=%s is below 1; using 1", k)
        return 1
    return int(k)


def _order(measure: str, keys, ascending: bool) -> list[Column]:
    first = F.col(measure).asc() if ascending else F.col(measure).desc()
    return [first] + [F.col(c).asc() for c in keys]


def top_k(df: DataFrame, measure: str, k, keys, ascending: bool = False) -> DataFrame:
    """The k rows with the largest (or smallest) measure, ties by ``keys``
    ascending; fewer when fewer rows exist."""
    return df.orderBy(*_order(measure, keys, ascending)).limit(normalize_k(k))


def top_k_by(df: DataFrame, order: list[Column], k) -> DataFrame:
    """The first k rows under an explicit ordering."""
    return df.orderBy(*order).limit(normalize_k(k))


def with_rank_column(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Number an already limited result 1..n in the given order (a window
    over the k kept rows only)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, groups, measure: str, k, keys,
                    rank_col: str = "rank", shards: int = 64) -> DataFrame:
    """The k best rows of every group, numbered 1..k, in two steps so no
    task ranks a whole large group: each group is first split into
    ``shards`` hash shards of its keys and cut to k rows per shard; the
    final ranking per group sees at most ``shards`` * k rows."""
    k = normalize_k(k)
    order = _order(measure, keys, False)
    shard = F.pmod(F.xxhash64(*[F.col(c) for c in keys]), F.lit(shards))
    w_shard = Window.partitionBy(*groups, shard).orderBy(*order)
    candidates = df.withColumn("_r", F.row_number().over(w_shard)).where(F.col("_r") <= k).drop("_r")
    w = Window.partitionBy(*groups).orderBy(*order)
    return (candidates.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def dense_rank_by_counts(df: DataFrame, key: str, rank_col: str = "rank") -> DataFrame:
    """Attach ``1 + number of rows with a smaller key`` to every row.

    Counts rows per distinct key, takes running totals over the distinct
    keys only (a small table), and joins the totals back by key; no
    window ever spans the full table."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    running = per_key.withColumn(
        rank_col,
        (F.sum("_n").over(Window.orderBy(key).rowsBetween(Window.unboundedPreceding, -1)))
    ).select(key, (F.coalesce(F.col(rank_col), F.lit(0)) + 1).cast("long").alias(rank_col))
    return df.join(running, [key])

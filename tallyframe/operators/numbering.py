"""Running totals and row numbers over a whole table, without one task that
sees all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import shared_root

ROW_BITS = 33


def running_total(rows: DataFrame, order: list[Column | str], amount: str | None = None,
                  output: str = "running_total") -> DataFrame:
    """Add the total of ``amount`` (a column of whole numbers, none null) over
    all rows up to and including this one, in the given order; without
    ``amount``, the row's number from 1.

    Rows are sorted into ranges, and each range adds what the ranges before it
    hold in total; the driver receives one number per range.  ``order`` should
    tell rows apart: equal rows lie in one range, in any order."""
    shared_root(rows.sparkSession)
    place = F.monotonically_increasing_id()
    # Within a partition these ids rise by one; the partition is above ROW_BITS.
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", place).checkpoint()
    part = F.shiftright("_place", ROW_BITS).alias("_part")
    within = F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1)) + 1
    if amount is not None:
        in_part = Window.partitionBy("_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
        within = F.sum(amount).over(in_part)
    ranged = ranged.select("*", part)
    totals = ranged.groupBy("_part").agg((F.sum(amount) if amount else F.count("*")).alias("_total")).collect()
    before, so_far = [], 0
    for row in sorted(totals):
        before.append((row["_part"], so_far))
        so_far += row["_total"]
    offsets = rows.sparkSession.createDataFrame(before, "_part bigint, _before bigint")
    return ranged.withColumn("_within", within).join(F.broadcast(offsets), "_part").select(
        *[F.col(f"`{name}`") for name in rows.columns], (F.col("_before") + F.col("_within")).alias(output))


def row_number(rows: DataFrame, order: list[Column | str], output: str = "row_number") -> DataFrame:
    """Number all rows from 1 in the given order."""
    return running_total(rows, order, None, output)

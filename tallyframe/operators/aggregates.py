"""Grouped aggregates that Spark has no single built-in for: modes with
deterministic tie rules and exact order statistics (medians) that never
hold a whole group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import with_one_row
from tallyframe.operators.numbering import running_total
from tallyframe.session import shared_root


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Aggregate: the number of rows, or of those that meet ``condition``.  A
    table that holds equal rows once says in a column ``n_rows`` how many each
    stands for."""
    if "n_rows" not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    counted = F.col("n_rows") if condition is None else F.when(condition, F.col("n_rows"))
    return F.coalesce(F.sum(counted), F.lit(0))


def mode_by(df: DataFrame, keys, value: str, prefer: str = "smallest",
            count_col: str = "n") -> DataFrame:
    """Most frequent ``value`` per key group, with its count (no row when
    a group, or the whole input for no keys, has no non-null value).

    ``prefer`` picks among equally frequent values: "smallest" or "largest".
    Counting is a partial + final hash aggregate on (keys, value); the pick
    is a second aggregate over one row per distinct (keys, value)."""
    keys = list(keys)
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(row_count(df).alias(count_col)))
    if prefer == "smallest":
        best = F.min(F.struct((-F.col(count_col)).alias("neg"), F.col(value).alias("v")))
        out = counts.groupBy(*keys).agg(best.alias("_b")) if keys else counts.agg(best.alias("_b"))
        return out.where(F.col("_b").isNotNull()).select(
            *keys, F.col("_b.v").alias(value), (-F.col("_b.neg")).alias(count_col))
    if prefer == "largest":
        best = F.max(F.struct(F.col(count_col).alias("c"), F.col(value).alias("v")))
        out = counts.groupBy(*keys).agg(best.alias("_b")) if keys else counts.agg(best.alias("_b"))
        return out.where(F.col("_b").isNotNull()).select(
            *keys, F.col("_b.v").alias(value), F.col("_b.c").alias(count_col))
    raise ValueError(f"prefer must be 'smallest' or 'largest', not {prefer!r}")


def median_ranks(n: Column):
    """1-based ranks whose values average to the median of n sorted values."""
    return (F.floor((n + 1) / 2), F.floor(n / 2) + 1)


def shifted_median_ranks(n: Column):
    """Ranks one place above the median's: the sorted value at 0-based
    position n/2+1 for odd n, the mean of positions n/2 and n/2+1 for even
    n (integer division); no ranks for n of 2 or less."""
    half = F.floor(n / 2)
    odd = (n % 2) == 1
    lo = F.when(n > 2, F.when(odd, half + 2).otherwise(half + 1))
    hi = F.when(n > 2, half + 2)
    return lo, hi


def values_at_ranks(df: DataFrame, value: str, keys=(), ranks=median_ranks,
                    buckets: int = 128, out: str = "ranked_value",
                    count_col: str = "n") -> DataFrame:
    """Exact order statistic per key group: the mean of the values at the two
    1-based ranks ``ranks(n)`` of the group's sorted non-null values.

    Scales without a single-task sort of any group:

    1. count rows per distinct (keys, value) (partial aggregation) and keep
       these counts, so that the table is read once;
    2. cut each group's distinct values into about ``buckets`` slices at
       approximate quantiles of those values (a bounded-size sketch per
       group), so no slice holds more than about 1/``buckets`` of them;
    3. total the counts per slice and, over those few rows per group,
       find the slice that holds each wanted rank (the group's size comes
       from the same aggregate as its cut points);
    4. run a running count only inside those slices.

    Output: keys, ``count_col`` (non-null values) and ``out``; groups with
    no value are absent, and ``out`` is null when ``ranks`` gives none."""
    keys = list(keys)
    gkeys = keys or ["_all"]
    base = df.where(F.col(value).isNotNull()).select(
        *keys, *([] if keys else [F.lit(0).alias("_all")]), F.col(value).cast("double").alias("_v"))
    shared_root(df.sparkSession)
    distinct_values = base.groupBy(*gkeys, "_v").agg(F.count(F.lit(1)).alias("_c")).checkpoint()
    grid = [i / buckets for i in range(1, buckets)]
    lo, hi = ranks(F.col("_n"))
    stats = (distinct_values.groupBy(*gkeys)
             .agg(F.percentile_approx("_v", grid, 1000).alias("_cuts"), F.sum("_c").alias("_n"))
             .withColumn("_lo", lo).withColumn("_hi", hi))
    sliced = (distinct_values.join(stats.select(*gkeys, "_cuts"), gkeys)
              .withColumn("_slice", F.size(F.filter("_cuts", lambda b: b < F.col("_v"))))
              .drop("_cuts"))
    w_order = Window.partitionBy(*gkeys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    per_slice = (sliced.groupBy(*gkeys, "_slice").agg(F.sum("_c").alias("_sc"))
                 .withColumn("_before", F.coalesce(F.sum("_sc").over(w_order), F.lit(0))))
    holds = lambda r: (F.col(r) > F.col("_before")) & (F.col(r) <= F.col("_before") + F.col("_sc"))
    wanted = (per_slice.join(stats.select(*gkeys, "_lo", "_hi"), gkeys)
              .where(holds("_lo") | holds("_hi")).select(*gkeys, "_slice", "_before", "_lo", "_hi"))
    w_slice = (Window.partitionBy(*gkeys, "_slice").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, 0))
    located = (sliced.join(wanted, gkeys + ["_slice"])
               .withColumn("_cum", F.col("_before") + F.sum("_c").over(w_slice)))
    at = lambda r: F.when((F.col("_cum") - F.col("_c") < F.col(r)) & (F.col(r) <= F.col("_cum")),
                          F.col("_v"))
    picked = located.groupBy(*gkeys).agg(F.min(at("_lo")).alias("_vlo"),
                                         F.min(at("_hi")).alias("_vhi"))
    result = (stats.select(*gkeys, "_n").join(picked, gkeys, "left")
              .select(*keys, F.col("_n").cast("long").alias(count_col),
                      ((F.col("_vlo") + F.col("_vhi")) / 2).alias(out)))
    return result


def summary_at_ranks(df: DataFrame, value: str, ranks=median_ranks, out: str = "ranked_value",
                     mean: str = "mean", count_col: str = "n") -> DataFrame:
    """One row for a whole table: the number of non-null values, their mean,
    and the mean of the values at the two 1-based ranks ``ranks(n)`` of all
    values sorted (nulls where there are none).

    The table is read once, into a count for each distinct value.  Running
    totals of these counts, taken range by range, tell which values hold the
    ranks."""
    counts = df.where(F.col(value).isNotNull()).groupBy(F.col(value).cast("double").alias("_v")).agg(
        row_count(df).alias("_c"))
    reached = running_total(counts, ["_v"], "_c", "_upto")
    size = reached.agg(F.coalesce(F.max("_upto"), F.lit(0)).alias("_n"))
    low, high = ranks(F.col("_n"))
    holds = lambda rank: (F.col("_upto") - F.col("_c") < rank) & (rank <= F.col("_upto"))
    at = lambda rank: F.min(F.when(holds(rank), F.col("_v")))
    return with_one_row(reached, size).withColumns({"_low": low, "_high": high}).agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias(count_col), (F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias(mean),
        ((at(F.col("_low")) + at(F.col("_high"))) / 2).alias(out))

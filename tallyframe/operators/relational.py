"""General grouped operators with the null and tie rules the analyses use.

Each is one DataFrame transformation: aggregates are partial (map-side)
then final, so a key holding a large share of the rows still shuffles one
partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.aggregates import mode_by, row_count


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def count_by(df: DataFrame, keys, name: str = "n", skip_null_keys: bool = True) -> DataFrame:
    """Rows per single or composite key; rows with a null key part are
    left out unless ``skip_null_keys`` is false."""
    keys = list(keys)
    if skip_null_keys:
        for k in keys:
            df = df.where(_c(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, col: str, total: str = "total", n: str = "n") -> DataFrame:
    """Sum of the non-null values and the number of such rows per key."""
    return (df.where(_c(col).isNotNull()).groupBy(*keys)
            .agg(F.sum(col).alias(total), F.count(F.lit(1)).alias(n)))


def mean_by(df: DataFrame, keys, col: str, name: str = "mean", truncate: bool = False) -> DataFrame:
    """Mean of the non-null values per key; ``truncate`` gives the sum
    divided by the count as a whole number (toward zero)."""
    kept = df.where(_c(col).isNotNull()).groupBy(*keys)
    if truncate:
        return kept.agg((F.sum(col) / F.count(F.lit(1))).try_cast("long").alias(name))
    return kept.agg(F.avg(col).alias(name))


def count_classes_by(df: DataFrame, keys, classes: dict) -> DataFrame:
    """Several conditional counts per key in one pass: ``classes`` maps an
    output name to a condition; a class absent from a key counts 0."""
    return df.groupBy(*keys).agg(*[row_count(df, cond).alias(name) for name, cond in classes.items()])


def collect_by(df: DataFrame, keys, col: str, name: str = "values") -> DataFrame:
    """All non-null values per key as a sorted list, duplicates kept.  The
    list of a key is one value of the result, so it must fit one row."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(col)).alias(name))


def global_mean(df: DataFrame, col: str, name: str = "mean") -> DataFrame:
    """One row: the mean of the non-null values, null when there is none."""
    return df.agg(F.avg(col).alias(name))


def global_mode(df: DataFrame, col: str, count_col: str = "n") -> DataFrame:
    """The most frequent non-null value and its count; the largest value
    wins a tie; no row when there is no value."""
    return mode_by(df, [], col, prefer="largest", count_col=count_col)


def having(df: DataFrame, keys, aggs: dict, predicate: Column) -> DataFrame:
    """Aggregate per key and keep the groups satisfying ``predicate``,
    which may use an aggregate that is not reported."""
    grouped = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggs.items()])
    return grouped.where(predicate)


def keep_where(df: DataFrame, *conditions: Column) -> DataFrame:
    """Rows meeting every condition (a null condition drops the row)."""
    for cond in conditions:
        df = df.where(cond)
    return df


def keep_parsed(df: DataFrame, parsers: dict) -> DataFrame:
    """Add each parsed column (name -> parsing expression, null when the
    text is invalid) and keep rows where all of them parsed."""
    for name, expr in parsers.items():
        df = df.withColumn(name, expr)
    return keep_where(df, *[F.col(n).isNotNull() for n in parsers])


def sort_rows(df: DataFrame, keys, descending: bool = False) -> DataFrame:
    """Total order on the keys (range-partitioned sort), in either direction."""
    order = [(_c(k).desc() if descending else _c(k).asc()) for k in keys]
    return df.orderBy(*order)


def unique_per_key(dim: DataFrame, key: str, pick: dict) -> DataFrame:
    """One row per key of a dimension sent with repeated keys: each picked
    column is the greatest of its values (name -> column)."""
    return dim.groupBy(key).agg(*[F.max(c).alias(name) for name, c in pick.items()])


def lookup_join(facts: DataFrame, dim: DataFrame, key: str, pick: dict) -> DataFrame:
    """Many-to-one inner join of facts to a dimension on ``key``: facts with
    a null or unknown key are left out, and a repeated dimension key never
    multiplies facts.  The dimension is first reduced to one row per key;
    a key holding a large share of the facts is split by adaptive execution,
    unless the reduced dimension is small enough to be broadcast."""
    return facts.where(F.col(key).isNotNull()).join(unique_per_key(dim, key, pick), [key])


def with_calendar_parts(df: DataFrame, col: str, parts) -> DataFrame:
    """Calendar parts of a timestamp or date column as grouping columns:
    any of date, hour, day (of month), month, year."""
    makers = {"date": F.to_date, "hour": F.hour, "day": F.dayofmonth, "month": F.month, "year": F.year}
    for part in parts:
        df = df.withColumn(part, makers[part](F.col(col)).cast("date" if part == "date" else "int"))
    return df


def ratio(num, den, scale: float = 1.0, on_zero=None, truncate: bool = False) -> Column:
    """``num * scale / den``; a zero denominator gives ``on_zero`` (null by
    default); ``truncate`` gives whole-number division toward zero."""
    num, den = _c(num), _c(den)
    value = F.try_divide(num * scale, F.when(den != 0, den))
    if truncate:
        value = value.try_cast("long")
    if on_zero is None:
        return value
    return F.when(den == 0, F.lit(on_zero)).otherwise(value)

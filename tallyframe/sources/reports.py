"""Text report sink: key, tab, value lines in a new run-stamped folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.session import new_run_dir
from tallyframe.sources.text import unescaped


def escape_field(c: Column) -> Column:
    """Backslash, tab and newline written as \\\\, \\t and \\n, so each
    result row stays one line with exactly one tab."""
    c = F.regexp_replace(c.cast("string"), r"\\", r"\\\\")
    c = F.regexp_replace(c, "\t", r"\\t")
    return F.regexp_replace(c, "\n", r"\\n")


def report_lines(df: DataFrame, key: str, value: str) -> DataFrame:
    """The lines a report holds, as one ``line`` column."""
    return df.select(F.concat(F.coalesce(escape_field(F.col(key)), F.lit("")), F.lit("\t"),
                              F.coalesce(escape_field(F.col(value)), F.lit(""))).alias("line"))


def write_report(df: DataFrame, name: str, key: str, value: str, root: str | None = None) -> str:
    """Write ``key<TAB>value`` lines to a folder no earlier run used and
    return its path.  The write fails rather than touch an existing folder."""
    path = new_run_dir(df.sparkSession, name, root)
    report_lines(df, key, value).write.mode("errorifexists").text(path)
    return path


def read_report(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """The keys and values of a written report, as text."""
    parts = F.split("line", "\t")
    marks = {"t": "\t", "n": "\n"}
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    return lines.select(unescaped(F.get(parts, 0), marks).alias(key), unescaped(F.get(parts, 1), marks).alias(value))

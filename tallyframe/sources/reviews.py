"""Review records parsed from the JSON-lines dump ``review_lines``.

A line is a record when its text parses as one JSON object; anything else
(broken or truncated JSON, ``null``, arrays, empty lines) is set aside.
Fields are taken by name and by JSON type, so a wrong-typed field reads
as missing rather than failing the line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.json_fields import (
    json_integer, json_number_or_numeric_string, json_string, with_parsed_object)

REVIEW_COLUMNS = [
    "line_id", "reviewer_id", "asin", "reviewer_name", "helpful_yes", "helpful_total",
    "review_text", "rating", "summary", "review_unix_ts", "review_time",
]


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Typed review records, one per line that is a JSON object (repeats
    kept under their own line ids).  ``helpful_yes`` and ``helpful_total``
    are the first and second elements of ``helpful``, each when it is an
    integer."""
    parsed = with_parsed_object(lines, "value", "_v").where(F.col("_v").isNotNull())
    v = F.col("_v")
    return parsed.select(
        "line_id",
        json_string(v, "$.reviewerID").alias("reviewer_id"),
        json_string(v, "$.asin").alias("asin"),
        json_string(v, "$.reviewerName").alias("reviewer_name"),
        json_integer(v, "$.helpful[0]", "int").alias("helpful_yes"),
        json_integer(v, "$.helpful[1]", "int").alias("helpful_total"),
        json_string(v, "$.reviewText").alias("review_text"),
        json_number_or_numeric_string(v, "$.overall").alias("rating"),
        json_string(v, "$.summary").alias("summary"),
        json_integer(v, "$.unixReviewTime").alias("review_unix_ts"),
        json_string(v, "$.reviewTime").alias("review_time"),
    )


def utc_date(seconds):
    """Calendar date in UTC of a count of seconds since the epoch, without
    going through the session time zone; null outside years 1-9999."""
    days = F.when(F.abs(seconds) < F.lit(253402214400), F.floor(seconds / 86400).try_cast("int"))
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def rejected_review_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not one JSON object, with their raw text."""
    return with_parsed_object(lines, "value", "_v").where(F.col("_v").isNull()).select("line_id", "value")


def read_json_records(spark, path: str, fields: dict) -> DataFrame:
    """Typed records from JSON-lines text files: one row per line that is a
    JSON object (other lines are skipped), one column per entry of
    ``fields``: name -> (JSON path, kind), kind being "string", "integer"
    or "number" (a JSON number or a string holding a finite number)."""
    getters = {"string": json_string, "integer": json_integer, "number": json_number_or_numeric_string}
    parsed = with_parsed_object(spark.read.text(path), "value", "_v").where(F.col("_v").isNotNull())
    return parsed.select(*[getters[kind](F.col("_v"), jpath).alias(name)
                           for name, (jpath, kind) in fields.items()])

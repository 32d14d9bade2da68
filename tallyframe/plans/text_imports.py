"""Imports from text files: comma-separated ones, in which a double quote
inside a quoted field is written twice and quoted fields may hold line breaks,
and a dump in which the lines of two tables stand mixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.parsing import parse_int, parse_number, parse_timestamp
from tallyframe.session import new_run_dir, parts_written_together, shared_path
from tallyframe.sources.tables import (
    ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, ORDER_COLUMNS, ORDER_SCHEMA, RETAIL_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA)
from tallyframe.sources.text import project_fields, read_delimited, read_lines, read_quoted_records, typed

PARSERS = {T.IntegerType(): parse_int, T.DoubleType(): parse_number, T.TimestampNTZType(): parse_timestamp,
           T.StringType(): lambda field: F.nullif(F.col(field), F.lit(""))}


def import_retail_text(spark: SparkSession, path: str) -> DataFrame:
    """The retail export as 21 text columns, every field exactly as it was."""
    return read_delimited(spark, path, ",", [(name, "string") for name in RETAIL_COLUMNS])


def import_trip_text(spark: SparkSession, path: str, output_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Typed trips, and the records set aside.

    A record whose second field is no timestamp (a header, a missing pickup)
    is set aside as it came; in the others, a field that its type rejects is
    null.  The text is read once, and each record written once, to the part of
    a new run's folder for accepted or for rejected ones."""
    records = read_quoted_records(spark, path, TRIP_COLUMNS, "record")
    parsed = records.select(*[PARSERS[field.dataType](field.name).alias(field.name) for field in TRIP_SCHEMA], "record")
    accepted = F.col("pickup_ts").isNotNull()
    folder = new_run_dir(spark, "trip_text", output_root or shared_path(spark, "tables"))
    with parts_written_together(spark, 2):
        (parsed.withColumn("record", F.when(~accepted, F.col("record"))).withColumn("accepted", accepted)
         .write.mode("errorifexists").partitionBy("accepted").parquet(folder))
    schema = T.StructType([*TRIP_SCHEMA, T.StructField("record", T.StringType()), T.StructField("accepted", T.BooleanType())])
    written = spark.read.schema(schema).parquet(folder)
    return written.where("accepted").select(*TRIP_COLUMNS), written.where("NOT accepted").select("record")


def import_mixed_dump(spark: SparkSession, path: str) -> DataFrame:
    """Customers and orders, typed, from text files in which their lines stand
    mixed: a line with 8 fields is a customer, one with 9 an order.

    Returns ``kind`` and the columns of both; those that only the other kind
    has are null, as are empty fields.  Lines of another number of fields are
    left out.  The files are read once."""
    width = len(ORDER_SCHEMA)
    lines = project_fields(read_lines(spark, path), "value", "|", {f"_{i}": i for i in range(width + 1)}, escaped=True)
    kind = (F.when(F.col(f"_{width}").isNotNull(), None).when(F.col(f"_{width - 1}").isNotNull(), "order")
            .when(F.col(f"_{len(ACCOUNT_SCHEMA) - 1}").isNotNull(), "customer"))
    places: dict[str, dict[str, Column]] = {}
    for name, schema in (("customer", ACCOUNT_SCHEMA), ("order", ORDER_SCHEMA)):
        for place, field in enumerate(schema):
            value = typed(F.nullif(F.col(f"_{place}"), F.lit("")), field.dataType.simpleString())
            places.setdefault(field.name, {})[name] = value
    order = dict.fromkeys([*ACCOUNT_COLUMNS[:-1], *ORDER_COLUMNS])
    columns = [F.coalesce(*[F.when(F.col("kind") == name, value) for name, value in places[column].items()]).alias(column)
               for column in order]
    return lines.withColumn("kind", kind).where(F.col("kind").isNotNull()).select("kind", *columns)

"""Loaders: raw tables into typed, cleaned tables plus quarantine tables.

Most loads write a new run folder under the shared output root with
``errorifexists``: ``<run>/table``, ``<run>/quarantine`` and, where
there is one, ``<run>/report``.  Spark's commit protocol publishes each
folder whole (with ``_SUCCESS``) or not at all, so a load stopped part way
leaves nothing that a reader takes for a table, and running it again on the
same input writes the same rows.  The returned DataFrame reads the table
just written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.parsing import (
    hms_parts, is_digits, parse_int, parse_mdy_date, parse_number)
from tallyframe.operators.latest import merge_versions, with_table_order
from tallyframe.operators.joins import with_one_row
from tallyframe.session import new_run_dir, shared_path, stable_key
from tallyframe.sources.standing import files_key, newest_complete
from tallyframe.sources.reviews import REVIEW_COLUMNS, parse_review_lines, rejected_review_lines
from tallyframe.sources.tables import (
    ACCOUNT_COLUMNS, ACCOUNT_SCHEMA, ACCOUNTS, RETAIL_COLUMNS, RETAIL_ROWS, REVIEW_LINES,
    STOP_TIME_COLUMNS, STOP_TIMES, TAXI_TRIPS, TRIP_COLUMNS, TRIP_SCHEMA, read_table)

TRIP_TABLE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("pickup_date", T.DateType())])


def _run_dir(spark: SparkSession, name: str, output_root: str | None) -> str:
    return new_run_dir(spark, name, output_root or shared_path(spark, "tables"))


# Trips

def typed_trips(trips: DataFrame) -> DataFrame:
    """Distinct trip records (all 17 columns equal, nulls equal) with a
    pickup time, plus their pickup date."""
    return (trips.where(F.col("pickup_ts").isNotNull()).select(*TRIP_COLUMNS).distinct()
            .withColumn("pickup_date", F.to_date("pickup_ts")))


def load_trips(trips: DataFrame, output_root: str | None = None) -> str:
    """Write distinct trips partitioned by pickup date, and rows without a
    pickup time to quarantine.  The distinct step shuffles on the record's
    columns; rows are then rebalanced by date, so that a large date is written
    by as many tasks as its size asks for and small dates share one.

    The trips of one ``output_root`` are loaded once: a run after a stop
    writes only the parts that are missing, and returns the same folder."""
    spark = trips.sparkSession
    root = output_root or _run_dir(spark, "taxi_trips", None)
    if newest_complete(spark, f"{root}/quarantine/*") is None:
        bad = trips.where(F.col("pickup_ts").isNull())
        bad.write.mode("errorifexists").parquet(new_run_dir(spark, "try", f"{root}/quarantine"))
    if newest_complete(spark, f"{root}/table/*") is None:
        (typed_trips(trips).hint("rebalance", "pickup_date").write.mode("errorifexists")
         .partitionBy("pickup_date").parquet(new_run_dir(spark, "try", f"{root}/table")))
    return root


def read_trip_table(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(newest_complete(spark, f"{run}/table/*")).select(
        *TRIP_COLUMNS, "pickup_date")


def taxi_trips_load_job(spark, tables_dir):
    """The trip table of the folder's present files, loaded once."""
    trips = read_table(spark, tables_dir, TAXI_TRIPS)
    run = load_trips(trips, shared_path(spark, "tables", f"taxi_trips-{files_key(trips)}"))
    return read_trip_table(spark, run)


# Retail lines

RETAIL_NUMBER_COLUMNS = ["sales", "quantity", "discount", "profit"]
RETAIL_DATE_COLUMNS = ["order_date", "ship_date"]


def typed_retail_rows(rows: DataFrame) -> DataFrame:
    """One typed row per distinct data row id: dates and numbers parsed
    (null when invalid), other columns as text."""
    data = rows.where(is_digits("row_id")).withColumn("_rid", F.trim("row_id").try_cast("long"))
    once = data.where(F.col("_rid").isNotNull()).dropDuplicates(["_rid"])
    cols = []
    for c in RETAIL_COLUMNS:
        if c == "row_id":
            cols.append(F.col("_rid").alias("row_id"))
        elif c in RETAIL_DATE_COLUMNS:
            cols.append(parse_mdy_date(c).alias(c))
        elif c in RETAIL_NUMBER_COLUMNS:
            cols.append(parse_number(c).alias(c))
        else:
            cols.append(F.col(c))
    return once.select(*cols)


def retail_parse_report(rows: DataFrame) -> DataFrame:
    """Per parsed column: how many data lines hold a value that failed to
    parse (blank values are counted as missing, not failed)."""
    data = rows.where(is_digits("row_id"))
    checks = {c: parse_mdy_date(c) for c in RETAIL_DATE_COLUMNS}
    checks.update({c: parse_number(c) for c in RETAIL_NUMBER_COLUMNS})
    aggs = [F.count_if(F.col(c).isNotNull() & (F.trim(F.col(c)) != "") & e.isNull()).alias(c)
            for c, e in checks.items()]
    wide = data.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("n_failed"))
                                          for c in checks])).alias("r")).select("r.*")


def load_retail_rows(rows: DataFrame, output_root: str | None = None) -> str:
    spark = rows.sparkSession
    run = _run_dir(spark, "retail_rows", output_root)
    typed_retail_rows(rows).write.mode("errorifexists").parquet(f"{run}/table")
    bad_id = ~is_digits("row_id") | F.trim("row_id").try_cast("long").isNull()
    rows.where(bad_id).write.mode("errorifexists").parquet(f"{run}/quarantine")
    retail_parse_report(rows).coalesce(1).write.mode("errorifexists").parquet(f"{run}/report")
    return run


def retail_rows_load_job(spark, tables_dir):
    run = load_retail_rows(read_table(spark, tables_dir, RETAIL_ROWS))
    return spark.read.parquet(f"{run}/table")


# Reviews

def load_review_lines(lines: DataFrame, output_root: str | None = None) -> str:
    """Typed review table, rejected lines with their raw text, and a
    one-row count of read, loaded and rejected lines."""
    spark = lines.sparkSession
    run = _run_dir(spark, "reviews", output_root)
    parse_review_lines(lines).write.mode("errorifexists").parquet(f"{run}/table")
    rejected_review_lines(lines).write.mode("errorifexists").parquet(f"{run}/quarantine")
    loaded = spark.read.parquet(f"{run}/table").agg(F.count(F.lit(1)).alias("n_loaded"))
    rejected = spark.read.parquet(f"{run}/quarantine").agg(F.count(F.lit(1)).alias("n_rejected"))
    read = lines.agg(F.count(F.lit(1)).alias("n_read"))
    with_one_row(with_one_row(read, loaded), rejected).coalesce(1).write.mode("errorifexists").parquet(
        f"{run}/report")
    return run


def review_json_load_job(spark, tables_dir):
    run = load_review_lines(read_table(spark, tables_dir, REVIEW_LINES))
    return spark.read.parquet(f"{run}/table").select(*REVIEW_COLUMNS)


# Timetable

def with_stop_time_types(stop_times: DataFrame) -> DataFrame:
    h, m, s = hms_parts("departure_time", 47)
    return (stop_times.withColumn("route_no", parse_int("route_short_name"))
            .withColumn("departure_sec", (h * 3600 + m * 60 + s).cast("int"))
            .withColumn("dep_hour", (h % 24).cast("int")))


def typed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Distinct rows with a valid route and time, plus route number,
    seconds after midnight and hour of day (hours 24-47 fold to 0-23)."""
    return (with_stop_time_types(stop_times.select(*STOP_TIME_COLUMNS).distinct())
            .where(F.col("route_no").isNotNull() & F.col("departure_sec").isNotNull()))


def load_stop_times(stop_times: DataFrame, output_root: str | None = None) -> str:
    spark = stop_times.sparkSession
    run = _run_dir(spark, "stop_times", output_root)
    typed_stop_times(stop_times).write.mode("errorifexists").parquet(f"{run}/table")
    bad = with_stop_time_types(stop_times).where(
        F.col("route_no").isNull() | F.col("departure_sec").isNull()).select(*STOP_TIME_COLUMNS)
    bad.write.mode("errorifexists").parquet(f"{run}/quarantine")
    return run


def stop_times_load_job(spark, tables_dir):
    run = load_stop_times(read_table(spark, tables_dir, STOP_TIMES))
    return spark.read.parquet(f"{run}/table")


# Accounts

def upsert_accounts(updates: DataFrame, table_dir: str | None, output_root: str | None = None) -> str:
    """Merge account rows (in table order, a later row a later version)
    into the account table at ``table_dir`` (None for a new table) and
    write the result as a new table folder, returned."""
    spark = updates.sparkSession
    current = None
    if table_dir is not None:
        current = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{table_dir}/table")
    merged = merge_versions(current, updates, ["custkey"], ACCOUNT_COLUMNS)
    run = _run_dir(spark, "accounts", output_root)
    merged.write.mode("errorifexists").parquet(f"{run}/table")
    return run


def accounts_latest_job(spark, tables_dir):
    """Merge the folder's account rows into its standing account table, a
    new version of which is written; returns that version."""
    updates = with_table_order(read_table(spark, tables_dir, ACCOUNTS))
    versions = shared_path(spark, "tables", f"accounts-{stable_key(tables_dir)}")
    current = newest_complete(spark, f"{versions}/*/table")
    run = upsert_accounts(updates, current and current.removesuffix("/table"), versions)
    return spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{run}/table")

"""Structured Streaming versions of the incremental analyses.

Each job reads a table folder as a file stream, keeps its progress in a
checkpoint folder under the shared root that is named after the job and
its input (so a restart finds it again), runs with ``availableNow`` to
consume what has arrived, and returns the current result as a batch
DataFrame.  Stopping a job at any point and starting it again neither
loses nor double counts rows:

* stateful aggregations keep their counts in the checkpointed state store
  and publish the complete result of every micro-batch, tagged with its
  batch id; readers take the newest batch (a replayed batch writes the
  same rows again, which ``distinct`` folds);
* per-batch partial counts are appended tagged with the batch id and
  summed on read after dropping replays the same way;
* the file sink of the trip ingest commits through the sink's own log,
  which is exactly-once by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.html import visible_line_text
from tallyframe.functions.labels import month_name
from tallyframe.functions.parsing import epoch_seconds_ntz, ntz_from_epoch_seconds, parse_int
from tallyframe.functions.words import words
from tallyframe.operators.joins import with_one_row
from tallyframe.operators.ranking import top_k
from tallyframe.plans.reviews import reviews_per_month
from tallyframe.plans.transit import TRAM_MAX_ROUTE
from tallyframe.session import shared_path, stable_key
from tallyframe.sources.reviews import parse_review_lines, rejected_review_lines
from tallyframe.sources.tables import (
    REVIEW_LINES, STOP_TIMES, TAXI_TRIPS, TEXT_LINES, TRIP_COLUMNS, TRIP_SCHEMA, stream_table, table_path)

EPOCH = "_batch"
# Part of every checkpoint folder name: raise it when a job's streaming
# plan changes in a way its saved state cannot follow.
STATE_VERSION = "3"


def stream_home(spark: SparkSession, job: str, source: str) -> str:
    """Stable folder of one streaming job over one input."""
    return shared_path(spark, "streams", f"{job}-{stable_key(job, source, STATE_VERSION)}")


def _run(writer, home: str) -> None:
    query = (writer.option("checkpointLocation", f"{home}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _append_tagged(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(path)
    return write


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def latest_complete_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest complete result published by a stateful job."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    snapshots = spark.read.parquet(path)
    newest = snapshots.agg(F.max(EPOCH).alias(EPOCH))
    return snapshots.join(newest, EPOCH).drop(EPOCH).distinct().select(*schema.fieldNames())


def summed_partials(spark: SparkSession, path: str, keys, counts) -> DataFrame:
    """Sum of per-batch partial counts, replayed batches counted once."""
    parts = spark.read.parquet(path).distinct()
    return parts.groupBy(*keys).agg(*[F.sum(c).cast("long").alias(c) for c in counts])


# Top pickup hours, kept in the state store.

HOUR_COUNTS = T.StructType([T.StructField("hour", T.IntegerType()),
                            T.StructField("n_trips", T.LongType())])


def stream_peak_hours(spark: SparkSession, tables_dir: str, k=10) -> DataFrame:
    source = table_path(tables_dir, TAXI_TRIPS)
    home = stream_home(spark, "peak_hours", source)
    counts = (stream_table(spark, tables_dir, TAXI_TRIPS).where(F.col("pickup_ts").isNotNull())
              .groupBy(F.hour("pickup_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n_trips")))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_append_tagged(f"{home}/counts")), home)
    return top_k(latest_complete_result(spark, f"{home}/counts", HOUR_COUNTS), "n_trips", k, ["hour"])


# Departures per stop and mode, kept in the state store.

STOP_COUNTS = T.StructType([T.StructField("stop_name", T.StringType()),
                            T.StructField("n", T.LongType()),
                            T.StructField("n_bus", T.LongType()),
                            T.StructField("n_tram", T.LongType())])


def stream_stop_departures(spark: SparkSession, tables_dir: str,
                           max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    source = table_path(tables_dir, STOP_TIMES)
    home = stream_home(spark, "stop_departures", source)
    rows = (stream_table(spark, tables_dir, STOP_TIMES)
            .withColumn("route", parse_int("route_short_name")).where(F.col("route").isNotNull()))
    counts = rows.groupBy("stop_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("route") > max_tram_route).alias("n_bus"),
        F.count_if(F.col("route") <= max_tram_route).alias("n_tram"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_append_tagged(f"{home}/counts")), home)
    return latest_complete_result(spark, f"{home}/counts", STOP_COUNTS)


# Word frequencies from per-batch partial counts.

def stream_word_frequencies(spark: SparkSession, tables_dir: str, min_length: int = 4,
                            min_count: int = 3) -> DataFrame:
    source = table_path(tables_dir, TEXT_LINES)
    home = stream_home(spark, "word_frequencies", source)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        tokens = batch.select(F.explode(words(visible_line_text("value"))).alias("word"))
        partial = (tokens.where(F.length("word") >= min_length)
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
        _append_tagged(f"{home}/partials")(partial, batch_id)

    _run(stream_table(spark, tables_dir, TEXT_LINES).writeStream.foreachBatch(count_batch), home)
    if not _exists(spark, f"{home}/partials"):
        return spark.createDataFrame([], "word string, n bigint")
    return summed_partials(spark, f"{home}/partials", ["word"], ["n"]).where(F.col("n") >= min_count)


# Reviews per month of the year, with rejected lines set aside.

def stream_reviews_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, REVIEW_LINES)
    home = stream_home(spark, "reviews_per_month", source)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        partial = reviews_per_month(parse_review_lines(batch)).select("month", "n_reviews")
        _append_tagged(f"{home}/partials")(partial, batch_id)
        _append_tagged(f"{home}/quarantine")(rejected_review_lines(batch), batch_id)
        batch.unpersist()

    _run(stream_table(spark, tables_dir, REVIEW_LINES).writeStream.foreachBatch(count_batch), home)
    if not _exists(spark, f"{home}/partials"):
        return spark.createDataFrame([], "month int, month_name string, n_reviews bigint")
    sums = summed_partials(spark, f"{home}/partials", ["month"], ["n_reviews"])
    return sums.select("month", month_name(F.col("month")).alias("month_name"), "n_reviews")


# Exactly-once ingest into a date-partitioned trip table.

TRIP_TABLE_SCHEMA = T.StructType(TRIP_SCHEMA.fields + [T.StructField("pickup_date", T.DateType())])


def stream_trip_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    source = table_path(tables_dir, TAXI_TRIPS)
    home = stream_home(spark, "trip_ingest", source)
    rows = (stream_table(spark, tables_dir, TAXI_TRIPS).withColumn("pickup_date", F.to_date("pickup_ts"))
            .hint("rebalance", "pickup_date"))
    _run(rows.writeStream.format("parquet").outputMode("append").partitionBy("pickup_date")
         .option("path", f"{home}/table"), home)
    if not _exists(spark, f"{home}/table"):
        return spark.createDataFrame([], TRIP_TABLE_SCHEMA)
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(f"{home}/table").select(*TRIP_COLUMNS, "pickup_date")


# Hourly event-time windows per zone with a two-hour lateness limit.

WINDOW_COUNTS = T.StructType([T.StructField("window_start", T.TimestampNTZType()),
                              T.StructField("zone", T.IntegerType()),
                              T.StructField("n_trips", T.LongType())])
WINDOW_KEYS = ["window_start", "zone"]


def zone_hour_counts(trips: DataFrame, start: str = "2018-01-01", end: str = "2018-04-01") -> DataFrame:
    """Trips per pickup zone in one-hour windows of pickup time, with the
    latest pickup of each.  Rows without a zone or outside [start, end) are
    dropped first, so a stray far-future record cannot close any window."""
    lo, hi = (F.lit(day).cast("timestamp_ntz") for day in (start, end))
    kept = trips.where(F.col("pickup_zone").isNotNull() & (F.col("pickup_ts") >= lo) & (F.col("pickup_ts") < hi))
    seconds = epoch_seconds_ntz("pickup_ts")
    return (kept.groupBy(ntz_from_epoch_seconds(seconds - F.pmod(seconds, F.lit(3600))).alias("window_start"),
                         F.col("pickup_zone").alias("zone"))
            .agg(F.count(F.lit(1)).alias("n_trips"), F.max("pickup_ts").alias("latest")))


def stream_zone_hourly_windows(spark: SparkSession, tables_dir: str, lateness_hours: int = 2) -> DataFrame:
    """Trips per zone and hour over the trip stream.

    Every batch adds its counts.  A window that ended ``lateness_hours``
    before the latest pickup seen is closed: its count is appended to the
    table of emitted windows once, and later rows no longer change it.
    Returns the emitted windows and, with their counts so far, the open ones;
    rows that arrive after a call are counted by the next."""
    source = table_path(tables_dir, TAXI_TRIPS)
    home = stream_home(spark, "zone_hourly_windows", source)
    partials, emitted = f"{home}/partials", f"{home}/windows"

    def unemitted(before: int | None = None) -> DataFrame:
        counts = summed_partials(spark, partials, WINDOW_KEYS, ["n_trips"])
        if not _exists(spark, emitted):
            return counts
        done = spark.read.parquet(emitted)
        done = done if before is None else done.where(F.col(EPOCH) < before)
        return counts.join(done.select(*WINDOW_KEYS).distinct(), WINDOW_KEYS, "left_anti")

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        _append_tagged(partials)(zone_hour_counts(batch), batch_id)
        latest = spark.read.parquet(partials).agg(F.max("latest").alias("_latest"))
        closes = F.col("window_start") + F.expr(f"INTERVAL {lateness_hours + 1} HOURS")
        closed = with_one_row(unemitted(batch_id), latest).where(closes <= F.col("_latest"))
        _append_tagged(emitted)(closed.select(*WINDOW_COUNTS.fieldNames()), batch_id)

    _run(stream_table(spark, tables_dir, TAXI_TRIPS).writeStream.foreachBatch(add_batch), home)
    if not _exists(spark, emitted):
        return spark.createDataFrame([], WINDOW_COUNTS)
    return spark.read.parquet(emitted).drop(EPOCH).distinct().unionByName(unemitted())

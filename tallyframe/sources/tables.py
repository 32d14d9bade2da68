"""The seven raw tables the jobs read, as stored in a folder of Parquet files.

Every job takes the folder as an argument and reads ``<folder>/<table>.parquet``.
Column pruning and filter pushdown reach the Parquet scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TAXI_TRIPS = "taxi_trips"
STOP_TIMES = "stop_times"
RETAIL_ROWS = "retail_rows"
ACCOUNTS = "accounts"
PURCHASE_ORDERS = "purchase_orders"
REVIEW_LINES = "review_lines"
TEXT_LINES = "text_lines"

TRIP_SCHEMA = T.StructType([
    T.StructField("vendor_id", T.IntegerType()),
    T.StructField("pickup_ts", T.TimestampNTZType()),
    T.StructField("dropoff_ts", T.TimestampNTZType()),
    T.StructField("passenger_count", T.IntegerType()),
    T.StructField("trip_distance", T.DoubleType()),
    T.StructField("rate_code", T.IntegerType()),
    T.StructField("store_fwd_flag", T.StringType()),
    T.StructField("pickup_zone", T.IntegerType()),
    T.StructField("dropoff_zone", T.IntegerType()),
    T.StructField("payment_type", T.IntegerType()),
    T.StructField("fare_amount", T.DoubleType()),
    T.StructField("extra", T.DoubleType()),
    T.StructField("mta_tax", T.DoubleType()),
    T.StructField("tip_amount", T.DoubleType()),
    T.StructField("tolls_amount", T.DoubleType()),
    T.StructField("surcharge", T.DoubleType()),
    T.StructField("total_amount", T.DoubleType()),
])
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

STOP_TIME_SCHEMA = T.StructType([
    T.StructField("course", T.StringType()),
    T.StructField("stop_code", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_name", T.StringType()),
    T.StructField("route_short_name", T.StringType()),
    T.StructField("trip_headsign", T.StringType()),
    T.StructField("direction_id", T.IntegerType()),
    T.StructField("departure_time", T.StringType()),
    T.StructField("is_theorical", T.IntegerType()),
    T.StructField("delay_sec", T.IntegerType()),
    T.StructField("dest_arr_code", T.StringType()),
])
STOP_TIME_COLUMNS = [f.name for f in STOP_TIME_SCHEMA.fields]

RETAIL_COLUMNS = [
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id",
    "customer_name", "segment", "country", "city", "state", "postal_code",
    "market_region", "product_id", "category", "sub_category", "product_name",
    "sales", "quantity", "discount", "profit",
]
RETAIL_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RETAIL_COLUMNS])

ACCOUNT_SCHEMA = T.StructType([
    T.StructField("custkey", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("nationkey", T.IntegerType()),
    T.StructField("phone", T.StringType()),
    T.StructField("acctbal", T.DoubleType()),
    T.StructField("mktsegment", T.StringType()),
    T.StructField("comment", T.StringType()),
])
ACCOUNT_COLUMNS = [f.name for f in ACCOUNT_SCHEMA.fields]

ORDER_SCHEMA = T.StructType([
    T.StructField("orderkey", T.LongType()),
    T.StructField("custkey", T.LongType()),
    T.StructField("orderstatus", T.StringType()),
    T.StructField("totalprice", T.DoubleType()),
    T.StructField("orderdate", T.DateType()),
    T.StructField("orderpriority", T.StringType()),
    T.StructField("clerk", T.StringType()),
    T.StructField("shippriority", T.IntegerType()),
    T.StructField("comment", T.StringType()),
])
ORDER_COLUMNS = [f.name for f in ORDER_SCHEMA.fields]

REVIEW_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("value", T.StringType()),
])

TEXT_LINE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("doc_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

SCHEMAS = {
    TAXI_TRIPS: TRIP_SCHEMA,
    STOP_TIMES: STOP_TIME_SCHEMA,
    RETAIL_ROWS: RETAIL_SCHEMA,
    ACCOUNTS: ACCOUNT_SCHEMA,
    PURCHASE_ORDERS: ORDER_SCHEMA,
    REVIEW_LINES: REVIEW_LINE_SCHEMA,
    TEXT_LINES: TEXT_LINE_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one raw table."""
    return spark.read.parquet(table_path(tables_dir, name))


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one raw table with its fixed schema.  A table
    stored as a folder streams the files that appear in it; a table stored
    as one file streams that file and any later file whose name starts
    with the same name (``taxi_trips.parquet.0002`` and so on)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(tables_dir, name)
    return reader.parquet(path if _is_dir(spark, path) else path + "*")

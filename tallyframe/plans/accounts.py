"""Customer accounts and their purchase orders.

``accounts`` may send a customer key more than once; a later row is a
later version.  Joins reduce accounts to one row per key before joining,
so a repeated account never multiplies orders.  Orders are aggregated per
key before they meet accounts wherever the result is per key, so a key
holding a large share of all orders is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.latest import latest_by_key, with_table_order
from tallyframe.operators.relational import collect_by, lookup_join, unique_per_key
from tallyframe.sources.tables import (
    ACCOUNT_COLUMNS, ACCOUNTS, ORDER_COLUMNS, PURCHASE_ORDERS, read_table)
from tallyframe.sources.text import split_by_field_count


def _accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ACCOUNTS)


def _orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PURCHASE_ORDERS)


def account_names(accounts: DataFrame) -> DataFrame:
    """One row per custkey with the greatest of its names."""
    return unique_per_key(accounts, "custkey", {"name": "name"})


def order_comment_pairs(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Each order whose custkey names an account, with that account's name
    (many-to-one lookup; the optimizer broadcasts the account side when
    its measured size allows, else sort-merges)."""
    return lookup_join(orders, accounts, "custkey", {"name": "name"}).select(
        "orderkey", "custkey", "name", "comment")


def customer_order_comments(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per custkey with an account and orders: the name and every non-null
    order comment, sorted.  Comments are listed per key first (partial
    aggregation map-side), then matched to the one-row-per-key accounts."""
    per_key = collect_by(orders.where(F.col("custkey").isNotNull()), ["custkey"], "comment", "comments")
    return per_key.join(account_names(accounts), "custkey", "inner").select(
        "custkey", "name", "comments")


def customer_order_stats(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Per account (accounts without orders included): orders, their total
    price (0 when none), and first and last order dates."""
    per_key = (orders.where(F.col("custkey").isNotNull()).groupBy("custkey")
               .agg(F.count(F.lit(1)).alias("n_orders"), F.sum("totalprice").alias("_tp"),
                    F.min("orderdate").alias("first_order"), F.max("orderdate").alias("last_order")))
    return (account_names(accounts).join(per_key, "custkey", "left")
            .select("custkey", "name",
                    F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"),
                    F.coalesce("_tp", F.lit(0.0)).alias("total_price"),
                    "first_order", "last_order"))


def orphan_orders(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders whose custkey is null or names no account (an anti join;
    a null key never matches and is kept)."""
    keys = accounts.select("custkey").distinct()
    return orders.join(keys, ["custkey"], "left_anti").select(
        "orderkey", "custkey", "orderdate", "totalprice")


def account_key_conflicts(accounts: DataFrame) -> DataFrame:
    """Keys sent more than once with differing contents: all rows, distinct
    versions (nulls equal) and distinct names, sorted."""
    versions = accounts.groupBy(*ACCOUNT_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    return (versions.groupBy("custkey")
            .agg(F.sum("_m").cast("long").alias("n_rows"),
                 F.count(F.lit(1)).alias("n_versions"),
                 F.array_sort(F.collect_set("name")).alias("names"))
            .where(F.col("n_versions") >= 2))


def accounts_latest(accounts: DataFrame) -> DataFrame:
    """One current row per custkey: all columns of its last row in table
    order, nulls included."""
    return latest_by_key(with_table_order(accounts), ["custkey"], ACCOUNT_COLUMNS)


def segment_order_totals(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders, distinct ordering customers and total price per market
    segment, each order taken under the segment of its account's current
    (last) version.  Orders are first totalled per custkey, so a customer
    with a large share of the orders adds one row to the join."""
    current = latest_by_key(with_table_order(accounts), ["custkey"], ACCOUNT_COLUMNS).select(
        "custkey", "mktsegment")
    per_key = (orders.where(F.col("custkey").isNotNull()).groupBy("custkey")
               .agg(F.count(F.lit(1)).alias("_n"), F.sum("totalprice").alias("_p")))
    return (per_key.join(current, "custkey", "inner").groupBy("mktsegment")
            .agg(F.sum("_n").cast("long").alias("n_orders"), F.count(F.lit(1)).alias("n_customers"),
                 F.sum("_p").alias("total_price")))


def _plain_text(c):
    """A field as dump text: empty for null, dates as yyyy-MM-dd."""
    return F.coalesce(F.col(c).cast("string"), F.lit(""))


def mixed_dump_lines(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Both tables as one pipe-delimited dump, each row its fields in column
    order with a trailing '|': (source, source_key, line)."""
    acc = accounts.select(F.lit("accounts").alias("source"), F.col("custkey").alias("source_key"),
                          F.concat(F.concat_ws("|", *[_plain_text(c) for c in ACCOUNT_COLUMNS]),
                                   F.lit("|")).alias("line"))
    orc = orders.select(F.lit("purchase_orders").alias("source"), F.col("orderkey").alias("source_key"),
                        F.concat(F.concat_ws("|", *[_plain_text(c) for c in ORDER_COLUMNS]),
                                 F.lit("|")).alias("line"))
    return acc.unionByName(orc)


def split_mixed_dump(accounts: DataFrame, orders: DataFrame) -> DataFrame:
    """Classify the lines of a mixed dump by field count: 8 fields is a
    customer, 9 an order, anything else other."""
    lines = mixed_dump_lines(accounts, orders)
    return split_by_field_count(lines, "line", "|", {8: "customer", 9: "order"}).select(
        "source", "source_key", "n_fields", "kind")


def order_comment_pairs_job(spark, tables_dir):
    return order_comment_pairs(_accounts(spark, tables_dir), _orders(spark, tables_dir))


def customer_order_comments_job(spark, tables_dir):
    return customer_order_comments(_accounts(spark, tables_dir), _orders(spark, tables_dir))


def customer_order_stats_job(spark, tables_dir):
    return customer_order_stats(_accounts(spark, tables_dir), _orders(spark, tables_dir))


def orphan_orders_job(spark, tables_dir):
    return orphan_orders(_accounts(spark, tables_dir), _orders(spark, tables_dir))


def account_key_conflicts_job(spark, tables_dir):
    return account_key_conflicts(_accounts(spark, tables_dir))


def segment_order_totals_job(spark, tables_dir):
    return segment_order_totals(_accounts(spark, tables_dir), _orders(spark, tables_dir))


def split_mixed_dump_job(spark, tables_dir):
    return split_mixed_dump(_accounts(spark, tables_dir), _orders(spark, tables_dir))


# Reference SQL (DuckDB) stating what each analysis returns.

ORDER_COMMENT_PAIRS_SQL = ("SELECT o.orderkey, o.custkey, a.name, o.comment FROM purchase_orders o "
                           "JOIN (SELECT custkey, max(name) AS name FROM accounts GROUP BY 1) a USING (custkey)")
CUSTOMER_ORDER_COMMENTS_SQL = ("SELECT o.custkey, a.name, "
                               "coalesce(list_sort(list(o.comment) FILTER (WHERE o.comment IS NOT NULL)), []) "
                               "AS comments FROM purchase_orders o "
                               "JOIN (SELECT custkey, max(name) AS name FROM accounts GROUP BY 1) a USING (custkey) "
                               "GROUP BY 1, 2")
CUSTOMER_ORDER_STATS_SQL = ("SELECT a.custkey, a.name, count(o.orderkey) AS n_orders, "
                            "coalesce(sum(o.totalprice), 0) AS total_price, min(o.orderdate) AS first_order, "
                            "max(o.orderdate) AS last_order "
                            "FROM (SELECT custkey, max(name) AS name FROM accounts GROUP BY 1) a "
                            "LEFT JOIN purchase_orders o USING (custkey) GROUP BY 1, 2")
ORPHAN_ORDERS_SQL = ("SELECT orderkey, custkey, orderdate, totalprice FROM purchase_orders o "
                     "WHERE custkey IS NULL OR NOT EXISTS (SELECT 1 FROM accounts a WHERE a.custkey = o.custkey)")
ACCOUNT_KEY_CONFLICTS_SQL = (f"WITH v AS (SELECT {', '.join(ACCOUNT_COLUMNS)}, count(*) AS m FROM accounts GROUP BY ALL) "
                             f"SELECT custkey, sum(m) AS n_rows, count(*) AS n_versions, "
                             f"list_sort(list(DISTINCT name) FILTER (WHERE name IS NOT NULL)) AS names "
                             f"FROM v GROUP BY 1 HAVING count(*) >= 2")

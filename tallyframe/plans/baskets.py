"""Customers and baskets of the retail export: cohort retention, and
products sold together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import is_digits, parse_mdy_date
from tallyframe.functions.sql_text import sql_mdy
from tallyframe.operators.joins import with_one_row
from tallyframe.sources.tables import RETAIL_ROWS, read_table


def _month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def customer_retention(rows: DataFrame) -> DataFrame:
    """Per month of first order and later month: how many of the cohort's
    customers ordered then, and their share of it.  Lines without a valid
    order date are left out.  Lines shrink to one row per customer and month
    before anything is compared."""
    months = (rows.select("customer_id", F.trunc(parse_mdy_date("order_date"), "month").alias("month"))
              .where(F.col("month").isNotNull()).distinct())
    first = F.min("month").over(Window.partitionBy("customer_id"))
    active = (months.withColumn("_first", first)
              .groupBy("_first", (_month_number("month") - _month_number("_first")).cast("int").alias("months_since"))
              .agg(F.count("*").alias("n_customers")))
    size = F.max(F.when(F.col("months_since") == 0, F.col("n_customers"))).over(Window.partitionBy("_first"))
    return active.withColumn("cohort_size", size).select(
        F.date_format("_first", "yyyy-MM").alias("cohort_month"), "months_since", "n_customers", "cohort_size",
        (F.col("n_customers") / F.col("cohort_size")).alias("retention"))


def products_bought_together(rows: DataFrame) -> DataFrame:
    """Every pair of products that an order holds together, with the number
    of such orders and the lift: how many times more often than if the two
    were bought independently.  Header lines and repeats do not count."""
    items = rows.where(is_digits("row_id")).select("order_id", "product_id").distinct()
    orders = items.agg(F.count_distinct("order_id").alias("_orders"))
    sold = items.groupBy("product_id").agg(F.count("*").alias("_sold"))
    left = items.withColumnRenamed("product_id", "product_a")
    right = items.withColumnRenamed("product_id", "product_b")
    pairs = (left.join(right, "order_id").where(F.col("product_a") < F.col("product_b"))
             .groupBy("product_a", "product_b").agg(F.count("*").alias("n_orders")))
    for side in ("a", "b"):
        pairs = pairs.join(sold.select(F.col("product_id").alias(f"product_{side}"), F.col("_sold").alias(f"_{side}")),
                           f"product_{side}")
    lift = F.col("n_orders").cast("double") * F.col("_orders") / (F.col("_a").cast("double") * F.col("_b"))
    return with_one_row(pairs, orders).select("product_a", "product_b", "n_orders", lift.alias("lift"))


def customer_retention_job(spark, tables_dir):
    return customer_retention(read_table(spark, tables_dir, RETAIL_ROWS))


def products_bought_together_job(spark, tables_dir):
    return products_bought_together(read_table(spark, tables_dir, RETAIL_ROWS))


CUSTOMER_RETENTION_SQL = f"""
WITH months AS (SELECT DISTINCT customer_id, date_trunc('month', {sql_mdy('order_date')}) AS month
                FROM retail_rows WHERE {sql_mdy('order_date')} IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort FROM months GROUP BY customer_id),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM firsts GROUP BY cohort)
SELECT strftime(cohort, '%Y-%m') AS cohort_month,
       CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since,
       count(*) AS n_customers, cohort_size, count(*) / cohort_size AS retention
FROM months JOIN firsts USING (customer_id) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM retail_rows WHERE regexp_full_match(trim(row_id), '[0-9]+')),
sold AS (SELECT product_id, count(*) AS n FROM items GROUP BY product_id),
pairs AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_orders
          FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY ALL)
SELECT product_a, product_b, n_orders,
       n_orders * (SELECT count(DISTINCT order_id) FROM items) / (a.n * b.n) AS lift
FROM pairs JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
"""

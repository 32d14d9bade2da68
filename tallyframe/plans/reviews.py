"""Product review analyses over parsed review records.

Reviewers are grouped by display name, compared exactly, so namesakes with
different reviewer ids merge; records without a string name are left out
of the per-name rankings.  Repeated lines count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.labels import MONTH_NAMES, month_name
from tallyframe.functions.sql_text import sql_review_records
from tallyframe.functions.words import word_count, word_count_compat, words
from tallyframe.operators.ranking import top_k, top_k_per_group
from tallyframe.sources.reviews import parse_review_lines, utc_date
from tallyframe.sources.tables import REVIEW_LINES, read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_review_lines(read_table(spark, tables_dir, REVIEW_LINES))


def _named(records: DataFrame) -> DataFrame:
    return records.where(F.col("reviewer_name").isNotNull())


def most_active_reviewers(records: DataFrame, k=10) -> DataFrame:
    """The k names with the most reviews."""
    counts = _named(records).groupBy("reviewer_name").agg(F.count(F.lit(1)).alias("n_reviews"))
    return top_k(counts, "n_reviews", k, ["reviewer_name"])


def reviews_per_month(records: DataFrame) -> DataFrame:
    """Reviews per month of the year, all years pooled.  The month is the
    text of ``reviewTime`` before its first space or comma, read as a whole
    number; numbers outside 1-12 are labelled 'Invalid month'."""
    head = F.regexp_extract("review_time", r"^([^ ,]*)", 1)
    month = F.when(head.rlike(r"^[0-9]+$"), head.try_cast("int"))
    return (records.select(month.alias("month")).where(F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("n_reviews"))
            .select("month", month_name(F.col("month")).alias("month_name"), "n_reviews"))


def most_helpful_reviewers(records: DataFrame, k=30, compat: bool = False) -> DataFrame:
    """The k names with the highest mean helpfulness, a review's score
    being helpful votes over total votes (0 without votes); means of 0 are
    left out.  ``compat`` scores each review by whole-number division."""
    rows = _named(records).where(F.col("helpful_yes").isNotNull() & F.col("helpful_total").isNotNull())
    if compat:
        score = F.when(F.col("helpful_total") == 0, F.lit(0)).otherwise(
            F.try_divide(F.col("helpful_yes"), F.col("helpful_total")).cast("long"))
    else:
        score = F.when(F.col("helpful_total") == 0, F.lit(0.0)).otherwise(
            F.col("helpful_yes") / F.col("helpful_total"))
    means = (rows.groupBy("reviewer_name").agg(F.avg(score.cast("double")).alias("avg_helpfulness"))
             .where(F.col("avg_helpfulness") > 0))
    return top_k(means, "avg_helpfulness", k, ["reviewer_name"])


def most_verbose_reviewers(records: DataFrame, k=30, total_words_above: int = 10,
                           compat: bool = False) -> DataFrame:
    """The k names with the longest reviews on average, among names with
    more than ``total_words_above`` words in total.  ``compat`` counts one
    more word for empty text and for text that starts with whitespace and
    holds a word, and truncates the mean to a whole number."""
    rows = _named(records).where(F.col("review_text").isNotNull())
    n_words = word_count_compat("review_text") if compat else word_count("review_text")
    per_name = rows.groupBy("reviewer_name").agg(
        F.sum(n_words).cast("long").alias("total_words"), F.count(F.lit(1)).alias("_n"))
    avg = (F.col("total_words") / F.col("_n")).cast("long") if compat else \
        F.col("total_words") / F.col("_n")
    means = (per_name.where(F.col("total_words") > total_words_above)
             .select("reviewer_name", "total_words", avg.alias("avg_words")))
    return top_k(means, "avg_words", k, ["reviewer_name"])


def unhappiest_reviewers(records: DataFrame, k=30, rating_sum_above: float = 10) -> DataFrame:
    """The k names with the lowest mean rating among names whose ratings
    sum above ``rating_sum_above`` (a sum, not a count)."""
    rows = _named(records).where(F.col("rating").isNotNull())
    means = (rows.groupBy("reviewer_name")
             .agg(F.sum("rating").alias("_sum"), F.avg("rating").alias("avg_rating"))
             .where(F.col("_sum") > rating_sum_above).select("reviewer_name", "avg_rating"))
    return top_k(means, "avg_rating", k, ["reviewer_name"], ascending=True)


def rating_turning_points(records: DataFrame) -> DataFrame:
    """The day from which each product's ratings changed most.

    Every day on which a product was rated, but the first, splits its ratings
    in those before and those from then on.  The strength of a split is the
    difference of their means squared, times the product of their numbers over
    the sum.  The strongest split counts, the earliest of equals (to a
    billionth); products whose mean never changes are left out.  Ratings are
    summed per product and day first."""
    days = records.where(F.col("asin").isNotNull() & F.col("rating").between(1, 5)
                         & F.col("review_unix_ts").between(0, 9_999_999_999)).groupBy(
        "asin", utc_date(F.col("review_unix_ts")).alias("change_date")).agg(F.sum("rating").alias("_sum"), F.count("*").alias("_n"))
    product = Window.partitionBy("asin")
    earlier = product.orderBy("change_date").rowsBetween(Window.unboundedPreceding, -1)
    split = days.select("asin", "change_date", F.sum("_n").over(product).alias("n_ratings"),
                        F.sum("_sum").over(product).alias("_all"), F.sum("_n").over(earlier).alias("_b"),
                        F.sum("_sum").over(earlier).alias("_before")).where("_b IS NOT NULL")
    after = F.col("n_ratings") - F.col("_b")
    means = split.withColumns({"mean_before": F.col("_before") / F.col("_b"),
                               "mean_after": (F.col("_all") - F.col("_before")) / after})
    change = F.col("mean_after") - F.col("mean_before")
    strengths = means.withColumn("strength", F.col("_b") * after / F.col("n_ratings") * change * change)
    found = F.struct("change_date", "n_ratings", "mean_before", "mean_after", "strength")
    strong = strengths.withColumn("_most", F.max("strength").over(product)).where(
        (F.col("_most") > 1e-12) & (F.col("strength") >= F.col("_most") * (1 - 1e-9)))
    return strong.groupBy("asin").agg(F.min(found).alias("_found")).select(
        "asin", "_found.n_ratings", "_found.change_date", "_found.mean_before", "_found.mean_after", "_found.strength")


def monthly_review_trend(records: DataFrame) -> DataFrame:
    """Reviews, rated reviews and mean rating per calendar month ('yyyy-MM',
    UTC) of the review's unix time."""
    month = F.date_format(utc_date(F.col("review_unix_ts")), "yyyy-MM")
    return (records.where(F.col("review_unix_ts").isNotNull())
            .groupBy(month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("avg_rating")))


def review_top_words_by_rating(records: DataFrame, k=20, min_length: int = 4) -> DataFrame:
    """The k most frequent words of at least ``min_length`` code points in
    the review texts of each whole star rating 1-5, numbered 1..k."""
    rated = records.where(F.col("review_text").isNotNull() & F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0))
    tokens = rated.select(F.col("rating").cast("int").alias("rating"),
                          F.explode(words("review_text")).alias("word"))
    counts = (tokens.where(F.length("word") >= min_length)
              .groupBy("rating", "word").agg(F.count(F.lit(1)).alias("n")))
    return top_k_per_group(counts, ["rating"], "n", k, ["word"]).select("rating", "rank", "word", "n")


def reviewer_profiles(records: DataFrame) -> DataFrame:
    """Per reviewer id: reviews, rated reviews, mean rating, and first and
    last review dates (UTC).  Lines with identical text count once."""
    return (records.where(F.col("reviewer_id").isNotNull())
            .groupBy("reviewer_id")
            .agg(F.count(F.lit(1)).alias("n_reviews"),
                 F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("avg_rating"),
                 F.min("_day").alias("first_review"),
                 F.max("_day").alias("last_review")))


def approx_distinct_reviewers(records: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct reviewer ids and distinct reviewer names from
    HyperLogLog sketches of 2^``lg_k`` buckets (relative standard error
    about 1.04 / 2^(lg_k/2), 0.4% at the default); each task builds its own
    sketch and only the sketches are merged."""
    est = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")
    return records.agg(est("reviewer_id").alias("n_ids_est"), est("reviewer_name").alias("n_names_est"))


def most_reviewed_products(records: DataFrame, k=10) -> DataFrame:
    """The k products (asin) with the most reviews, with their rated
    reviews and mean rating; ties by asin.  Repeated lines count each time."""
    counts = (records.where(F.col("asin").isNotNull()).groupBy("asin")
              .agg(F.count(F.lit(1)).alias("n_reviews"), F.count("rating").alias("n_rated"),
                   F.avg("rating").alias("avg_rating")))
    return top_k(counts, "n_reviews", k, ["asin"])


def _unique_line_records(spark, tables_dir):
    lines = read_table(spark, tables_dir, REVIEW_LINES)
    once = lines.groupBy("value").agg(F.min("line_id").alias("line_id"))
    return parse_review_lines(once).withColumn("_day", utc_date(F.col("review_unix_ts")))


def most_active_reviewers_job(spark, tables_dir):
    return most_active_reviewers(_records(spark, tables_dir))


def reviews_per_month_job(spark, tables_dir):
    return reviews_per_month(_records(spark, tables_dir))


def most_helpful_reviewers_job(spark, tables_dir):
    return most_helpful_reviewers(_records(spark, tables_dir))


def most_helpful_reviewers_compat_job(spark, tables_dir):
    return most_helpful_reviewers(_records(spark, tables_dir), compat=True)


def most_verbose_reviewers_job(spark, tables_dir):
    return most_verbose_reviewers(_records(spark, tables_dir))


def most_verbose_reviewers_compat_job(spark, tables_dir):
    return most_verbose_reviewers(_records(spark, tables_dir), compat=True)


def unhappiest_reviewers_job(spark, tables_dir):
    return unhappiest_reviewers(_records(spark, tables_dir))


def monthly_review_trend_job(spark, tables_dir):
    return monthly_review_trend(_records(spark, tables_dir))


def review_top_words_by_rating_job(spark, tables_dir):
    return review_top_words_by_rating(_records(spark, tables_dir))


def reviewer_profiles_job(spark, tables_dir):
    return reviewer_profiles(_unique_line_records(spark, tables_dir))


def most_reviewed_products_job(spark, tables_dir):
    return most_reviewed_products(_records(spark, tables_dir))


def approx_distinct_reviewers_job(spark, tables_dir):
    return approx_distinct_reviewers(_records(spark, tables_dir))


def rating_turning_points_job(spark, tables_dir):
    return rating_turning_points(_records(spark, tables_dir))


# Reference SQL (DuckDB) stating what each analysis returns.

_RECORDS = f"WITH r AS ({sql_review_records()})"

MOST_ACTIVE_REVIEWERS_SQL = (f"{_RECORDS} SELECT reviewer_name, count(*) AS n_reviews FROM r "
                             f"WHERE reviewer_name IS NOT NULL GROUP BY 1 ORDER BY n_reviews DESC, reviewer_name LIMIT 10")
REVIEWS_PER_MONTH_SQL = (f"{_RECORDS}, m AS (SELECT regexp_extract(review_time, '^([^ ,]*)', 1) AS h FROM r) "
                         f"SELECT CAST(h AS INTEGER) AS month, CASE CAST(h AS INTEGER) "
                         + " ".join(f"WHEN {i} THEN '{n}'" for i, n in MONTH_NAMES.items())
                         + " ELSE 'Invalid month' END AS month_name, count(*) AS n_reviews FROM m "
                         "WHERE regexp_full_match(h, '[0-9]+') GROUP BY 1")
_HELPFUL = ("{records} SELECT reviewer_name, avg({score}) AS avg_helpfulness FROM r "
            "WHERE reviewer_name IS NOT NULL AND helpful_yes IS NOT NULL AND helpful_total IS NOT NULL "
            "GROUP BY 1 HAVING avg({score}) > 0 "
            "ORDER BY avg_helpfulness DESC, reviewer_name LIMIT 30")
MOST_HELPFUL_REVIEWERS_SQL = _HELPFUL.format(
    records=_RECORDS, score="CASE WHEN helpful_total = 0 THEN 0.0 ELSE helpful_yes / helpful_total END")
MOST_HELPFUL_WHOLE_DIVISION_SQL = _HELPFUL.format(
    records=_RECORDS, score="CAST(CASE WHEN helpful_total = 0 THEN 0 ELSE helpful_yes // helpful_total END AS DOUBLE)")
UNHAPPIEST_REVIEWERS_SQL = (f"{_RECORDS} SELECT reviewer_name, avg(rating) AS avg_rating FROM r "
                            f"WHERE reviewer_name IS NOT NULL AND rating IS NOT NULL GROUP BY 1 HAVING sum(rating) > 10 "
                            f"ORDER BY avg_rating, reviewer_name LIMIT 30")
MONTHLY_REVIEW_TREND_SQL = (f"{_RECORDS} SELECT strftime(to_timestamp(review_unix_ts) AT TIME ZONE 'UTC', '%Y-%m') AS month, "
                            f"count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating FROM r "
                            f"WHERE review_unix_ts IS NOT NULL GROUP BY 1")
REVIEWER_PROFILES_SQL = (f"WITH u AS (SELECT min(line_id) AS line_id, value FROM review_lines GROUP BY value), "
                         f"r AS ({sql_review_records().replace('FROM review_lines', 'FROM u')}) "
                         f"SELECT reviewer_id, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating, "
                         f"CAST(min(to_timestamp(review_unix_ts) AT TIME ZONE 'UTC') AS DATE) AS first_review, "
                         f"CAST(max(to_timestamp(review_unix_ts) AT TIME ZONE 'UTC') AS DATE) AS last_review "
                         f"FROM r WHERE reviewer_id IS NOT NULL GROUP BY 1")
MOST_REVIEWED_PRODUCTS_SQL = (
    "WITH r AS (" + sql_review_records(
        extra=", (CASE WHEN json_type(value, '$.asin') = 'VARCHAR' THEN value->>'$.asin' END) AS asin") + ") "
    f"SELECT asin, count(*) AS n_reviews, count(rating) AS n_rated, avg(rating) AS avg_rating FROM r "
    f"WHERE asin IS NOT NULL GROUP BY 1 ORDER BY n_reviews DESC, asin LIMIT 10")
RATING_TURNING_POINTS_SQL = (
    f"WITH r AS ({sql_review_records(", CASE WHEN json_type(value, '$.asin') = 'VARCHAR' THEN value->>'$.asin' END AS asin")}), "
    f"d AS (SELECT asin, CAST(to_timestamp(review_unix_ts) AT TIME ZONE 'UTC' AS DATE) AS day, sum(rating) AS s, count(*) AS n "
    f"FROM r WHERE asin IS NOT NULL AND rating BETWEEN 1 AND 5 AND review_unix_ts BETWEEN 0 AND 9999999999 GROUP BY 1, 2), "
    f"b AS (SELECT x.asin, x.day, sum(y.n) AS n, sum(y.n) FILTER (WHERE y.day < x.day) AS b, "
    f"sum(y.s) FILTER (WHERE y.day < x.day) / sum(y.n) FILTER (WHERE y.day < x.day) AS mean_before, "
    f"sum(y.s) FILTER (WHERE y.day >= x.day) / sum(y.n) FILTER (WHERE y.day >= x.day) AS mean_after "
    f"FROM d x JOIN d y USING (asin) GROUP BY 1, 2), "
    f"p AS (SELECT *, b * (n - b) / n * (mean_after - mean_before) ** 2 AS strength FROM b WHERE b IS NOT NULL) "
    f"SELECT asin, CAST(n AS BIGINT) AS n_ratings, day AS change_date, mean_before, mean_after, strength FROM p "
    f"WHERE strength > 1e-12 AND strength >= (SELECT max(strength) FROM p q WHERE q.asin = p.asin) * (1 - 1e-9) "
    f"QUALIFY row_number() OVER (PARTITION BY asin ORDER BY day) = 1")

"""Products recommended to every reviewer, from star ratings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.joins import with_one_row
from tallyframe.operators.numbering import row_number
from tallyframe.session import new_run_dir, shared_path
from tallyframe.sources.reviews import parse_review_lines
from tallyframe.sources.tables import REVIEW_LINES, read_table


SENT_PLACES = 10_000


def _error(guess: Column) -> Column:
    return F.sqrt(F.avg(F.pow(guess - F.col("rating"), F.lit(2))))


def _offsets(ratings: DataFrame, key: str, rest: Column, name: str, damping: float) -> DataFrame:
    """Per key, the mean of what is left of its ratings, drawn to 0 as if
    ``damping`` more ratings had left nothing."""
    return ratings.groupBy(key).agg((F.sum(rest) / (F.count("*") + damping)).alias(name), F.count("*").alias(f"{name}_n"))


def first_free_places(taken: DataFrame, reviewers: DataFrame, k: int) -> DataFrame:
    """The first ``k`` places, from 1, that each reviewer has not taken:
    reviewer_id, _own, place and rank.  ``taken`` has distinct rows of
    reviewer_id and place; ``reviewers`` has reviewer_id and _own.

    Only places taken are sorted.  After a place with b taken up to it, the
    free ones have the ranks from place - b + 1 to the next place taken."""
    starts = reviewers.select("reviewer_id", F.lit(0).alias("place"), "_own")
    marks = starts.union(taken.select("reviewer_id", "place", F.lit(None).cast("double")))
    by_place = Window.partitionBy("reviewer_id").orderBy("place")
    gaps = marks.select("reviewer_id", "place", F.first("_own").over(by_place).alias("_own"),
                        (F.row_number().over(by_place) - 1).alias("_before"), F.lead("place").over(by_place).alias("_next"))
    first = F.col("place") - F.col("_before") + 1
    last = F.least(F.lit(k), F.col("_next") - 1 - F.col("_before"))
    return gaps.where(first <= last).select(
        "reviewer_id", "_own", "_before", F.explode(F.sequence(first, last)).alias("rank")).select(
        "reviewer_id", "_own", (F.col("rank") + F.col("_before")).alias("place"), "rank")


def reviewer_recommendations(records: DataFrame, k: int = 10, holdout_mod: int = 10, damping: float = 10.0,
                             output_root: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The ``k`` products with the highest predicted rating among those a
    reviewer has not rated, and a one-row table of the held-out error.

    A prediction is the mean rating plus what the product and the reviewer
    usually add to it, within 1 to 5 stars.  All reviewers thus share one
    order of products, and someone with r ratings finds their ``k`` within its
    first r + k: the work grows with the ratings, not with reviewers times
    products.  Records whose line id ``holdout_mod`` divides only measure the
    error, against that of always predicting the mean."""
    spark = records.sparkSession
    folder = new_run_dir(spark, "recommendations", output_root or shared_path(spark, "models"))
    rated = records.where(F.col("reviewer_id").isNotNull() & F.col("asin").isNotNull() & F.col("rating").between(1, 5))
    held = F.col("line_id") % holdout_mod == 0
    rated.select("reviewer_id", "asin", "rating", held.alias("held")).write.parquet(f"{folder}/ratings")
    rated = spark.read.parquet(f"{folder}/ratings")
    train = rated.where("NOT held").groupBy("reviewer_id", "asin").agg(F.avg("rating").alias("rating"))
    mean = train.agg(F.avg("rating").alias("_mean"))
    centred = with_one_row(train, mean).withColumn("_rest", F.col("rating") - F.col("_mean"))
    _offsets(centred, "asin", F.col("_rest"), "_item", damping).write.parquet(f"{folder}/products")
    products = spark.read.parquet(f"{folder}/products")
    own = centred.join(products, "asin").withColumn("_rest", F.col("_rest") - F.col("_item"))
    _offsets(own, "reviewer_id", F.col("_rest"), "_own", damping).write.parquet(f"{folder}/reviewers")
    reviewers = spark.read.parquet(f"{folder}/reviewers")
    predicted = F.greatest(F.lit(1.0), F.least(F.lit(5.0), F.col("_mean") + F.col("_item") + F.col("_own")))

    tested = with_one_row(rated.where("held").join(products, "asin").join(reviewers, "reviewer_id"), mean)
    tested.agg(F.count("*").alias("n_heldout"), _error(predicted).alias("rmse_model"),
               _error(F.col("_mean")).alias("rmse_baseline")).write.parquet(f"{folder}/evaluation")

    deepest = (reviewers.agg(F.max("_own_n")).first()[0] or 0) + k
    best = [F.col("_item").desc(), F.col("asin")]
    order = row_number(products, best, "place").where(F.col("place") <= deepest).select(
        F.col("place").cast("int").alias("place"), "asin", "_item")

    def placed(rows: DataFrame, key: str) -> DataFrame:
        # Nearly everyone gets or rated some of the first products, so these go to all tasks.
        found = rows.join(F.broadcast(order.where(F.col("place") <= SENT_PLACES)), key)
        if deepest <= SENT_PLACES:
            return found
        further = F.col("place") > SENT_PLACES
        return found.union((rows.where(further) if key == "place" else rows).join(order.where(further), key))

    taken = placed(train.select("reviewer_id", "asin"), "asin").select("reviewer_id", "place")
    offered = placed(first_free_places(taken, reviewers, k), "place")
    result = with_one_row(offered, mean).select("reviewer_id", "rank", "asin", predicted.alias("predicted_rating"))
    return result, spark.read.parquet(f"{folder}/evaluation")


def reviewer_recommendations_job(spark, tables_dir):
    return reviewer_recommendations(parse_review_lines(read_table(spark, tables_dir, REVIEW_LINES)))[0]

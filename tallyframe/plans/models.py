"""Learned models with Spark ML: star rating from review text, and card
tip amount from trip attributes.  Training and scoring are distributed
Spark ML stages; the fitted pipeline is saved under the shared output root
next to a one-row evaluation table.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Imputer, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import epoch_seconds_ntz
from tallyframe.operators.joins import with_one_row
from tallyframe.session import new_run_dir, shared_path
from tallyframe.sources.reviews import parse_review_lines
from tallyframe.sources.tables import REVIEW_LINES, TAXI_TRIPS, read_table


def _model_dir(spark: SparkSession, name: str, output_root: str | None) -> str:
    return new_run_dir(spark, name, output_root or shared_path(spark, "models"))


def _clip(c, lo: float, hi: float):
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def rating_split(records: DataFrame, holdout_mod: int = 5):
    """(training rows, held-out rows): records with text; a record is held
    out when its line id is divisible by ``holdout_mod``.  Training rows
    also need a 1-5 label; the class they teach is the label in whole stars."""
    rows = records.where(F.col("review_text").isNotNull()).select(
        "line_id", "review_text",
        F.when(F.col("rating").between(1, 5), F.col("rating")).alias("label")).withColumn(
        "stars", F.round("label"))
    held = (F.col("line_id") % holdout_mod) == 0
    return rows.where(~held & F.col("label").isNotNull()), rows.where(held)


def fit_rating_model(train: DataFrame):
    """Which lower-cased words a review uses (hashed, present or not) into a
    multinomial logistic regression over the star classes."""
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="review_text", outputCol="_words", pattern=r"\W+"),
        HashingTF(inputCol="_words", outputCol="features", numFeatures=1 << 16, binary=True),
        LogisticRegression(featuresCol="features", labelCol="stars", regParam=0.1,
                           maxIter=30, family="multinomial"),
    ])
    return pipeline.fit(train)


def median_class(probability) -> "Column":
    """The class at which the cumulative predicted probability first
    reaches one half: the prediction with the least expected absolute
    error."""
    probs = vector_to_array(probability)
    cum = F.transform(probs, lambda x, i: F.aggregate(F.slice(probs, 1, i + 1), F.lit(0.0),
                                                      lambda a, b: a + b))
    return (F.array_position(F.transform(cum, lambda c: c >= 0.5), True) - 1).cast("double")


def review_rating_model(records: DataFrame, output_root: str | None = None):
    """Fit on the training split, save the model, predict every held-out
    record (clipped to 1-5), and record held-out MAE against predicting the
    training mean.  Returns (predictions, evaluation, model folder)."""
    spark = records.sparkSession
    train, held = rating_split(records)
    train = train.cache()
    model = fit_rating_model(train)
    folder = _model_dir(spark, "review_rating", output_root)
    model.write().save(f"{folder}/model")
    scored = model.transform(held).select(
        "line_id", "label", _clip(median_class(F.col("probability")), 1.0, 5.0).alias("predicted_rating"))
    scored.write.mode("errorifexists").parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    mean_label = train.agg(F.avg("label").alias("_mean"))
    evaluation = (with_one_row(scored.where(F.col("label").isNotNull()), mean_label)
                  .agg(F.count(F.lit(1)).alias("n_heldout_labelled"),
                       F.avg(F.abs(F.col("predicted_rating") - F.col("label"))).alias("mae_model"),
                       F.avg(F.abs(F.col("_mean") - F.col("label"))).alias("mae_baseline")))
    evaluation.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/evaluation")
    train.unpersist()
    return scored.select("line_id", "predicted_rating"), evaluation, folder


def review_rating_model_job(spark, tables_dir):
    records = parse_review_lines(read_table(spark, tables_dir, REVIEW_LINES))
    predictions, _, _ = review_rating_model(records)
    return predictions


TIP_FEATURES = ["fare_amount", "trip_distance", "extra", "mta_tax", "tolls_amount", "surcharge",
                "passenger_count", "rate_code", "vendor_id", "pickup_hour", "duration_min"]


def tip_rows(trips: DataFrame) -> DataFrame:
    """Card trips with the fields the model needs, plus derived hour of
    pickup and trip duration in minutes."""
    return (trips.where((F.col("payment_type") == 1) & F.col("tip_amount").isNotNull()
                        & F.col("fare_amount").isNotNull() & F.col("trip_distance").isNotNull()
                        & F.col("pickup_ts").isNotNull() & F.col("pickup_zone").isNotNull())
            .withColumn("pickup_hour", F.hour("pickup_ts").cast("double"))
            .withColumn("duration_min", (epoch_seconds_ntz("dropoff_ts") - epoch_seconds_ntz("pickup_ts")) / 60.0)
            .select("pickup_ts", "tip_amount",
                    *[F.col(c).cast("double").alias(c) for c in TIP_FEATURES]))


def fit_tip_model(train: DataFrame):
    """Linear regression with Huber loss (robust to the feed's absurd
    amounts) over fare, distance, surcharges, party size, rate code,
    vendor, hour and duration (missing values imputed)."""
    imputed = [f"{c}_i" for c in TIP_FEATURES]
    pipeline = Pipeline(stages=[
        Imputer(inputCols=TIP_FEATURES, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="features", handleInvalid="keep"),
        LinearRegression(featuresCol="features", labelCol="tip_amount", loss="huber", maxIter=100),
    ])
    return pipeline.fit(train)


def tip_amount_model(trips: DataFrame, holdout_from_day: int = 25, output_root: str | None = None):
    """Train on pickups before day ``holdout_from_day`` of each month, score
    the later days.  Returns (evaluation row, model folder)."""
    spark = trips.sparkSession
    rows = tip_rows(trips)
    held = F.dayofmonth("pickup_ts") >= holdout_from_day
    train = rows.where(~held).cache()
    test = rows.where(held)
    model = fit_tip_model(train)
    folder = _model_dir(spark, "tip_amount", output_root)
    model.write().save(f"{folder}/model")
    mean_tip = train.agg(F.avg("tip_amount").alias("_mean"))
    evaluation = (with_one_row(model.transform(test), mean_tip)
                  .agg(F.count(F.lit(1)).alias("n_heldout"),
                       F.avg(F.abs(F.col("_mean") - F.col("tip_amount"))).alias("mae_baseline"),
                       F.avg(F.abs(F.col("prediction") - F.col("tip_amount"))).alias("mae_model")))
    evaluation.coalesce(1).write.mode("errorifexists").parquet(f"{folder}/evaluation")
    train.unpersist()
    return spark.read.parquet(f"{folder}/evaluation"), folder


def tip_amount_model_job(spark, tables_dir):
    evaluation, _ = tip_amount_model(read_table(spark, tables_dir, TAXI_TRIPS))
    return evaluation

"""Earliest arrivals over a day's timetable, by rounds of boardings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import seconds_of_time
from tallyframe.session import shared_root
from tallyframe.sources.tables import STOP_TIMES, read_table

HUB = "PÔLE CENTRAL"
EIGHT = 8 * 3600


def earliest_stop_arrivals(stop_times: DataFrame, hub: str = HUB, start_sec: int = EIGHT) -> DataFrame:
    """How early every stop can be reached from the stops named ``hub``, and
    with how few boardings at that time.

    Round k finds the earliest arrivals with at most k boardings: each run is
    boarded at the first of its stops that round k-1 reached in time, and
    serves all its stops from then on.  A stop's boardings are the last round
    that made it earlier.  Rounds end when none does; each is checkpointed, so
    the plan does not grow."""
    shared_root(stop_times.sparkSession)
    times = stop_times.select("course", "stop_id", "stop_name", seconds_of_time("departure_time").cast("int").alias("at"))
    calls = times.where(F.col("at").isNotNull()).distinct().checkpoint()
    reached = (calls.where(F.col("stop_name") == hub).select("stop_id").distinct()
               .select("stop_id", F.lit(start_sec).alias("arrival_sec"), F.lit(0).alias("n_rides")).checkpoint())
    ride = 0
    while not reached.where(F.col("n_rides") == ride).isEmpty():
        ride += 1
        earlier = reached.where(F.col("n_rides") == ride - 1)
        boarded = (calls.join(earlier, "stop_id").where(F.col("at") >= F.col("arrival_sec"))
                   .groupBy("course").agg(F.min("at").alias("_from")))
        served = (calls.join(boarded, "course").where(F.col("at") >= F.col("_from"))
                  .select("stop_id", F.col("at").alias("arrival_sec"), F.lit(ride).alias("n_rides")))
        reached = (reached.unionByName(served).groupBy("stop_id")
                   .agg(F.min(F.struct("arrival_sec", "n_rides")).alias("_best"))
                   .select("stop_id", "_best.*").checkpoint())
    return reached


def earliest_stop_arrivals_job(spark, tables_dir):
    return earliest_stop_arrivals(read_table(spark, tables_dir, STOP_TIMES))

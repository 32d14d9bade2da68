"""Fleet planning from the trip feed: trips under way at once, and a
forecast of hourly demand per zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import epoch_seconds_ntz, ntz_from_epoch_seconds
from tallyframe.operators.joins import with_one_row
from tallyframe.sources.tables import TAXI_TRIPS, TRIP_COLUMNS, read_table

WEEK_HOURS = 7 * 24


def daily_peak_trips_under_way(trips: DataFrame) -> DataFrame:
    """Per date, the most trips under way at the moment of a pickup, and the
    first such moment.  Repeated records count once; a trip that ends at a
    moment is no longer under way then.

    Starts and ends are netted per moment, then per hour.  Only the hourly
    totals, as many as the calendar has hours, are summed in one task; moments
    are summed hour by hour."""
    kept = trips.where(F.col("dropoff_ts") > F.col("pickup_ts")).select(*TRIP_COLUMNS).distinct()
    changes = kept.select(F.explode(F.array(*[
        F.struct(F.col(end).alias("moment"), F.lit(change).alias("change"), F.lit(change > 0).alias("begins"))
        for end, change in (("pickup_ts", 1), ("dropoff_ts", -1))])).alias("_c")).select("_c.*")
    moments = (changes.groupBy("moment").agg(F.sum("change").alias("change"), F.max("begins").alias("begins"))
               .withColumn("trip_date", F.to_date("moment")).withColumn("hour", F.hour("moment")))
    hourly = moments.groupBy("trip_date", "hour").agg(F.sum("change").alias("_net"))
    so_far = Window.orderBy("trip_date", "hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hourly.select("trip_date", "hour", F.coalesce(F.sum("_net").over(so_far), F.lit(0)).alias("_carried"))
    inside = F.sum("change").over(Window.partitionBy("trip_date", "hour").orderBy("moment"))
    running = (moments.withColumn("_inside", inside).where("begins").join(carried, ["trip_date", "hour"])
               .select("trip_date", "moment", (F.col("_inside") + F.col("_carried")).alias("n")))
    peak = F.min(F.struct((-F.col("n")).alias("n"), "moment"))
    return (running.groupBy("trip_date").agg(peak.alias("_peak"))
            .select("trip_date", (-F.col("_peak.n")).alias("peak_trips"), F.col("_peak.moment").alias("peak_ts")))


def _epoch_hour(day: dt.date) -> int:
    return (day - dt.date(1970, 1, 1)).days * 24


def zone_demand_forecast(trips: DataFrame, first: dt.date = dt.date(2018, 1, 1), split: dt.date = dt.date(2018, 3, 18),
                         end: dt.date = dt.date(2018, 4, 1), prior_weeks: float = 20.0) -> DataFrame:
    """Pickups per zone and clock hour from ``split`` to ``end``, real and
    predicted from the hours between ``first`` and ``split``.

    What is expected of a zone in an hour of the week is its own mean there,
    drawn towards its overall mean times the whole network's weekly profile.
    The profile weighs as much as ``prior_weeks`` weeks of the zone's own
    counts, so quiet zones follow the network and busy ones themselves."""
    start, cut, stop = map(_epoch_hour, (first, split, end))
    hour = F.floor(epoch_seconds_ntz("pickup_ts") / 3600)
    counts = (trips.where(F.col("pickup_zone").isNotNull()).select(F.col("pickup_zone").alias("zone"), hour.alias("hour"))
              .where(F.col("hour").between(start, stop - 1)).groupBy("zone", "hour").agg(F.count("*").alias("n_trips")))
    slot = (F.col("hour") - start) % WEEK_HOURS
    learned = counts.where(F.col("hour") < cut).withColumn("slot", slot)
    hours, weeks = cut - start, F.floor((F.lit(cut - start - 1) - F.col("slot")) / WEEK_HOURS) + 1
    zones = learned.groupBy("zone").agg((F.sum("n_trips") / hours).alias("_mean"))
    total = zones.agg(F.sum("_mean").alias("_network"))
    profile = with_one_row(learned.groupBy("slot").agg(F.sum("n_trips").alias("_all")), total).select(
        "slot", (F.col("_all") / weeks / F.col("_network")).alias("_factor"))
    own = learned.groupBy("zone", "slot").agg(F.sum("n_trips").alias("_own"))
    grid = zones.withColumn("hour", F.explode(F.sequence(F.lit(cut).cast("bigint"), F.lit(stop - 1).cast("bigint")))).withColumn("slot", slot)
    expected = F.col("_mean") * F.coalesce("_factor", F.lit(0.0))
    predicted = (F.coalesce("_own", F.lit(0)) + prior_weeks * expected) / (weeks + prior_weeks)
    return (grid.join(profile, "slot", "left").join(own, ["zone", "slot"], "left").join(counts, ["zone", "hour"], "left")
            .select(ntz_from_epoch_seconds(F.col("hour") * 3600).alias("hour_start"), "zone",
                    F.coalesce("n_trips", F.lit(0)).cast("bigint").alias("n_trips"), predicted.alias("predicted_trips")))


def daily_peak_trips_under_way_job(spark, tables_dir):
    return daily_peak_trips_under_way(read_table(spark, tables_dir, TAXI_TRIPS))


def zone_demand_forecast_job(spark, tables_dir):
    return zone_demand_forecast(read_table(spark, tables_dir, TAXI_TRIPS))


DAILY_PEAK_TRIPS_SQL = """
WITH kept AS (SELECT DISTINCT * FROM taxi_trips WHERE dropoff_ts > pickup_ts),
changes AS (SELECT pickup_ts AS moment, 1 AS change, 1 AS begins FROM kept
            UNION ALL SELECT dropoff_ts, -1, 0 FROM kept),
moments AS (SELECT moment, sum(change) AS change, max(begins) AS begins FROM changes GROUP BY moment),
running AS (SELECT moment, begins, sum(change) OVER (ORDER BY moment) AS n FROM moments)
SELECT CAST(moment AS DATE) AS trip_date, CAST(max(n) AS BIGINT) AS peak_trips,
       arg_min(moment, (-n, moment)) AS peak_ts
FROM running WHERE begins = 1 GROUP BY 1
"""

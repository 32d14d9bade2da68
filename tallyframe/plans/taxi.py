"""Taxi trip analyses.

All of them read the whole trip table: pickups outside the expected
quarter count, and rows sent twice count twice, unless a function says
otherwise.  Each ``*_job(spark, tables_dir)`` reads ``taxi_trips`` from the
folder and returns the analysis as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.labels import payment_method
from tallyframe.operators.aggregates import (
    median_ranks, mode_by, row_count, shifted_median_ranks, summary_at_ranks, values_at_ranks)
from tallyframe.operators.ranking import top_k, top_k_by, with_rank_column
from tallyframe.operators.relational import global_mean, global_mode, ratio
from tallyframe.session import shared_root
from tallyframe.sources.tables import TAXI_TRIPS, TRIP_COLUMNS, read_table


def _trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TAXI_TRIPS)


def condensed_trips(trips: DataFrame) -> DataFrame:
    """Trips counted once per value, as ``n_rows``, for analyses that count
    trips by hour, day and payment, by zone, by party size or by total.  Each row
    holds the values of one of these and null in the other columns, which the
    analyses skip.  Stored, so that the trips are read once."""
    shared_root(trips.sparkSession)
    counted = trips.select(F.date_trunc("hour", "pickup_ts").alias("pickup_ts"), "payment_type", "pickup_zone",
                           "dropoff_zone", "passenger_count", "total_amount")
    together = [["pickup_ts", "payment_type"], ["pickup_zone"], ["dropoff_zone"], ["passenger_count"], ["total_amount"]]
    return counted.groupingSets(together, *counted.columns).agg(F.count(F.lit(1)).alias("n_rows")).checkpoint()


def _count_top(trips: DataFrame, key_expr, key: str, k) -> DataFrame:
    counts = trips.groupBy(key_expr.alias(key)).agg(row_count(trips).alias("n_trips")).where(F.col(key).isNotNull())
    return top_k(counts, "n_trips", k, [key])


def peak_hours(trips: DataFrame, k=10) -> DataFrame:
    """The k hours of the day (0-23) with the most pickups, all days pooled."""
    return _count_top(trips, F.hour("pickup_ts"), "hour", k)


def busiest_days(trips: DataFrame, k=3) -> DataFrame:
    """The k calendar dates with the most pickups."""
    return _count_top(trips, F.to_date("pickup_ts"), "pickup_date", k)


def top_pickup_zones(trips: DataFrame, k=10) -> DataFrame:
    """The k pickup zones with the most trips."""
    return _count_top(trips, F.col("pickup_zone"), "zone", k)


def top_dropoff_zones(trips: DataFrame, k=10) -> DataFrame:
    """The k dropoff zones with the most trips (unknown zones included)."""
    return _count_top(trips, F.col("dropoff_zone"), "zone", k)


def average_distance(trips: DataFrame) -> DataFrame:
    """Mean of every non-null trip distance; zero, negative and absurd
    distances all count.  One row, null when there is no distance."""
    return global_mean(trips, "trip_distance", "avg_distance")


def tip_percent():
    """Per-trip tip as a percentage of the total; null for a missing tip or
    a missing or zero total."""
    return ratio("tip_amount", "total_amount", scale=100)


def average_tip_percent(trips: DataFrame) -> DataFrame:
    """Mean of per-trip tip percentages (not a ratio of sums)."""
    return trips.agg(F.avg(tip_percent()).alias("avg_tip_percent"))


def tip_percent_by_payment(trips: DataFrame) -> DataFrame:
    """Per payment type (a missing one is a group of its own): trips, and the mean per-trip tip percentage over
    trips with a tip and a non-zero total."""
    return (trips.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg(tip_percent()).alias("avg_tip_percent")))


def fare_summary(trips: DataFrame, compat: bool = False) -> DataFrame:
    """Median and mean of the trip total.  The median is exact; with
    ``compat`` it is taken one rank too high: the sorted value at 0-based
    position n/2+1 for odd n, the mean of positions n/2 and n/2+1 for even
    n (null for two values or fewer)."""
    ranks = shifted_median_ranks if compat else median_ranks
    return summary_at_ranks(trips, "total_amount", ranks, "median_total", "avg_total").select("median_total", "avg_total")


def common_party_size(trips: DataFrame, expected: int = 2, compat: bool = False) -> DataFrame:
    """The most frequent passenger count (largest wins a tie), its trips,
    and whether it equals ``expected``.  ``compat`` compares the count of
    trips with ``expected`` instead."""
    mode = global_mode(trips, "passenger_count", count_col="n_trips")
    checked = F.col("n_trips") == expected if compat else F.col("passenger_count") == expected
    return mode.select("passenger_count", "n_trips", checked.alias("is_expected"))


def top_payment_by_day(trips: DataFrame) -> DataFrame:
    """Most used payment type per day of the month (months pooled; smallest
    code wins a tie), labelled; days whose winner is not a known code 1-6
    are dropped after the winner is chosen."""
    days = trips.where(F.col("pickup_ts").isNotNull()).withColumn("day", F.dayofmonth("pickup_ts"))
    winners = mode_by(days, ["day"], "payment_type", prefer="smallest", count_col="n_trips")
    return (winners.withColumn("payment_method", payment_method(F.col("payment_type")))
            .where(F.col("payment_method").isNotNull())
            .select("day", "payment_type", "payment_method", "n_trips"))


def hourly_zone_demand(trips: DataFrame) -> DataFrame:
    """Pickups per (pickup zone, hour of day), all days pooled."""
    return (trips.where(F.col("pickup_zone").isNotNull() & F.col("pickup_ts").isNotNull())
            .groupBy(F.col("pickup_zone").alias("zone"), F.hour("pickup_ts").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_trips")))


def zone_pair_flows(trips: DataFrame) -> DataFrame:
    """Origin-destination matrix: trips, mean distance and mean total per
    (pickup zone, dropoff zone) pair that occurs."""
    return (trips.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
            .groupBy("pickup_zone", "dropoff_zone")
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.avg("trip_distance").alias("avg_distance"),
                 F.avg("total_amount").alias("avg_total")))


def unusual_fares(trips: DataFrame) -> DataFrame:
    """Trips whose fare lies far above what the same journey usually costs.

    Like trips share pickup zone, dropoff zone and rate code.  Of their fares
    sorted, those at a quarter, half and three quarters give the usual fare and
    a limit: three times the middle half's spread above its upper end.  Returns
    the trips above it, whole, with n_like_trips, usual_fare and fare_limit.
    Rows sent twice count once.  Fares are counted per amount before they are
    ranked, so a journey of many trips is ranked over a few rows for each fare.

    Trips are dealt out once, by journey and a part told by their times, so that
    a journey with much of the table isn't left to one task.  Limits are sent
    only to the parts that hold a fare above them."""
    like = ["pickup_zone", "dropoff_zone", "rate_code"]
    dealt = [*like, "_part"]
    kept = trips.select(*TRIP_COLUMNS).where(
        F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull() & F.col("rate_code").isNotNull()
        & (F.col("fare_amount") > 0) & (F.col("fare_amount") < float("inf"))
    ).withColumn("_part", F.hash("pickup_ts", "dropoff_ts").bitwiseAND(31)).repartition(*dealt)
    # Equal rows share a dense rank, so the last one of a fare is its number of trips.
    at_fare = Window.partitionBy(*dealt, "fare_amount").orderBy(
        *[c for c in TRIP_COLUMNS if c not in (*like, "fare_amount")])
    counts = kept.select(*dealt, "fare_amount", F.dense_rank().over(at_fare).alias("_n"),
                         F.lead(F.lit(True)).over(at_fare).alias("_more")).where("_more IS NULL")
    group, upwards = Window.partitionBy(*like), Window.partitionBy(*like).orderBy("fare_amount")
    ranked = counts.withColumns({"_upto": F.sum("_n").over(upwards), "n_like_trips": F.sum("_n").over(group)})
    fare_at = lambda quarter: F.min(
        F.when(F.col("_upto") * 4 >= F.col("n_like_trips") * quarter, F.col("fare_amount"))).over(group)
    limits = ranked.withColumns({"usual_fare": fare_at(2), "fare_limit": fare_at(3) + 3 * (fare_at(3) - fare_at(1))}).where(
        "fare_amount > fare_limit").select(*dealt, "n_like_trips", "usual_fare", "fare_limit").distinct()
    return kept.join(limits, dealt).where("fare_amount > fare_limit").distinct().select(
        *TRIP_COLUMNS, "n_like_trips", "usual_fare", "fare_limit")


def shared_ride_potential(trips: DataFrame, seconds: int = 300) -> DataFrame:
    """How many trips between two zones could have been pooled, two by two:
    per pickup and dropoff zone, the trips and the most pairs of trips whose
    pickups lie at most ``seconds`` apart.

    Sorted by time, trips fall into runs without a longer gap.  Neighbours in a
    run can pair up, and no pair joins two runs, so a run of m trips gives half
    of m.  Rows sent twice count once; trips of one moment are counted first."""
    zones = ["pickup_zone", "dropoff_zone"]
    kept = trips.select(*TRIP_COLUMNS).distinct().where(
        F.col("pickup_ts").isNotNull() & F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
    moments = kept.groupBy(*zones, "pickup_ts").agg(F.count("*").alias("_n"))
    in_time = Window.partitionBy(*zones).orderBy("pickup_ts")
    gap = F.col("pickup_ts") > F.lag("pickup_ts").over(in_time) + F.expr(f"INTERVAL {int(seconds)} SECONDS")
    runs = moments.withColumn("_gap", gap).withColumn("_run", F.count_if("_gap").over(in_time)).groupBy(
        *zones, "_run").agg(F.sum("_n").alias("_n"))
    return runs.groupBy(*zones).agg(F.sum("_n").alias("n_trips"),
                                    F.sum(F.floor(F.col("_n") / 2)).cast("bigint").alias("n_pairs"))


def fare_median_by_zone(trips: DataFrame) -> DataFrame:
    """Exact median trip total per pickup zone.  A zone holding a large
    share of all trips is split into value slices, never sorted whole."""
    kept = trips.where(F.col("pickup_zone").isNotNull()).select(
        F.col("pickup_zone").alias("zone"), "total_amount")
    return values_at_ranks(kept, "total_amount", keys=["zone"], out="median_total",
                           count_col="n_trips")


def modal_payment_by_zone(trips: DataFrame) -> DataFrame:
    """Most used payment type per pickup zone, smallest code on a tie."""
    kept = trips.where(F.col("pickup_zone").isNotNull()).select(
        F.col("pickup_zone").alias("zone"), "payment_type")
    return mode_by(kept, ["zone"], "payment_type", prefer="smallest", count_col="n_trips")


def daily_trip_stats(trips: DataFrame) -> DataFrame:
    """Per pickup date: trips, summed total amount (0 when none), mean distance."""
    return (trips.where(F.col("pickup_ts").isNotNull())
            .groupBy(F.to_date("pickup_ts").alias("pickup_date"))
            .agg(F.count(F.lit(1)).alias("n_trips"),
                 F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_revenue"),
                 F.avg("trip_distance").alias("avg_distance")))


def passenger_count_distribution(trips: DataFrame) -> DataFrame:
    """Trips per passenger count (missing counts as their own row) and
    each count's share of all rows.  The share divides by a total taken
    over the few aggregated rows, not over the table."""
    counts = trips.groupBy("passenger_count").agg(F.count(F.lit(1)).alias("n_trips"))
    return counts.withColumn("share", F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy()))


def top_longest_trips(trips: DataFrame, k=10) -> DataFrame:
    """The k trip records with the greatest distance, whole rows, numbered.
    Ties go to the earlier pickup, then to the other columns ascending,
    nulls last."""
    rest = [c for c in TRIP_COLUMNS if c not in ("trip_distance", "pickup_ts")]
    order = ([F.col("trip_distance").desc(), F.col("pickup_ts").asc_nulls_last()]
             + [F.col(c).asc_nulls_last() for c in rest])
    best = top_k_by(trips.where(F.col("trip_distance").isNotNull()), order, k)
    return with_rank_column(best, order).select("rank", *TRIP_COLUMNS)


def trip_quality_report(trips: DataFrame) -> DataFrame:
    """Daily data-quality counts of the trip feed.

    Rows are first collapsed to distinct records with their multiplicity
    (one hash aggregate on all columns), so repeats cost one count each and
    every flag is computed once per distinct record."""
    distinct = trips.groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("_m"))
    weighted = lambda cond: F.sum(F.when(cond, F.col("_m")).otherwise(0))
    return (distinct.groupBy(F.to_date("pickup_ts").alias("pickup_date"))
            .agg(F.sum("_m").alias("n_rows"),
                 (F.sum("_m") - F.count(F.lit(1))).alias("n_repeats"),
                 weighted(F.col("dropoff_ts") < F.col("pickup_ts")).alias("n_dropoff_before"),
                 weighted(F.coalesce(F.col("trip_distance") <= 0, F.lit(True))).alias("n_bad_distance"),
                 weighted(F.coalesce(F.col("total_amount") == 0, F.lit(True))).alias("n_zero_total"),
                 weighted((F.col("pickup_ts") < F.lit("2018-01-01").cast("timestamp_ntz"))
                          | (F.col("pickup_ts") >= F.lit("2018-04-01").cast("timestamp_ntz")))
                 .alias("n_outside"))
            .select("pickup_date", *[F.col(c).cast("long").alias(c) for c in
                    ["n_rows", "n_repeats", "n_dropoff_before", "n_bad_distance",
                     "n_zero_total", "n_outside"]]))


# Jobs: read the table folder, return the analysis.

def peak_hours_job(spark, tables_dir):
    return peak_hours(_trips(spark, tables_dir))


def busiest_days_job(spark, tables_dir):
    return busiest_days(_trips(spark, tables_dir))


def top_pickup_zones_job(spark, tables_dir):
    return top_pickup_zones(_trips(spark, tables_dir))


def top_dropoff_zones_job(spark, tables_dir):
    return top_dropoff_zones(_trips(spark, tables_dir))


def average_distance_job(spark, tables_dir):
    return average_distance(_trips(spark, tables_dir))


def average_tip_percent_job(spark, tables_dir):
    return average_tip_percent(_trips(spark, tables_dir))


def tip_percent_by_payment_job(spark, tables_dir):
    return tip_percent_by_payment(_trips(spark, tables_dir))


def fare_summary_job(spark, tables_dir):
    return fare_summary(_trips(spark, tables_dir))


def fare_summary_compat_job(spark, tables_dir):
    return fare_summary(_trips(spark, tables_dir), compat=True)


def common_party_size_job(spark, tables_dir):
    return common_party_size(_trips(spark, tables_dir))


def common_party_size_compat_job(spark, tables_dir):
    return common_party_size(_trips(spark, tables_dir), compat=True)


def top_payment_by_day_job(spark, tables_dir):
    return top_payment_by_day(_trips(spark, tables_dir))


def hourly_zone_demand_job(spark, tables_dir):
    return hourly_zone_demand(_trips(spark, tables_dir))


def zone_pair_flows_job(spark, tables_dir):
    return zone_pair_flows(_trips(spark, tables_dir))


def fare_median_by_zone_job(spark, tables_dir):
    return fare_median_by_zone(_trips(spark, tables_dir))


def modal_payment_by_zone_job(spark, tables_dir):
    return modal_payment_by_zone(_trips(spark, tables_dir))


def daily_trip_stats_job(spark, tables_dir):
    return daily_trip_stats(_trips(spark, tables_dir))


def passenger_count_distribution_job(spark, tables_dir):
    return passenger_count_distribution(_trips(spark, tables_dir))


def top_longest_trips_job(spark, tables_dir):
    return top_longest_trips(_trips(spark, tables_dir))


def trip_quality_report_job(spark, tables_dir):
    return trip_quality_report(_trips(spark, tables_dir))


def approx_fare_median(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median trip total from a bounded-size quantile sketch (rank error
    about 1/``accuracy`` of the count), with the exact count of values."""
    return trips.agg(F.percentile_approx("total_amount", 0.5, accuracy).alias("median_total"),
                     F.count("total_amount").alias("approx_n"))


def approx_zone_fare_quantiles(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """50th, 90th and 99th percentile of the trip total per pickup zone
    from one sketch per zone, combined map-side, with exact counts."""
    kept = trips.where(F.col("pickup_zone").isNotNull() & F.col("total_amount").isNotNull())
    q = (kept.groupBy(F.col("pickup_zone").alias("zone"))
         .agg(F.count(F.lit(1)).alias("n_trips"),
              F.percentile_approx("total_amount", [0.5, 0.9, 0.99], accuracy).alias("_q")))
    return q.select("zone", "n_trips", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99"))


def zone_flow_rank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Importance of each zone in the trip flow graph: the stationary
    vector of a damped random walk along trips (weighted by trip count),
    with trips leaving and arriving per zone."""
    from tallyframe.operators.graph import pagerank
    flows = (trips.where(F.col("pickup_zone").isNotNull() & F.col("dropoff_zone").isNotNull())
             .groupBy("pickup_zone", "dropoff_zone").agg(F.count(F.lit(1)).alias("w")))
    ranks = pagerank(flows, "pickup_zone", "dropoff_zone", "w", damping=damping)
    n_out = flows.groupBy(F.col("pickup_zone").alias("node")).agg(F.sum("w").alias("n_out"))
    n_in = flows.groupBy(F.col("dropoff_zone").alias("node")).agg(F.sum("w").alias("n_in"))
    return (ranks.join(n_out, "node", "left").join(n_in, "node", "left")
            .select(F.col("node").cast("int").alias("zone"), "rank",
                    F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
                    F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in")))


def approx_fare_median_job(spark, tables_dir):
    return approx_fare_median(_trips(spark, tables_dir))


def approx_zone_fare_quantiles_job(spark, tables_dir):
    return approx_zone_fare_quantiles(_trips(spark, tables_dir))


def zone_flow_rank_job(spark, tables_dir):
    return zone_flow_rank(_trips(spark, tables_dir))


def unusual_fares_job(spark, tables_dir):
    return unusual_fares(_trips(spark, tables_dir))


def shared_ride_potential_job(spark, tables_dir):
    return shared_ride_potential(_trips(spark, tables_dir))


# Reference SQL (DuckDB) stating what each analysis returns.

def _top_count_sql(expr: str, key: str, k: int) -> str:
    return (f"SELECT {expr} AS {key}, count(*) AS n_trips FROM taxi_trips WHERE {expr} IS NOT NULL "
            f"GROUP BY 1 ORDER BY n_trips DESC, {key} ASC LIMIT {k}")


PEAK_HOURS_SQL = _top_count_sql("CAST(hour(pickup_ts) AS INTEGER)", "hour", 10)
BUSIEST_DAYS_SQL = _top_count_sql("CAST(pickup_ts AS DATE)", "pickup_date", 3)
TOP_PICKUP_ZONES_SQL = _top_count_sql("pickup_zone", "zone", 10)
TOP_DROPOFF_ZONES_SQL = _top_count_sql("dropoff_zone", "zone", 10)
AVERAGE_DISTANCE_SQL = "SELECT avg(trip_distance) AS avg_distance FROM taxi_trips"
AVERAGE_TIP_PERCENT_SQL = ("SELECT avg(CASE WHEN total_amount <> 0 THEN tip_amount * 100 / total_amount END) "
                           "AS avg_tip_percent FROM taxi_trips")
FARE_SUMMARY_SQL = "SELECT median(total_amount) AS median_total, avg(total_amount) AS avg_total FROM taxi_trips"
FARE_SUMMARY_SHIFTED_MEDIAN_SQL = """
WITH v AS (SELECT list(total_amount ORDER BY total_amount) AS s, count(total_amount) AS n,
                  avg(total_amount) AS a FROM taxi_trips WHERE total_amount IS NOT NULL)
SELECT CASE WHEN n <= 2 THEN NULL
            WHEN n % 2 = 1 THEN s[n // 2 + 2]
            ELSE (s[n // 2 + 1] + s[n // 2 + 2]) / 2 END AS median_total, a AS avg_total FROM v
"""
_PARTY_MODE = ("WITH c AS (SELECT passenger_count, count(*) AS n_trips FROM taxi_trips "
               "WHERE passenger_count IS NOT NULL GROUP BY 1) "
               "SELECT passenger_count, n_trips, {check} AS is_expected FROM c "
               "ORDER BY n_trips DESC, passenger_count DESC LIMIT 1")
COMMON_PARTY_SIZE_SQL = _PARTY_MODE.format(check="passenger_count = 2")
COMMON_PARTY_SIZE_FREQUENCY_CHECK_SQL = _PARTY_MODE.format(check="n_trips = 2")
TOP_PAYMENT_BY_DAY_SQL = """
WITH c AS (SELECT CAST(day(pickup_ts) AS INTEGER) AS day, payment_type, count(*) AS n_trips FROM taxi_trips
           WHERE pickup_ts IS NOT NULL AND payment_type IS NOT NULL GROUP BY 1, 2),
     w AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_trips DESC, payment_type) AS r FROM c)
SELECT day, payment_type,
       CASE payment_type WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No Charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided Trip' END AS payment_method,
       n_trips FROM w WHERE r = 1 AND payment_type BETWEEN 1 AND 6
"""
HOURLY_ZONE_DEMAND_SQL = ("SELECT pickup_zone AS zone, CAST(hour(pickup_ts) AS INTEGER) AS hour, count(*) AS n_trips "
                          "FROM taxi_trips WHERE pickup_zone IS NOT NULL AND pickup_ts IS NOT NULL GROUP BY 1, 2")
ZONE_PAIR_FLOWS_SQL = ("SELECT pickup_zone, dropoff_zone, count(*) AS n_trips, avg(trip_distance) AS avg_distance, "
                       "avg(total_amount) AS avg_total FROM taxi_trips "
                       "WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2")
TIP_PERCENT_BY_PAYMENT_SQL = ("SELECT payment_type, count(*) AS n_trips, "
                              "avg(CASE WHEN total_amount <> 0 THEN tip_amount * 100 / total_amount END) AS avg_tip_percent "
                              "FROM taxi_trips GROUP BY 1")
FARE_MEDIAN_BY_ZONE_SQL = ("SELECT pickup_zone AS zone, count(*) AS n_trips, median(total_amount) AS median_total "
                           "FROM taxi_trips WHERE pickup_zone IS NOT NULL AND total_amount IS NOT NULL GROUP BY 1")
MODAL_PAYMENT_BY_ZONE_SQL = """
WITH c AS (SELECT pickup_zone AS zone, payment_type, count(*) AS n_trips FROM taxi_trips
           WHERE pickup_zone IS NOT NULL AND payment_type IS NOT NULL GROUP BY 1, 2)
SELECT zone, payment_type, n_trips FROM
  (SELECT *, row_number() OVER (PARTITION BY zone ORDER BY n_trips DESC, payment_type) AS r FROM c) WHERE r = 1
"""
DAILY_TRIP_STATS_SQL = ("SELECT CAST(pickup_ts AS DATE) AS pickup_date, count(*) AS n_trips, "
                        "coalesce(sum(total_amount), 0) AS total_revenue, avg(trip_distance) AS avg_distance "
                        "FROM taxi_trips WHERE pickup_ts IS NOT NULL GROUP BY 1")
PASSENGER_COUNT_DISTRIBUTION_SQL = ("SELECT passenger_count, count(*) AS n_trips, "
                                    "count(*) / sum(count(*)) OVER () AS share FROM taxi_trips GROUP BY 1")
TOP_LONGEST_TRIPS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY trip_distance DESC, pickup_ts ASC NULLS LAST, "
    + ", ".join(f"{c} ASC NULLS LAST" for c in TRIP_COLUMNS if c not in ("trip_distance", "pickup_ts"))
    + ") AS INTEGER) AS rank, " + ", ".join(TRIP_COLUMNS)
    + " FROM taxi_trips WHERE trip_distance IS NOT NULL QUALIFY rank <= 10")
TRIP_QUALITY_REPORT_SQL = f"""
WITH d AS (SELECT {", ".join(TRIP_COLUMNS)}, count(*) AS m FROM taxi_trips GROUP BY ALL)
SELECT CAST(pickup_ts AS DATE) AS pickup_date, sum(m) AS n_rows, sum(m) - count(*) AS n_repeats,
       sum(CASE WHEN dropoff_ts < pickup_ts THEN m ELSE 0 END) AS n_dropoff_before,
       sum(CASE WHEN trip_distance IS NULL OR trip_distance <= 0 THEN m ELSE 0 END) AS n_bad_distance,
       sum(CASE WHEN total_amount IS NULL OR total_amount = 0 THEN m ELSE 0 END) AS n_zero_total,
       sum(CASE WHEN pickup_ts < TIMESTAMP '2018-01-01' OR pickup_ts >= TIMESTAMP '2018-04-01' THEN m ELSE 0 END)
         AS n_outside
FROM d GROUP BY 1
"""
UNUSUAL_FARES_SQL = (
    f"WITH t AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM taxi_trips WHERE pickup_zone IS NOT NULL "
    f"AND dropoff_zone IS NOT NULL AND fare_amount > 0 AND isfinite(fare_amount)), "
    f"r AS (SELECT *, row_number() OVER w AS place, count(*) OVER (PARTITION BY pickup_zone, dropoff_zone, rate_code) AS n "
    f"FROM t WINDOW w AS (PARTITION BY pickup_zone, dropoff_zone, rate_code ORDER BY fare_amount)), "
    f"q AS (SELECT pickup_zone, dropoff_zone, rate_code, max(n) AS n_like_trips, "
    f"max(fare_amount) FILTER (WHERE place = (n + 3) // 4) AS q1, max(fare_amount) FILTER (WHERE place = (n + 1) // 2) AS q2, "
    f"max(fare_amount) FILTER (WHERE place = (3 * n + 3) // 4) AS q3 FROM r GROUP BY 1, 2, 3) "
    f"SELECT {', '.join('t.' + c for c in TRIP_COLUMNS)}, n_like_trips, q2 AS usual_fare, q3 + 3 * (q3 - q1) AS fare_limit "
    f"FROM t JOIN q USING (pickup_zone, dropoff_zone, rate_code) WHERE fare_amount > q3 + 3 * (q3 - q1)")
SHARED_RIDE_POTENTIAL_SQL = (
    f"WITH t AS (SELECT DISTINCT {', '.join(TRIP_COLUMNS)} FROM taxi_trips WHERE pickup_ts IS NOT NULL "
    f"AND pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL), "
    f"g AS (SELECT *, pickup_ts - lag(pickup_ts) OVER w > INTERVAL 300 SECONDS AS gap FROM t "
    f"WINDOW w AS (PARTITION BY pickup_zone, dropoff_zone ORDER BY pickup_ts)), "
    f"r AS (SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY pickup_zone, dropoff_zone ORDER BY pickup_ts) AS run "
    f"FROM g), m AS (SELECT pickup_zone, dropoff_zone, run, count(*) AS n FROM r GROUP BY 1, 2, 3) "
    f"SELECT pickup_zone, dropoff_zone, sum(n) AS n_trips, sum(n // 2) AS n_pairs FROM m GROUP BY 1, 2")

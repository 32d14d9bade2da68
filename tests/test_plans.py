"""Physical plan checks: top-k stays bounded per task, scans read only the
columns a query needs with filters pushed down, and the SQL-expressible
analyses never leave the JVM."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import reviews, taxi, text, transit
from tallyframe.sources.tables import TRIP_SCHEMA


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


@pytest.mark.parametrize("job", [taxi.peak_hours_job, taxi.top_longest_trips_job, transit.busiest_stops_job,
                                 reviews.most_active_reviewers_job,
                                 ])
def test_top_k_is_take_ordered(spark, sf, job):
    assert "TakeOrderedAndProject" in plan(job(spark, sf))


def test_scan_prunes_columns_and_pushes_filters(spark, sf):
    p = plan(taxi.peak_hours_job(spark, sf))
    assert "ReadSchema: struct<pickup_ts:timestamp_ntz>" in p
    assert "PushedFilters: [IsNotNull(pickup_ts)]" in p
    p = plan(transit.stop_hourly_profile_job(spark, sf))
    assert "EqualTo(stop_name," in p
    assert "ReadSchema: struct<stop_name:string,route_short_name:string,departure_time:string>" in p


def test_unusual_fares_deal_out_whole_trips_once(spark):
    # Made-up trips: (minute, fare, rate code, extra), some of them sent twice.
    sent = [(m, 10.0, 1, 0.0) for m in range(8)] + [(None, 10.0, 1, 0.0), (3, 10.0, 1, -0.0), (9, 99.0, 1, 0.5), (9, 99.0, 1, 0.5)]
    sent += [(None, 70.0, 1, 0.0)] * 2 + [(m, 10.0, None, 0.0) for m in range(8)] + [(9, 99.0, None, 0.0)]
    trips = spark.createDataFrame([(dt.datetime(2018, 1, 1, 8, m) if m is not None else None, fare, rate, extra, 4, 7)
                                   for m, fare, rate, extra in sent],
                                  "pickup_ts timestamp_ntz, fare_amount double, rate_code int, extra double, "
                                  "pickup_zone int, dropoff_zone int")
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TRIP_SCHEMA if f.name not in trips.columns}
    # Read from a file: made-up constants would be folded out of the plan.
    folder = f"{tempfile.mkdtemp(prefix='tallyframe-test-')}/trips"
    trips.withColumns(absent).write.parquet(folder)
    found = taxi.unusual_fares(spark.read.parquet(folder))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        # Whole trips for the ranks and for the result (one shuffle, used twice), counts, and limits.
        assert plan(taxi.unusual_fares(spark.read.parquet(folder))).count("Exchange hashpartitioning") <= 4
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = found.collect()
    assert sorted((r.fare_amount, r.n_like_trips, r.usual_fare, r.fare_limit) for r in rows) == [
        (70.0, 11, 10.0, 10.0), (99.0, 11, 10.0, 10.0)]


def test_word_count_stays_in_jvm(spark, sf):
    p = plan(text.word_frequencies(spark.read.parquet(f"{sf}/text_lines.parquet")))
    assert "Python" not in p and "HashAggregate" in p


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_results_do_not_depend_on_session_time_zone(spark, sf, zone):
    from tallyframe.plans import reviews as rv
    jobs = [taxi.peak_hours_job, taxi.busiest_days_job, taxi.daily_trip_stats_job, rv.monthly_review_trend_job,
            rv.reviewer_profiles_job, taxi.top_payment_by_day_job]
    before = [sorted(map(tuple, j(spark, sf).collect()), key=repr) for j in jobs]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        after = [sorted(map(tuple, j(spark, sf).collect()), key=repr) for j in jobs]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after

"""Streaming jobs: after all input is consumed they equal the batch
analyses, and stopping and restarting part way neither loses nor double
counts rows.  Input arrives as several files in a fresh folder."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from tallyframe.plans import reviews, taxi, text, transit
from tallyframe.sources.tables import TRIP_COLUMNS
from tallyframe.streaming import jobs

from compare import assert_same_rows


PARTS = {}


@pytest.fixture(scope="module")
def arriving(spark, data_root, tmp_path_factory):
    """A table folder whose tables are folders receiving files in parts;
    ``add(part)`` drops in the next part of every table."""
    root = str(tmp_path_factory.mktemp("arriving"))
    src = f"{data_root}/sf0.01"
    names = ["taxi_trips", "stop_times", "review_lines", "text_lines"]
    parts = {}
    for name in names:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        parts[name] = df.randomSplit([1.0, 1.0], seed=3)
    PARTS["rows"] = [p.collect() for p in parts["taxi_trips"]]

    def add(i):
        for name in names:
            parts[name][i].write.mode("append").parquet(f"{root}/{name}.parquet")
    return root, src, add


def test_streams_resume_and_match_batch(spark, arriving):
    root, src, add = arriving
    add(0)
    jobs.stream_peak_hours(spark, root)
    jobs.stream_stop_departures(spark, root)
    jobs.stream_word_frequencies(spark, root)
    jobs.stream_reviews_per_month(spark, root)
    jobs.stream_trip_ingest(spark, root)
    jobs.stream_zone_hourly_windows(spark, root)
    add(1)

    assert_same_rows(jobs.stream_peak_hours(spark, root).collect(),
                     taxi.peak_hours_job(spark, src).collect(), ordered=True, context="peak hours")
    modes = transit.stop_mode_counts_job(spark, src).select(
        "stop_name", (F.col("n_bus") + F.col("n_tram")).alias("n"), "n_bus", "n_tram")
    assert_same_rows(jobs.stream_stop_departures(spark, root).collect(), modes.collect(),
                     context="stop departures")
    assert_same_rows(jobs.stream_word_frequencies(spark, root).collect(),
                     text.word_frequencies(spark.read.parquet(f"{src}/text_lines.parquet")).collect(),
                     context="word frequencies")
    assert_same_rows(jobs.stream_reviews_per_month(spark, root).collect(),
                     reviews.reviews_per_month_job(spark, src).collect(), context="reviews per month")
    ingested = jobs.stream_trip_ingest(spark, root)
    source = spark.read.parquet(f"{src}/taxi_trips.parquet").withColumn("pickup_date", F.to_date("pickup_ts"))
    assert ingested.columns == TRIP_COLUMNS + ["pickup_date"]
    assert_same_rows(ingested.collect(), source.collect(), context="trip ingest")

    windows = jobs.stream_zone_hourly_windows(spark, root)
    _check_window_bounds(spark, root, windows)


def _check_window_bounds(spark, root, windows):
    """Every count lies between the rows that must be counted and all rows
    of its window and zone.  The parts arrived in order; a second-part row
    must be counted when its window ends later than the latest first-part
    pickup minus two hours (the first part is one batch, counted whole)."""
    import datetime as dt
    lo, hi = dt.datetime(2018, 1, 1), dt.datetime(2018, 4, 1)
    full, must = {}, {}
    kept = lambda r: r.pickup_zone is not None and r.pickup_ts is not None and lo <= r.pickup_ts < hi
    rows0 = [r for r in PARTS["rows"][0] if kept(r)]
    rows1 = [r for r in PARTS["rows"][1] if kept(r)]
    latest = max(r.pickup_ts for r in rows0)
    for part, rows in ((0, rows0), (1, rows1)):
        for r in rows:
            key = (r.pickup_ts.replace(minute=0, second=0, microsecond=0), r.pickup_zone)
            full[key] = full.get(key, 0) + 1
            if part == 0 or key[0] + dt.timedelta(hours=1) > latest - dt.timedelta(hours=2):
                must[key] = must.get(key, 0) + 1
    got = {(r.window_start, r.zone): r.n_trips for r in windows.collect()}
    assert set(got) <= set(full)
    for key, n in full.items():
        assert must.get(key, 0) <= got.get(key, 0) <= n, key


def test_stream_without_new_input_keeps_result(spark, arriving):
    root, _, _ = arriving
    before = jobs.stream_peak_hours(spark, root).collect()
    assert jobs.stream_peak_hours(spark, root).collect() == before


def test_windows_count_trips_that_arrive_between_calls(spark, tmp_path):
    # Made-up trips: three arrivals with a call after each.
    import datetime as dt
    from tallyframe.sources.tables import TRIP_SCHEMA
    root, names = str(tmp_path), [f.name for f in TRIP_SCHEMA.fields]

    def arrive(hour, n):
        row = tuple({"pickup_ts": dt.datetime(2018, 1, 5, hour, 10), "pickup_zone": 7}.get(c) for c in names)
        spark.createDataFrame([row] * n, TRIP_SCHEMA).write.mode("append").parquet(f"{root}/taxi_trips.parquet")
        return {(r.window_start.hour, r.zone): r.n_trips for r in jobs.stream_zone_hourly_windows(spark, root).collect()}

    assert arrive(8, 3) == {(8, 7): 3}
    assert arrive(12, 5) == {(8, 7): 3, (12, 7): 5}
    assert arrive(11, 2) == {(8, 7): 3, (12, 7): 5, (11, 7): 2}
    assert arrive(8, 1) == {(8, 7): 3, (12, 7): 5, (11, 7): 2}

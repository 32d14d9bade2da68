"""Journeys, forecasts, recommendations, the word index and text imports
against brute force on small rows made up for the tests, and learned models on
held-out rows."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import Counter

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tallyframe.plans import fleet, journeys, recommendations, text, text_imports
from tallyframe.sources.reviews import parse_review_lines
from tallyframe.sources.tables import RETAIL_COLUMNS, TRIP_COLUMNS
from tallyframe.sources.text import read_delimited

CALLS = "course string, stop_id string, stop_name string, departure_time string"


def arrivals_by_search(calls, hub, start):
    """Earliest times per number of boardings, one boarding after another."""
    best = {stop: (start, 0) for _, stop, name, at in calls if name == hub and at is not None}
    ride, before = 0, None
    while before != best:
        before, ride = dict(best), ride + 1
        for run, stop, _, at in calls:
            if at is None or stop not in before or at < before[stop][0]:
                continue
            for other, reached, _, then in calls:
                if other == run and then is not None and then >= at and then < best.get(reached, (math.inf,))[0]:
                    best[reached] = (then, ride)
    return best


def test_earliest_arrivals_match_a_plain_search(spark):
    rng = random.Random(5)
    calls = [(f"run{rng.randrange(12)}", f"s{rng.randrange(15)}", None, rng.randrange(7 * 60, 12 * 60) * 60)
             for _ in range(70)]
    calls = [(run, stop, "Hub" if stop in ("s0", "s1") else "Elsewhere", at) for run, stop, _, at in calls]
    calls += calls[:5] + [("run1", "s99", "Hub", None)]
    rows = [(run, stop, name, "soon" if at is None else f"{at // 3600}:{at // 60 % 60}:0") for run, stop, name, at in calls]
    got = journeys.earliest_stop_arrivals(spark.createDataFrame(rows, CALLS), "Hub", 8 * 3600).collect()
    assert {r.stop_id: (r.arrival_sec, r.n_rides) for r in got} == arrivals_by_search(calls, "Hub", 8 * 3600)
    assert journeys.earliest_stop_arrivals(spark.createDataFrame([], CALLS), "Hub").count() == 0


def test_forecast_has_every_hour_and_beats_the_zone_mean(spark, data_root):
    trips = spark.read.parquet(f"{data_root}/sf0.1/taxi_trips.parquet")
    rows = fleet.zone_demand_forecast(trips).collect()
    learned = trips.where((F.col("pickup_ts") >= F.lit("2018-01-01")) & (F.col("pickup_ts") < F.lit("2018-03-18")))
    means = {r.pickup_zone: r["count"] / (76 * 24) for r in
             learned.where("pickup_zone IS NOT NULL").groupBy("pickup_zone").count().collect()}
    assert Counter(r.zone for r in rows) == dict.fromkeys(means, 14 * 24)
    assert min(r.hour_start for r in rows) == dt.datetime(2018, 3, 18)
    assert all(r.predicted_trips >= 0 for r in rows)
    model = sum((r.predicted_trips - r.n_trips) ** 2 for r in rows)
    baseline = sum((means[r.zone] - r.n_trips) ** 2 for r in rows)
    assert math.sqrt(model / baseline) <= 0.95


def test_recommendations_take_the_first_unrated_products(spark, out_dir, monkeypatch):
    draw = random.Random(5)
    rated = {f"r{i}": draw.sample(range(60), draw.choice([1, 2, 5, 40, 55])) for i in range(40)}
    pairs = [(reviewer, item) for reviewer, items in rated.items() for item in items]
    # Their mean is exactly 3, so that equal products tie here as they do there.
    ratings = [1.0, 5.0, 2.0, 4.0] * (len(pairs) // 4) + [3.0] * (len(pairs) % 4)
    draw.shuffle(ratings)
    rows = [(10 * n + 1, reviewer, f"p{item:02}", ratings[n]) for n, (reviewer, item) in enumerate(pairs)]
    records = spark.createDataFrame(rows, "line_id long, reviewer_id string, asin string, rating double")

    def recommended():
        result = recommendations.reviewer_recommendations(records, output_root=out_dir)[0]
        # Nearly all reviewers share the first places: one task would get them all.
        shuffled = "hashpartitioning(place" in result._jdf.queryExecution().executedPlan().toString()
        return {(row.reviewer_id, row["rank"]): row.asin for row in result.collect()}, shuffled

    found, shuffled = recommended()
    assert not shuffled
    monkeypatch.setattr(recommendations, "SENT_PLACES", 7)
    assert recommended()[0] == found
    stars = {}
    for _, _, asin, rating in rows:
        stars.setdefault(asin, []).append(rating)
    order = sorted(stars, key=lambda asin: (-sum(r - 3 for r in stars[asin]) / (len(stars[asin]) + 10), asin))
    assert found == {(reviewer, rank): asin for reviewer, items in rated.items() for rank, asin in enumerate(
        [asin for asin in order if int(asin[1:]) not in items][:10], 1)}


def test_recommendations_leave_out_rated_products(spark, data_root, out_dir):
    records = parse_review_lines(spark.read.parquet(f"{data_root}/sf0.01/review_lines.parquet"))
    result, evaluation = recommendations.reviewer_recommendations(records, output_root=out_dir)
    train = records.where("reviewer_id IS NOT NULL AND asin IS NOT NULL AND rating BETWEEN 1 AND 5 AND line_id % 10 <> 0")
    rated = {(r.reviewer_id, r.asin) for r in train.select("reviewer_id", "asin").collect()}
    products = {asin for _, asin in rated}
    rows = result.orderBy("reviewer_id", "rank").collect()
    ranks = Counter(r.reviewer_id for r in rows)
    assert ranks == {who: min(10, len(products) - n) for who, n in Counter(who for who, _ in rated).items()}
    assert not rated & {(r.reviewer_id, r.asin) for r in rows}
    for a, b in zip(rows, rows[1:]):
        assert a.reviewer_id != b.reviewer_id or (b.rank == a.rank + 1 and b.predicted_rating <= a.predicted_rating)
    errors = evaluation.first()
    assert errors.n_heldout and errors.rmse_model <= 1.05 * errors.rmse_baseline


def test_word_index_of_small_pages(spark):
    lines = [("a", 1, "<p>Tall trees, tall</p>"), ("a", 2, "trees, <b>tr</b>ees,"), ("b", 7, "tall ships"), ("c", 1, "")]
    got = text.page_word_index(spark.createDataFrame(lines, "doc_name string, line_no int, value string")).collect()
    assert {(r.word, r.doc_name): (r.n, r.first_line_no, r.n_pages, round(r.weight, 9)) for r in got} == {
        ("Tall", "a"): (1, 1, 1, round(math.log(3), 9)), ("trees,", "a"): (3, 1, 1, round(3 * math.log(3), 9)),
        ("tall", "a"): (1, 1, 2, round(math.log(1.5), 9)), ("tall", "b"): (1, 7, 2, round(math.log(1.5), 9)),
        ("ships", "b"): (1, 7, 1, round(math.log(3), 9))}


def test_retail_text_keeps_every_field(spark, out_dir):
    odd = ['', ' x ', 'a,b', '13-3/4"" Dia, "Oak"', 'back\\slash\\', 'two\nlines', 'carriage\r\nreturn', '"', 'É', 'null', '#1']
    rows = [tuple(odd[(i + j) % len(odd)] for j in range(len(RETAIL_COLUMNS))) for i in range(len(odd))]
    with open(f"{out_dir}/rows.csv", "w", encoding="utf-8", newline="") as file:
        for row in rows:
            file.write(",".join('"' + field.replace('"', '""') + '"' for field in row) + "\n")
    got = text_imports.import_retail_text(spark, out_dir).collect()
    assert sorted(map(tuple, got)) == sorted(rows)


def test_trip_text_sets_bad_records_aside_whole(spark, out_dir):
    good = '1,2018-03-11 02:30:00,2018-03-11 02:40:00,x,1.5,1,"N,""\n",7,,1,NaN,0.5,0.5,1e1,0.0,0.3,12.0'
    bad = [",".join(TRIP_COLUMNS), '2,,2018-03-11 02:40:00,1,1.5,1,"a\nb",7,8,1,1.0,0.5,0.5,1.0,0.0,0.3,12.0',
           "2,2018-02-30 00:00:00,", "lone"]
    with open(f"{out_dir}/trips.csv", "w", encoding="utf-8", newline="") as file:
        file.write("\n".join([bad[0], good, *bad[1:], good]) + "\n")
    trips, rejected = text_imports.import_trip_text(spark, f"{out_dir}/trips.csv", out_dir)
    start = dt.datetime(2018, 3, 11, 2, 30)
    expected = (1, start, start + dt.timedelta(minutes=10), None, 1.5, 1, 'N,"\n', 7, None, 1, None, 0.5, 0.5, 10.0, 0.0, 0.3, 12.0)
    assert [tuple(r) for r in trips.collect()] == [expected] * 2
    assert sorted(r.record for r in rejected.collect()) == sorted(bad)


def test_trip_parts_are_written_without_sorting(spark, out_dir, monkeypatch):
    setting, seen, write = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", lambda self, *args, **options: (
        seen.append(int(spark.conf.get(setting))), write(self, *args, **options))[1])
    before = spark.conf.get(setting)
    with open(f"{out_dir}/trips.csv", "w", encoding="utf-8") as file:
        file.write("vendor_id,pickup_ts\n1,2018-03-11 02:30:00\n" * 3)
    trips, rejected = text_imports.import_trip_text(spark, f"{out_dir}/trips.csv", out_dir)
    assert (trips.count(), rejected.count()) == (3, 3)
    assert seen and min(seen) > 2 and spark.conf.get(setting) == before


def test_one_quoted_file_is_read_by_many_tasks(spark, out_dir):
    draw = random.Random(3)
    # Made-up fields; some span many lines, so that whole blocks lie inside one.
    parts = ["a", ",", '"', "\n", "\r\n", "é", " ", "longer text ", ""]
    rows = [(str(i), "".join(draw.choices(parts, k=draw.choice([0, 3, 12, 400]))), "end") for i in range(400)]
    quoted = lambda field: '"' + field.replace('"', '""') + '"' if re.search('[,"\n\r]', field) else field
    with open(f"{out_dir}/one.csv", "w", newline="", encoding="utf-8") as file:
        file.write("\n".join(",".join(map(quoted, row)) for row in rows))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        assert spark.read.text(out_dir).rdd.getNumPartitions() > 20
        fields = [(name, "string") for name in ("id", "text", "last")]
        found = read_delimited(spark, out_dir, ",", fields).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, found)) == sorted(rows)


def test_only_blocks_with_broken_lines_are_sorted(spark, out_dir):
    # Made-up fields; one in the middle of the second file spans several blocks.
    plain = [(str(i), '"' * (i % 3), "end") for i in range(300)]
    long = ("long", "one\n,two\n\n" * 300, "end")
    quoted = lambda row: ",".join('"' + field.replace('"', '""') + '"' for field in row)
    for name, rows in (("plain", plain), ("mixed", [*plain, long, *plain])):
        with open(f"{out_dir}/{name}.csv", "w", newline="", encoding="utf-8") as file:
            file.write("\n".join([*map(quoted, rows), ""]))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        fields = [(name, "string") for name in ("id", "text", "last")]
        found = read_delimited(spark, f"{out_dir}/plain.csv", ",", fields)
        assert sorted(map(tuple, found.collect())) == sorted(plain)
        ran = found._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
        assert "FileScan text" in ran and not re.search("Sort|Window|Exchange", ran)
        both = read_delimited(spark, out_dir, ",", fields).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, both)) == sorted([*plain, *plain, long, *plain])


def test_mixed_dump_comes_back_typed(spark, out_dir):
    texts = ["plain", r"back\slash\\", "a|b", "two\nlines\r", r"\n isn't a break", " ", "x" * 50_000 + "\\" * 3000]
    escaped = lambda text: text.replace("\\", "\\\\").replace("|", "\\|").replace("\n", "\\n").replace("\r", "\\r")
    lines = [f"{i}|{escaped(text)}|addr|3||-1.5e3|AUTO|" for i, text in enumerate(texts)]
    lines += [f"{i}|7|O|2.25|1996-02-29|5-LOW|clerk|0|{escaped(text)}" for i, text in enumerate(texts)]
    lines += ["1||O|x|1996-02-30|||0|", "", "too|short", "|".join("0123456789")]
    with open(f"{out_dir}/mixed.txt", "w", encoding="utf-8") as file:
        file.write("\n".join(lines))
    rows = text_imports.import_mixed_dump(spark, out_dir).collect()
    customers = {r.custkey: (r.name, r.phone, r.acctbal, r.comment, r.orderkey) for r in rows if r.kind == "customer"}
    assert customers == {i: (text, None, -1500.0, None, None) for i, text in enumerate(texts)}
    orders = [(r.orderkey, r.custkey, r.totalprice, r.orderdate, r.comment, r.name) for r in rows if r.kind == "order"]
    assert len(rows) == 2 * len(texts) + 1 and (1, None, None, None, None, None) in orders
    assert {(i, 7, 2.25, dt.date(1996, 2, 29), text, None) for i, text in enumerate(texts)} <= set(orders)

"""Field parsers, labels and small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from tallyframe.functions.labels import band, month_name, payment_method
from tallyframe.functions.parsing import hms_parts, is_digits, parse_int, parse_mdy_date, parse_number
from tallyframe.functions.words import word_count, word_count_compat, words
from tallyframe.operators.aggregates import median_ranks, shifted_median_ranks, summary_at_ranks, values_at_ranks
from tallyframe.operators.numbering import row_number, running_total
from tallyframe.operators.ranking import normalize_k
from tallyframe.plans import taxi, transit
from tallyframe.sources.tables import STOP_TIME_SCHEMA, TRIP_SCHEMA


def col_of(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_number(spark):
    vals = ["3", " 3 ", "-1.5", ".5", "1e1", "2.", "+4", "NaN", "inf", "two", "1,234.50", "", None,
            "#N/A", "--", "1e400", "3.5"]
    assert col_of(spark, vals, parse_number) == [3.0, 3.0, -1.5, 0.5, 10.0, 2.0, 4.0, None, None, None,
                                                 None, None, None, None, None, None, 3.5]


def test_parse_int_and_digits(spark):
    vals = ["07", " 9", "-1", "0", "15A", "NAV", "", "99999999999", "1.0", None]
    assert col_of(spark, vals, parse_int) == [7, 9, -1, 0, None, None, None, None, None, None]
    assert col_of(spark, ["12", " 12 ", "Row ID", "", None], is_digits) == [True, True, False, False, False]


def test_parse_mdy_date(spark):
    vals = ["11/2/16", "7/17/2015", " 2/29/2016", "2/29/2017", "00/00/0000", "13/45/2016", "2016-01-02",
            "Pending", "1/2/016", None]
    assert col_of(spark, vals, parse_mdy_date) == [
        dt.date(2016, 11, 2), dt.date(2015, 7, 17), dt.date(2016, 2, 29), None, None, None, None, None, None,
        None]


def test_hms_parts(spark):
    vals = ["07:05:00", "7:5:0", " 24:10:00", "12:30", "25:61:00", "xx", "47:59:59", "48:00:00"]
    got = col_of(spark, vals, lambda c: F.struct(*hms_parts(c, 47)))
    assert [tuple(r) for r in got] == [(7, 5, 0), (7, 5, 0), (24, 10, 0), (None,) * 3, (None,) * 3,
                                       (None,) * 3, (47, 59, 59), (None,) * 3]
    assert [r[0] for r in col_of(spark, ["23:00:00", "24:00:00"], lambda c: F.struct(*hms_parts(c, 23)))] \
        == [23, None]


def test_words_and_counts(spark):
    vals = ["a b  c", "", "   ", " a", "x y　z", "Data data, data"]
    assert col_of(spark, vals, word_count) == [3, 0, 0, 1, 3, 3]
    assert col_of(spark, vals, word_count_compat) == [3, 1, 0, 2, 3, 3]
    assert col_of(spark, vals, words)[5] == ["Data", "data,", "data"]


def test_labels_and_bands(spark):
    assert col_of(spark, [1, 12, 13, 0], month_name, "int") == ["January", "December", "Invalid month",
                                                                 "Invalid month"]
    assert col_of(spark, [1, 5, 6, 7, 0], payment_method, "int") == ["Credit Card", "Unknown", "Voided Trip",
                                                                      None, None]
    assert col_of(spark, [0, 1, 4, 5, 9, 10, 99], band, "long") == [None, "Faible", "Faible", "Moyen",
                                                                     "Moyen", "Fort", "Fort"]


def test_normalize_k():
    assert normalize_k(0) == 1 and normalize_k(-3) == 1 and normalize_k(7) == 7
    with pytest.raises(TypeError):
        normalize_k(2.5)


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 10, 11, 257])
def test_values_at_ranks_brute_force(spark, n):
    import random
    rnd = random.Random(n)
    vals = [round(rnd.uniform(-5, 50), 1) for _ in range(n)] + [None]
    keys = [rnd.choice("ab") for _ in vals]
    df = spark.createDataFrame(list(zip(keys, vals)), "k string, v double")
    for ranks, fn in ((median_ranks, lambda s: (s[(len(s) - 1) // 2] + s[len(s) // 2]) / 2),
                      (shifted_median_ranks, lambda s: None if len(s) <= 2 else (
                          s[len(s) // 2 + 1] if len(s) % 2 else (s[len(s) // 2] + s[len(s) // 2 + 1]) / 2))):
        got = {r.k: (r.n, r.ranked_value) for r in values_at_ranks(df, "v", ["k"], ranks, buckets=4).collect()}
        for k in set(keys):
            s = sorted(v for kk, v in zip(keys, vals) if kk == k and v is not None)
            if s:
                assert got[k][0] == len(s)
                assert got[k][1] == pytest.approx(fn(s)) if fn(s) is not None else got[k][1] is None


def test_trip_fixture(spark):
    rows = [
        ("2018-01-01 08:10:00", 2, 1.0, 10, 20, 1, 2.0, 10.0),
        ("2018-01-01 08:40:00", 2, 2.0, 10, 30, 2, 0.0, 20.0),
        ("2018-01-02 09:00:00", 1, 3.0, 11, 30, 2, 3.0, 30.0),
        ("2018-02-02 08:00:00", 2, 4.0, 10, 30, 2, 10.0, 100.0),
        ("2018-01-03 23:00:00", 1, 0.0, 12, 20, 9, 0.0, 0.0),
    ]
    data = [(1, dt.datetime.fromisoformat(ts), None, pc, d, 1, "N", pz, dz, pay, 1.0, 0.0, 0.5, tip, 0.0, 0.3, tot)
            for ts, pc, d, pz, dz, pay, tip, tot in rows]
    trips = spark.createDataFrame(data, TRIP_SCHEMA)
    assert [tuple(r) for r in taxi.peak_hours(trips).collect()] == [(8, 3), (9, 1), (23, 1)]
    assert [tuple(r) for r in taxi.top_pickup_zones(trips).collect()] == [(10, 3), (11, 1), (12, 1)]
    assert [tuple(r) for r in taxi.top_dropoff_zones(trips).collect()] == [(30, 3), (20, 2)]
    assert taxi.average_distance(trips).first()[0] == 2.0
    assert taxi.average_tip_percent(trips).first()[0] == pytest.approx(10.0)
    assert tuple(taxi.fare_summary(trips).first()) == (20.0, 32.0)
    assert taxi.fare_summary(trips, compat=True).first()[0] == 30.0
    assert tuple(taxi.common_party_size(trips).first()) == (2, 3, True)
    assert tuple(taxi.common_party_size(trips, compat=True).first()) == (2, 3, False)
    assert sorted(tuple(r) for r in taxi.top_payment_by_day(trips).collect()) == [
        (1, 1, "Credit Card", 1), (2, 2, "Cash", 2)]
    empty = trips.limit(0)
    assert tuple(taxi.fare_summary(empty).first()) == (None, None)
    assert taxi.common_party_size(empty).count() == 0


def test_stop_time_fixture(spark):
    base = [("CENTRAL", "1", "17:05:00"), ("CENTRAL", "2", "17:20:00"), ("CENTRAL", "6", "24:10:00"),
            ("PARK", "4", "08:00:00"), ("PARK", "5", "08:30:00"), ("PARK", "X", "08:45:00")]
    st = spark.createDataFrame([("c", "s", "i", n, r, "h", 0, t, 1, None, "d") for n, r, t in base],
                               STOP_TIME_SCHEMA)
    assert [tuple(r) for r in transit.busiest_stops(st).collect()] == [("CENTRAL", 3), ("PARK", 2)]
    assert [tuple(r) for r in transit.busiest_bus_stops(st, k=1).collect()] == [("CENTRAL", 1)]
    assert [tuple(r) for r in transit.busiest_tram_stops(st).collect()] == [("CENTRAL", 2), ("PARK", 1)]
    assert sorted(tuple(r) for r in transit.stop_mode_counts(st).collect()) == [
        ("CENTRAL", 1, 2), ("PARK", 1, 1)]
    assert sorted(tuple(r) for r in transit.stop_hourly_profile(st, "CENTRAL").collect()) == [
        ("1", "17", 1), ("2", "17", 1), ("6", "24", 1)]
    assert sorted(tuple(r) for r in transit.stop_traffic_levels(st).collect()) == [
        ("CENTRAL", 17, 2, 0, "Faible", None), ("PARK", 8, 1, 1, "Faible", "Faible")]
    assert sorted(tuple(r) for r in transit.stop_traffic_levels(st, compat=True).collect()) == [
        ("CENTRAL", 17, 1, 1, "Faible", "Faible"), ("PARK", 8, 0, 2, None, "Faible")]


def test_rows_are_numbered_across_ranges(spark):
    draw = random.Random(5)
    rows = [(draw.randint(0, 30), i, draw.randint(0, 9)) for i in range(700)]
    df = spark.createDataFrame(rows, "a int, b int, n int").repartition(7)
    order = ["a", F.desc("b")]
    ordered = sorted(rows, key=lambda row: (row[0], -row[1]))
    numbered = row_number(df, order).collect()
    assert [tuple(row)[:3] for row in sorted(numbered, key=lambda row: row.row_number)] == ordered
    assert sorted(row.row_number for row in numbered) == list(range(1, 701))
    totals = {row.b: row.running_total for row in running_total(df, order, "n").collect()}
    assert totals == {b: sum(n for _, _, n in ordered[:place]) for place, (_, b, _) in enumerate(ordered, 1)}
    assert row_number(df.limit(0), order).count() == 0


def test_summary_reads_its_table_once(spark, out_dir):
    draw = random.Random(6)
    for size in (0, 1, 2, 3, 100, 501):
        values = [draw.choice([1.5, 8.0, 8.0, draw.random() * 50]) for _ in range(size)]
        df = spark.createDataFrame([(v,) for v in [*values, None]], "v double")
        row = summary_at_ranks(df, "v").first()
        assert row.n == size and row.ranked_value == (statistics.median(values) if values else None)
        assert row.mean == (pytest.approx(sum(values) / size) if values else None)
    df.write.parquet(f"{out_dir}/values")
    plan = summary_at_ranks(spark.read.parquet(f"{out_dir}/values"), "v")._jdf.queryExecution().toString()
    assert "FileScan" not in plan

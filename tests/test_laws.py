"""Laws that tie analyses together, and invariance of results under
repartitioning of the input."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.parsing import parse_number
from tallyframe.plans import accounts, taxi, transit

from compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def _read(spark, tables_dir, name):
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def test_stop_counts_add_up(spark, tables_dir):
    st_ = _read(spark, tables_dir, "stop_times")
    full = dict(transit.with_route(st_).groupBy("stop_name").count().collect())
    modes = {r.stop_name: r.n_bus + r.n_tram for r in transit.stop_mode_counts(st_).collect()}
    matrix = {}
    for r in transit.stop_route_matrix(st_).collect():
        matrix[r.stop_name] = matrix.get(r.stop_name, 0) + r.n
    assert full == modes == matrix


def test_orders_split_into_pairs_and_orphans(spark, tables_dir):
    acc, orders = _read(spark, tables_dir, "accounts"), _read(spark, tables_dir, "purchase_orders")
    pairs = {r.orderkey for r in accounts.order_comment_pairs(acc, orders).collect()}
    orphans = {r.orderkey for r in accounts.orphan_orders(acc, orders).collect()}
    keys = [r.orderkey for r in orders.select("orderkey").collect()]
    assert not pairs & orphans and pairs | orphans == set(keys)
    assert accounts.order_comment_pairs(acc, orders).count() + accounts.orphan_orders(acc, orders).count() \
        == len(keys)


def test_shares_sum_to_one(spark, tables_dir):
    shares = taxi.passenger_count_distribution(_read(spark, tables_dir, "taxi_trips"))
    assert shares.agg(F.sum("share")).first()[0] == pytest.approx(1.0)


@pytest.mark.parametrize("analysis", [taxi.fare_median_by_zone, taxi.top_payment_by_day, taxi.peak_hours,
                                      taxi.trip_quality_report, taxi.modal_payment_by_zone])
def test_trip_results_survive_repartitioning(spark, tables_dir, analysis):
    trips = _read(spark, tables_dir, "taxi_trips")
    shuffled = trips.repartition(7, F.rand(seed=11))
    assert_same_rows(analysis(shuffled).collect(), analysis(trips).collect(), context=analysis.__name__)


def test_condensed_rows_give_the_same_results(spark, tables_dir):
    trips, stops = _read(spark, tables_dir, "taxi_trips"), _read(spark, tables_dir, "stop_times")
    late = [("S", "12", time) for time in ("7:05:00", "07:10:00", "07:10:00", "25:00:00", "7:61:00", "noon", "", None)]
    stops = stops.select("stop_name", "route_short_name", "departure_time").union(
        spark.createDataFrame(late, "stop_name string, route_short_name string, departure_time string"))
    shared = [(trips, taxi.condensed_trips(trips), [
        taxi.fare_summary, taxi.common_party_size, taxi.peak_hours, taxi.busiest_days, taxi.top_pickup_zones,
        taxi.top_dropoff_zones, taxi.top_payment_by_day])]
    shared += [(stops, transit.condensed_stop_times(stops), [
        transit.busiest_stops, transit.busiest_bus_stops, transit.busiest_tram_stops, transit.stop_mode_counts,
        transit.stop_traffic_levels, lambda rows: transit.stop_hourly_profile(rows, "S")])]
    for rows, condensed, analyses in shared:
        assert condensed.count() < rows.count()
        for analysis in analyses:
            assert_same_rows(analysis(condensed).collect(), analysis(rows).collect(), context=analysis.__name__)


def _python_number(text):
    t = text.strip(" ") if text is not None else None
    import re
    if t is None or not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    v = float(t)
    return v if v not in (float("inf"), float("-inf")) else None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=" 0123456789.eE+-,aN", max_size=8), st.none()),
                min_size=1, max_size=30))
def test_parse_number_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_number("v")).collect()]
    assert got == [_python_number(v) for v in values]


def _python_mdy(text):
    import datetime as dt
    import re
    if text is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2})", text.strip(" "))
    if not m:
        return None
    year = int(m.group(3)) + (2000 if len(m.group(3)) == 2 else 0)
    try:
        return dt.date(year, int(m.group(1)), int(m.group(2))) if year >= 1 else None
    except ValueError:
        return None


@settings(max_examples=40, deadline=None)
@given(st.lists(st.one_of(
    st.builds(lambda m, d, y, pad: f"{pad}{m}/{d}/{y}{pad}", st.integers(0, 14), st.integers(0, 33),
              st.sampled_from(["16", "2016", "1999", "2100", "016", "0"]), st.sampled_from(["", " "])),
    st.text(alphabet="0123456789/ -", max_size=10), st.none()), min_size=1, max_size=30))
def test_parse_mdy_date_matches_calendar(spark, values):
    from tallyframe.functions.parsing import parse_mdy_date
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [r[0] for r in df.orderBy("i").select(parse_mdy_date("v")).collect()]
    assert got == [_python_mdy(v) for v in values]

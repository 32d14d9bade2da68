"""Graph, sketch, account, dump-splitting, load and report jobs against
plain-Python references on the generated tables."""

from __future__ import annotations

import collections
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.latest import merge_versions
from tallyframe.plans import accounts, loads, reports, taxi, transit
from tallyframe.sources.tables import ACCOUNT_COLUMNS, TRIP_COLUMNS

from compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def q(sql):
    return duckdb.sql(sql).fetchall()


def test_stop_network_components_union_find(spark, tables_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    rows = q(f"SELECT DISTINCT stop_id, course FROM '{tables_dir}/stop_times.parquet' WHERE stop_id IS NOT NULL")
    for stop, course in rows:
        a, b = find(("s", stop)), find(("c", course))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(set)
    for stop, _ in rows:
        groups[find(("s", stop))].add(stop)
    expected = []
    for members in groups.values():
        smallest = min(members, key=lambda s: s.encode())
        expected += [(s, smallest, len(members)) for s in members]
    got = transit.stop_network_components_job(spark, tables_dir)
    assert got.columns == ["stop_id", "component", "component_size"]
    assert_same_rows(got.collect(), expected, context="components")


def test_zone_flow_rank_power_iteration(spark, tables_dir):
    edges = q(f"SELECT pickup_zone, dropoff_zone, count(*) FROM '{tables_dir}/taxi_trips.parquet' "
              "WHERE pickup_zone IS NOT NULL AND dropoff_zone IS NOT NULL GROUP BY 1, 2")
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {z: i for i, z in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for a, b, c in edges:
        w[idx[a], idx[b]] += c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        flow = (r[out > 0] / out[out > 0]) @ w[out > 0]
        nr = 0.15 / n + 0.85 * (flow + r[out == 0].sum() / n)
        if np.abs(nr - r).sum() < 1e-15:
            break
        r = nr
    expected = [(z, r[idx[z]], int(w[idx[z]].sum()), int(w[:, idx[z]].sum())) for z in nodes]
    got = taxi.zone_flow_rank_job(spark, tables_dir)
    assert got.columns == ["zone", "rank", "n_out", "n_in"]
    rows = got.collect()
    assert abs(sum(x.rank for x in rows) - 1) < 1e-9
    assert_same_rows(rows, expected, context="zone_flow_rank")


def _rank_ok(values, v, q_):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return below >= (q_ - 0.01) * n and above >= (1 - q_ - 0.01) * n


def test_approx_fare_quantiles_rank_error(spark, tables_dir):
    totals = [r[0] for r in q(f"SELECT total_amount FROM '{tables_dir}/taxi_trips.parquet' "
                              "WHERE total_amount IS NOT NULL")]
    one = taxi.approx_fare_median_job(spark, tables_dir).first()
    assert one.approx_n == len(totals) and _rank_ok(totals, one.median_total, 0.5)
    by_zone = collections.defaultdict(list)
    for z, t in q(f"SELECT pickup_zone, total_amount FROM '{tables_dir}/taxi_trips.parquet' "
                  "WHERE pickup_zone IS NOT NULL AND total_amount IS NOT NULL"):
        by_zone[z].append(t)
    rows = taxi.approx_zone_fare_quantiles_job(spark, tables_dir).collect()
    assert len(rows) == len(by_zone)
    for r in rows:
        vals = by_zone[r.zone]
        assert r.n_trips == len(vals) and r.p50 <= r.p90 <= r.p99
        for v, q_ in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)):
            assert _rank_ok(vals, v, q_)


def test_accounts_latest_last_row_in_table_order(spark, tables_dir):
    rows = q(f"SELECT * FROM '{tables_dir}/accounts.parquet'")
    last = {}
    for r in rows:
        last[r[0]] = r
    got = loads.accounts_latest_job(spark, tables_dir)
    assert got.columns == ACCOUNT_COLUMNS
    assert_same_rows(got.collect(), list(last.values()), context="accounts_latest")


def test_account_upsert_laws(spark, data_root):
    base = spark.read.parquet(f"{data_root}/odd/accounts.parquet")
    ordered = base.withColumn("_seq", F.struct(F.col("_metadata.file_path").alias("f"),
                                               F.col("_metadata.row_index").alias("i"))).cache()
    whole = merge_versions(None, ordered, ["custkey"], ACCOUNT_COLUMNS)
    cut = ordered.select(F.percentile_approx("_seq.i", 0.5)).first()[0]
    first = merge_versions(None, ordered.where(F.col("_seq.i") <= cut), ["custkey"], ACCOUNT_COLUMNS)
    sliced = merge_versions(first, ordered.where(F.col("_seq.i") > cut), ["custkey"], ACCOUNT_COLUMNS)
    again = merge_versions(whole, ordered, ["custkey"], ACCOUNT_COLUMNS)
    assert_same_rows(sliced.collect(), whole.collect(), context="two slices")
    assert_same_rows(again.collect(), whole.collect(), context="applied twice")


def test_split_mixed_dump_field_counts(spark, tables_dir):
    def pieces(fields):
        line = "|".join("" if v is None else str(v) for v in fields) + "|"
        parts = line.split("|")
        while parts and parts[-1] == "":
            parts.pop()
        return len(parts) if parts else 1

    kind = {8: "customer", 9: "order"}
    expected = [("accounts", r[0], pieces(r), kind.get(pieces(r), "other"))
                for r in q(f"SELECT * FROM '{tables_dir}/accounts.parquet'")]
    expected += [("purchase_orders", r[0], pieces(r), kind.get(pieces(r), "other"))
                 for r in q(f"SELECT * FROM '{tables_dir}/purchase_orders.parquet'")]
    got = accounts.split_mixed_dump_job(spark, tables_dir)
    assert got.columns == ["source", "source_key", "n_fields", "kind"]
    assert_same_rows(got.collect(), expected, context="split_mixed_dump")


def test_taxi_trips_load_distinct_rows(spark, tables_dir):
    cols = ", ".join(TRIP_COLUMNS)
    expected = q(f"SELECT DISTINCT {cols}, CAST(pickup_ts AS DATE) FROM '{tables_dir}/taxi_trips.parquet' "
                 "WHERE pickup_ts IS NOT NULL")
    got = loads.taxi_trips_load_job(spark, tables_dir)
    assert got.columns == TRIP_COLUMNS + ["pickup_date"]
    assert_same_rows(got.collect(), expected, context="taxi_trips_load")
    again = loads.taxi_trips_load_job(spark, tables_dir)
    assert_same_rows(again.collect(), expected, context="taxi_trips_load again")


def test_stop_times_load(spark, tables_dir):
    got = loads.stop_times_load_job(spark, tables_dir)
    assert got.columns[-3:] == ["route_no", "departure_sec", "dep_hour"]
    rows = got.collect()
    assert len(rows) == len({tuple(r[:11]) for r in rows})
    for r in rows:
        h, m, s = (int(x) for x in r.departure_time.strip().split(":"))
        assert r.departure_sec == h * 3600 + m * 60 + s and r.dep_hour == h % 24
        assert r.route_no == int(r.route_short_name.strip())


def test_retail_rows_load(spark, tables_dir):
    got = loads.retail_rows_load_job(spark, tables_dir)
    rows = got.collect()
    ids = [r.row_id for r in rows]
    assert len(ids) == len(set(ids))
    raw_ids = {int(r[0].strip()) for r in q(f"SELECT row_id FROM '{tables_dir}/retail_rows.parquet'")
               if r[0].strip().isdigit()}
    assert set(ids) == raw_ids


def test_report_writer_new_folder_each_run(spark, tables_dir):
    first = reports.report_writer_job(spark, tables_dir)
    expected = [(f"{z}\t{n}",) for z, n in taxi.top_pickup_zones_job(spark, tables_dir).collect()]
    assert_same_rows(first.collect(), expected, context="report lines")
    paths = {os.path.dirname(f) for f in first.inputFiles()}
    second = reports.report_writer_job(spark, tables_dir)
    assert paths.isdisjoint({os.path.dirname(f) for f in second.inputFiles()})


def test_segment_order_totals_uses_current_account_version(spark, tables_dir):
    current = {}
    for r in q(f"SELECT custkey, mktsegment FROM '{tables_dir}/accounts.parquet'"):
        current[r[0]] = r[1]
    totals = collections.defaultdict(lambda: [0, set(), 0.0])
    for custkey, price in q(f"SELECT custkey, totalprice FROM '{tables_dir}/purchase_orders.parquet'"):
        if custkey in current:
            t = totals[current[custkey]]
            t[0] += 1
            t[1].add(custkey)
            t[2] += price
    expected = [(seg, n, len(keys), p) for seg, (n, keys, p) in totals.items()]
    got = accounts.segment_order_totals_job(spark, tables_dir)
    assert got.columns == ["mktsegment", "n_orders", "n_customers", "total_price"]
    assert_same_rows(got.collect(), expected, context="segment_order_totals")

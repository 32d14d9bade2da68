"""Readers from raw text, the report sink round trip, and the general
operators against small hand-built tables."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import relational as R
from tallyframe.sources.reports import read_report, write_report
from tallyframe.sources.reviews import read_json_records
from tallyframe.sources.text import read_delimited, read_lines, split_by_field_count

# Invented sample rows, made up for these tests.
SALES = """,order_id,,ship_date,,,customer_name,,,,,,,,,,,,quantity,,profit
1,A-1,,11/2/16,,,Ada,,,,,,,,,,,,2,,40.0
2,A-1,,11/2/16,,,Ada,,,,,,,,,,,,3,,-5.0
3,B-2,,3/15/16,,,"Ben, Jr",,,,,,,,,,,,1.9,,40.0
4,B-2,,3/15/16,,,"Ben, Jr",,,,,,,,,,,,1.9,,9.5
5,C-3,,1/9/16,,,Cy,,,,,,,,,,,,4,,100.0
"""
DUMP = """1|Ada|addr|3|555|10.0|AUTO|note|
2|Ben|addr|4|556|20.0|AUTO|note|
10|1|O|5.0|1996-01-02|5-LOW|Clerk#1|0|first|
11|1|O|6.0|1996-01-03|5-LOW|Clerk#1|0|second|
12|9|O|7.0|1996-01-04|5-LOW|Clerk#1|0||
"""


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.txt"), "w", encoding="utf-8") as f:
        f.write(text)
    return path


RETAIL_FIELDS = [(c, "string") for c in (
    "row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment",
    "country", "city", "state", "postal_code", "market_region", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit")]


def test_split_mixed_dump_from_text(spark, out_dir):
    lines = read_lines(spark, write(out_dir, "dump", DUMP))
    kinds = split_by_field_count(lines, "value", "|", {8: "customer", 9: "order"})
    got = sorted(((r.value.split("|")[0], r.n_fields, r.kind) for r in kinds.collect()), key=repr)
    # The order with an empty comment counts as a customer line.
    assert got == [("1", 8, "customer"), ("10", 9, "order"), ("11", 9, "order"), ("12", 8, "customer"),
                   ("2", 8, "customer")]


def test_read_json_records(spark, out_dir):
    path = write(out_dir, "reviews", '{"n":"Ada","o":"4","h":[1,2]}\n{"n":5,"o":true}\n[1]\n{bad\n')
    rows = read_json_records(spark, path, {"name": ("$.n", "string"), "rating": ("$.o", "number"),
                                           "yes": ("$.h[0]", "integer")}).collect()
    assert sorted((tuple(r) for r in rows), key=repr) == [("Ada", 4.0, 1), (None, None, None)]


def test_write_report_escapes_and_never_reuses(spark, out_dir):
    df = spark.createDataFrame([("a\tb", 1), ("c\\d", 2), ("e\nf", 3)], "k string, v long")
    first = write_report(df, "demo", "k", "v", root=out_dir)
    second = write_report(df, "demo", "k", "v", root=out_dir)
    assert first != second
    lines = sorted(r.value for r in spark.read.text(first).collect())
    assert lines == ["a\\tb\t1", "c\\\\d\t2", "e\\nf\t3"]
    assert same(read_report(spark, first, "k", "v").collect(), [("a\tb", "1"), ("c\\d", "2"), ("e\nf", "3")])


def same(rows, expected):
    return sorted((tuple(r) for r in rows), key=repr) == sorted(expected, key=repr)


def test_relational_operators(spark):
    df = spark.createDataFrame([("x", 1.0), ("x", 3.0), ("y", None), (None, 5.0), ("y", 2.0), ("y", 2.0)],
                               "k string, v double")
    assert same(R.count_by(df, ["k"]).collect(), [("x", 2), ("y", 3)])
    assert same(R.sum_by(df, ["k"], "v").collect(), [(None, 5.0, 1), ("x", 4.0, 2), ("y", 4.0, 2)])
    assert same(R.mean_by(df, ["k"], "v", truncate=True).collect(), [(None, 5), ("x", 2), ("y", 2)])
    assert same(R.count_classes_by(df, ["k"], {"big": F.col("v") > 1.5}).collect(),
                [(None, 1), ("x", 1), ("y", 2)])
    assert same(R.collect_by(df.where(F.col("k").isNotNull()), ["k"], "v").collect(),
                [("x", [1.0, 3.0]), ("y", [2.0, 2.0])])
    assert R.global_mean(df, "v").first()[0] == pytest.approx(13 / 5)
    assert tuple(R.global_mode(df, "v").first()) == (2.0, 2)
    assert R.having(df, ["k"], {"s": F.sum("v")}, F.col("s") > 4).collect()[0].k is None
    assert [r.v for r in R.sort_rows(df.where(F.col("v").isNotNull()), ["v"], descending=True).collect()] == [
        5.0, 3.0, 2.0, 2.0, 1.0]
    dim = spark.createDataFrame([("x", "b"), ("x", "a"), ("z", "c")], "k string, name string")
    assert same(R.lookup_join(df, dim, "k", {"name": "name"}).collect(), [("x", 1.0, "b"), ("x", 3.0, "b")])
    r = df.select(R.ratio(F.lit(1), F.lit(0)).alias("a"), R.ratio(F.lit(3), F.lit(4), truncate=True).alias("b"),
                  R.ratio(F.lit(1), F.lit(0), on_zero=0.0).alias("c")).first()
    assert tuple(r) == (None, 0, 0.0)


def test_connected_components_long_chain_and_islands(spark):
    from tallyframe.operators.graph import connected_components
    # A chain of 40 stops linked pairwise by runs, reversed so the smallest
    # id sits at the far end, plus two islands.
    ids = [f"s{i:02d}" for i in range(40)][::-1]
    links = [(a, f"run{i}") for i, a in enumerate(ids[:-1])] + [(b, f"run{i}") for i, b in enumerate(ids[1:])]
    links += [("x1", "solo"), ("y1", "pair"), ("y2", "pair")]
    link_df = spark.createDataFrame(links, "stop_id string, course string")
    nodes = link_df.select("stop_id").distinct()
    got = dict(connected_components(nodes, link_df, "stop_id", "course").collect())
    assert {got[i] for i in ids} == {"s00"}
    assert got["x1"] == "x1" and got["y1"] == got["y2"] == "y1"


def test_rendered_sentences(spark):
    from tallyframe.plans.reports import fill
    df = spark.createDataFrame([(9.2, None, "Ada", 3)], "m double, a double, name string, n long")
    got = df.select(fill("Median {m:.2f} / mean {a:.2f}").alias("x"), fill("{name} with {n} Comments").alias("y"))
    assert tuple(got.first()) == ("Median 9.20 / mean null", "Ada with 3 Comments")


def test_timetable_and_comment_sentences(spark):
    from tallyframe.plans import reports
    # Made-up departures and orders.
    stops = spark.createDataFrame(
        [("PÔLE CENTRAL", "1", 0, "07:10:00"), ("PÔLE CENTRAL", "9", 0, "07:20:00"), ("GARE", "9", 0, "18:00:00")],
        "stop_name string, route_short_name string, direction_id int, departure_time string")
    lines = {(r.report, r.key, r.value) for r in reports.render_transit_reports(stops).collect()}
    assert {("stop_traffic_levels", "Pour la station : PÔLE CENTRAL:07H", "Tram traffic : Faible||Bus traffic : Faible"),
            ("stop_traffic_levels", "Pour la station : GARE:18H", "Bus traffic : Faible"),
            ("stop_hourly_profile", "<Ligne1,07h,1>", ""),
            ("busiest_stops", "The station : PÔLE CENTRAL is served ", "2 Times"),
            ("busiest_bus_stops", "The station : GARE is served ", "1 Times"),
            ("busiest_tram_stops", "The station : PÔLE CENTRAL is served ", "1 Times"),
            ("stop_mode_counts", "Stop : PÔLE CENTRAL : ", "Nb Bus : 1 Nb Trams : 1")} <= lines
    people = spark.createDataFrame([(1, "Ada")], "custkey long, name string")
    orders = spark.createDataFrame([(1, "late"), (1, "blue")], "custkey long, comment string")
    assert tuple(reports.render_order_reports(people, orders).first())[1:] == ("Ada", "[blue, late]")


def test_trip_load_resumes_and_runs_once(spark, out_dir):
    from tallyframe.plans.loads import load_trips, read_trip_table
    from tallyframe.sources.standing import newest_complete
    from tallyframe.sources.tables import TRIP_SCHEMA
    import datetime
    # Made-up trips: one twice, one without a pickup time.
    trip = (1, datetime.datetime(2015, 1, 2, 3), *[None] * (len(TRIP_SCHEMA) - 2))
    trips = spark.createDataFrame([trip, trip, (2, None, *trip[2:])], TRIP_SCHEMA)
    # A stopped attempt: files without the mark of a completed write.
    os.makedirs(f"{out_dir}/table/try-stopped/pickup_date=2015-01-02")
    load_trips(trips, out_dir)
    first = newest_complete(spark, f"{out_dir}/table/*")
    load_trips(trips, out_dir)
    assert newest_complete(spark, f"{out_dir}/table/*") == first
    assert [r.vendor_id for r in read_trip_table(spark, out_dir).collect()] == [1]
    assert spark.read.parquet(newest_complete(spark, f"{out_dir}/quarantine/*")).count() == 1


def test_accounts_merge_into_the_standing_table(spark, out_dir):
    from tallyframe.plans.loads import accounts_latest_job
    from tallyframe.sources.tables import ACCOUNT_SCHEMA
    # Made-up accounts: the second delivery replaces the first one's file.
    for rows, want in (([(1, "old"), (2, "only")], {1: "old", 2: "only"}), ([(1, "new")], {1: "new", 2: "only"})):
        full = [(*row, *[None] * (len(ACCOUNT_SCHEMA) - 2)) for row in rows]
        spark.createDataFrame(full, ACCOUNT_SCHEMA).write.mode("overwrite").parquet(f"{out_dir}/accounts.parquet")
        for _ in range(2):
            assert {r.custkey: r.name for r in accounts_latest_job(spark, out_dir).collect()} == want


def test_latest_version_follows_arrival_across_files(spark, out_dir):
    import time
    from tallyframe.operators.latest import latest_by_key, with_table_order
    folder = os.path.join(out_dir, "versions")
    # Invented account versions, made up for this test: file two arrives later.
    spark.createDataFrame([(1, "old"), (2, "only"), (1, "older-in-file")][::-1], "k long, v string") \
        .coalesce(1).write.parquet(folder)
    time.sleep(1.1)
    spark.createDataFrame([(1, "new"), (1, None)], "k long, v string").coalesce(1).write.mode("append").parquet(folder)
    rows = dict(latest_by_key(with_table_order(spark.read.parquet(folder)), ["k"], ["k", "v"]).collect())
    assert rows == {1: None, 2: "only"}


def test_pipe_lines_with_trailing_separator_and_positional_fields(spark, out_dir):
    from tallyframe.sources.text import project_fields
    path = write(out_dir, "customers", DUMP)
    fields = [("custkey", "bigint"), ("name", "string"), ("address", "string"), ("nationkey", "int"),
              ("phone", "string"), ("acctbal", "double"), ("mktsegment", "string"), ("comment", "string")]
    typed = read_delimited(spark, path, "|", fields)
    rows = sorted(typed.collect(), key=lambda r: r.custkey)
    assert (rows[0].custkey, rows[0].name, rows[0].acctbal, rows[0].comment) == (1, "Ada", 10.0, "note")
    # Order lines read with the customer layout: text fields stay text,
    # numbers that do not parse become null, nothing fails.
    assert rows[2].custkey == 10 and rows[2].nationkey is None
    picked = project_fields(read_lines(spark, path), "value", "|", {"key": 0, "ninth": 8, "far": 20})
    got = sorted(((r.key, r.ninth, r.far) for r in picked.collect()), key=lambda t: int(t[0]))
    assert got[0] == ("1", "", None) and got[2] == ("10", "first", None) and got[4] == ("12", "", None)


def test_parts_of_one_write_keep_their_order(spark, out_dir):
    from tallyframe.operators.latest import latest_by_key, with_table_order
    folder = os.path.join(out_dir, "parts")
    # Made-up versions: eight parts of one write, finished in reverse order.
    spark.range(0, 80, 1, 8).select(F.lit(1).alias("k"), F.col("id").alias("v")).write.parquet(folder)
    for age, name in enumerate(sorted(n for n in os.listdir(folder) if n.startswith("part-"))):
        os.utime(os.path.join(folder, name), (1_700_000_000 - age, 1_700_000_000 - age))
    assert latest_by_key(with_table_order(spark.read.parquet(folder)), ["k"], ["k", "v"]).first().v == 79


def test_quoted_text_keeps_every_field(spark, out_dir):
    text = '"Frame 13-3/4"" Dia, Oak",2.5,\n" a\nb ",NaN,"x\\"\n"",1e999," "\n'
    rows = read_delimited(spark, write(out_dir, "quoted", text), ",",
                          [("name", "string"), ("size", "double"), ("note", "string")])
    assert same(rows.collect(), [('Frame 13-3/4" Dia, Oak', 2.5, ""), (" a\nb ", None, "x\\"), ("", None, " ")])


def test_only_whole_json_objects_count(spark):
    from tallyframe.functions.json_fields import json_integer, with_parsed_object
    lines = ['{"a":1}', ' {"a":2} ', '{"a":1}{"b":2}', '{"a":1} junk', '{"a":1},{"b":2}', '{"a":1},0', '{"a":1},0] }',
             "[1]", "null", "", None, '{"a":']
    df = spark.createDataFrame([(line,) for line in lines], "v string")
    got = [r[0] for r in with_parsed_object(df, "v", "o").select(json_integer(F.col("o"), "$.a")).collect()]
    assert got == [1, 2] + [None] * 10


def test_unclosed_markup_and_padded_references(spark):
    from tallyframe.functions.html import visible_page_text
    page = "<p>one</p><!-- note > two <p>three</p> &#00000065;&#x0000041;&#0;"
    df = spark.createDataFrame([(page,)], "v string")
    assert df.select(visible_page_text("v")).first()[0] == "one two three AA�"


def test_missing_payment_type_is_a_group(spark):
    from tallyframe.plans.taxi import tip_percent_by_payment
    trips = spark.createDataFrame([(None, 1.0, 10.0), (None, 1.0, 0.0), (1, None, 5.0)],
                                  "payment_type int, tip_amount double, total_amount double")
    assert same(tip_percent_by_payment(trips).collect(), [(None, 2, 10.0), (1, 1, None)])


def test_review_lines_are_parsed_once(spark):
    from tallyframe.plans import reviews
    from tallyframe.sources.reviews import parse_review_lines

    lines = spark.createDataFrame([(1, "{}")], "line_id long, value string")
    plan = reviews.most_helpful_reviewers(parse_review_lines(lines))._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall("parseJson|parse_json", plan)) == 1


def test_private_characters_pass_through_markup(spark):
    from tallyframe.functions.html import visible_line_text
    texts = ["\ue000a\ue001", "\ue0020 \ue002", "1 < 2 \ue001"]
    df = spark.createDataFrame([(f"<p>{text}</p><b>{text}</b>",) for text in texts], "v string")
    assert [row[0] for row in df.select(visible_line_text("v")).collect()] == [f" {text} {text}" for text in texts]

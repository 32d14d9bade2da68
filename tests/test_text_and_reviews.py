"""Text and review analyses against plain-Python references on the
generated tables, plus hand-built odd rows."""

from __future__ import annotations

import collections

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.functions.html import visible_line_text, visible_page_text
from tallyframe.plans import reviews, text
from tallyframe.sources.reviews import parse_review_lines

from brute import json_record, page_text, split_words, strip_markup
from compare import assert_same_rows


def _rows(path, table):
    return duckdb.sql(f"SELECT * FROM '{path}/{table}.parquet'").fetchall()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_visible_line_text_on_built_lines(spark):
    # Invented HTML snippets, made up for this test.
    lines = [
        "<p>data data <b>lake</b></p>",
        "Data lake &amp; the the the",
        "",
        "<script>var data</script>data lake, lake",
        "a < b and <i>c</i>&lt;d&gt; &amp;lt; &#233;t&#xE9; &#0; &bogus;",
        "<!-- hidden --> shown <style>p {}</style>x<SCRIPT type='t'>y</SCRIPT >z",
        "<scripted>kept</scripted> <a-b>q</a-b>",
        "open <script> never closed",
        "no&nbsp;break&#160;space",
    ]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, value string")
    got = [r[0] for r in df.orderBy("i").select(visible_line_text("value")).collect()]
    assert got == [strip_markup(s) for s in lines]
    assert got[3] == "data lake, lake"
    assert got[4] == "a < b and c<d> &lt; \u00e9t\u00e9 \ufffd &bogus;"


def test_word_frequencies_brute_force(spark, tables_dir):
    counts = collections.Counter()
    for row in _rows(tables_dir, "text_lines"):
        for w in split_words(strip_markup(row[3])):
            if len(w) > 3:
                counts[w] += 1
    expected = [(w, n) for w, n in counts.items() if n >= 3]
    got = text.word_frequencies_job(spark, tables_dir)
    assert got.columns == ["word", "n"]
    assert_same_rows(got.collect(), expected, context="word_frequencies")


def test_line_tokens_brute_force(spark, tables_dir):
    expected = []
    for line_id, _, _, value in _rows(tables_dir, "text_lines"):
        for pos, w in enumerate(split_words(strip_markup(value)), start=1):
            expected.append((line_id, pos, w))
    got = text.line_tokens_job(spark, tables_dir)
    assert got.columns == ["line_id", "position", "token"]
    assert_same_rows(got.collect(), expected, context="line_tokens")


def test_page_visible_text_brute_force(spark, tables_dir):
    pages = collections.defaultdict(list)
    for line_id, doc, line_no, value in _rows(tables_dir, "text_lines"):
        pages[doc].append((line_no, line_id, value))
    expected = [(doc, len(v), page_text([x[2] for x in sorted(v)])) for doc, v in pages.items()]
    got = text.page_visible_text_job(spark, tables_dir)
    assert got.columns == ["doc_name", "n_lines", "text"]
    assert_same_rows(got.collect(), expected, context="page_visible_text")


def test_page_text_spans_lines(spark):
    df = spark.createDataFrame([("<p>a</p><!-- x\ny -->b\n<script>\nz\n</script>c  <title>T</title>",)], "v string")
    assert df.select(visible_page_text("v")).first()[0] == "a b c T"


def test_heavy_hitters_guarantee(spark, tables_dir):
    counts = collections.Counter()
    for row in _rows(tables_dir, "text_lines"):
        counts.update(w for w in split_words(strip_markup(row[3])) if len(w) > 3)
    total = sum(counts.values())
    got = dict(text.approx_heavy_hitter_words_job(spark, tables_dir).collect())
    for w, n in counts.items():
        if n >= 0.002 * total:
            assert w in got
    for w, est in got.items():
        assert counts[w] >= 0.0005 * total
        assert abs(est - counts[w]) <= 0.0005 * total


def _records(tables_dir):
    out = []
    for line_id, value in _rows(tables_dir, "review_lines"):
        obj = json_record(value)
        if obj is not None:
            out.append((line_id, obj))
    return out


def _str(obj, key):
    v = obj.get(key)
    return v if isinstance(v, str) else None


def test_review_records_match_python_json(spark, tables_dir):
    expected = {}
    for line_id, o in _records(tables_dir):
        h = o.get("helpful")
        h = h if isinstance(h, list) else []
        yes = h[0] if len(h) > 0 and type(h[0]) is int else None
        total = h[1] if len(h) > 1 and type(h[1]) is int else None
        rating = o.get("overall")
        if type(rating) in (int, float):
            rating = float(rating)
        elif isinstance(rating, str):
            try:
                rating = float(rating.strip(" ")) if rating.strip(" ") else None
            except ValueError:
                rating = None
            if rating is not None and (rating != rating or abs(rating) == float("inf")):
                rating = None
        else:
            rating = None
        ts = o.get("unixReviewTime")
        expected[line_id] = (_str(o, "reviewerID"), _str(o, "reviewerName"),
                             yes, total,
                             _str(o, "reviewText"), rating, ts if type(ts) is int else None,
                             _str(o, "reviewTime"))
    recs = parse_review_lines(spark.read.parquet(f"{tables_dir}/review_lines.parquet"))
    got = recs.select("line_id", "reviewer_id", "reviewer_name", "helpful_yes", "helpful_total",
                      "review_text", "rating", "review_unix_ts", "review_time").collect()
    assert_same_rows(got, [(k, *v) for k, v in expected.items()], context="review records")


def _verbose(records, compat):
    per = collections.defaultdict(lambda: [0, 0])
    for _, o in records:
        name, t = _str(o, "reviewerName"), _str(o, "reviewText")
        if name is None or t is None:
            continue
        n = len(split_words(t))
        if compat and (t == "" or (t[0] in WHITE_SET and n > 0)):
            n += 1
        per[name][0] += n
        per[name][1] += 1
    rows = [(k, s, (s // c) if compat else s / c) for k, (s, c) in per.items() if s > 10]
    rows.sort(key=lambda r: (-r[2], r[0].encode()))
    return rows[:30]


WHITE_SET = set(split_words.__globals__["WHITE"])


@pytest.mark.parametrize("compat", [False, True])
def test_most_verbose_reviewers(spark, tables_dir, compat):
    job = reviews.most_verbose_reviewers_compat_job if compat else reviews.most_verbose_reviewers_job
    got = job(spark, tables_dir)
    assert got.columns == ["reviewer_name", "total_words", "avg_words"]
    assert_same_rows(got.collect(), _verbose(_records(tables_dir), compat), ordered=True,
                     context="most_verbose_reviewers")


def test_review_top_words_by_rating(spark, tables_dir):
    per = collections.defaultdict(collections.Counter)
    for _, o in _records(tables_dir):
        r, t = o.get("overall"), _str(o, "reviewText")
        if isinstance(r, str):
            try:
                r = float(r.strip(" "))
            except ValueError:
                r = None
        if type(r) not in (int, float) or t is None or r not in (1, 2, 3, 4, 5):
            continue
        per[int(r)].update(w for w in split_words(t) if len(w) > 3)
    expected = []
    for rating, counts in per.items():
        best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:20]
        expected += [(rating, i + 1, w, n) for i, (w, n) in enumerate(best)]
    got = reviews.review_top_words_by_rating_job(spark, tables_dir)
    assert got.columns == ["rating", "rank", "word", "n"]
    assert_same_rows(got.collect(), expected, context="review_top_words_by_rating")


def test_approx_distinct_reviewers_within_two_percent(spark, tables_dir):
    recs = _records(tables_dir)
    ids = {_str(o, "reviewerID") for _, o in recs} - {None}
    names = {_str(o, "reviewerName") for _, o in recs} - {None}
    est = reviews.approx_distinct_reviewers_job(spark, tables_dir).first()
    assert abs(est.n_ids_est - len(ids)) <= 0.02 * len(ids)
    assert abs(est.n_names_est - len(names)) <= 0.02 * len(names)


def test_reviews_per_month_on_built_records(spark):
    # Invented review lines, made up for this test.
    lines = [
        '{"reviewerName":"Ada","helpful":[3,4],"reviewText":"a b c d e f g h","overall":5.0,"reviewTime":"09 13, 2009"}',
        '{"reviewerName":"Ada","helpful":[2,2],"reviewText":"a b c d","overall":4.0,"reviewTime":"09 1, 2012"}',
        '{"reviewerName":"Ada","helpful":[0,0],"reviewText":" a","overall":3.0,"reviewTime":"01 5, 2013"}',
        '{"reviewerName":"Ben","helpful":[9,10],"reviewText":"","overall":1.0,"reviewTime":"13 5, 2013"}',
        '{"helpful":[1,1],"reviewText":"no name","overall":2.0,"reviewTime":"01 7, 2014"}',
        '{broken', 'null', '[]', '',
    ]
    recs = parse_review_lines(spark.createDataFrame(list(enumerate(lines)), "line_id long, value string"))
    assert sorted(reviews.reviews_per_month(recs).collect()) == [
        (1, "January", 2), (9, "September", 2), (13, "Invalid month", 1)]
    assert [tuple(r) for r in reviews.most_helpful_reviewers(recs).collect()] == [
        ("Ben", 0.9), ("Ada", pytest.approx(0.5833333333))]
    assert [tuple(r) for r in reviews.most_helpful_reviewers(recs, compat=True).collect()] == [
        ("Ada", pytest.approx(1 / 3))]
    assert [tuple(r) for r in reviews.most_verbose_reviewers(recs).collect()] == [
        ("Ada", 13, pytest.approx(13 / 3))]
    assert [tuple(r) for r in reviews.most_verbose_reviewers(recs, compat=True).collect()] == [("Ada", 14, 4)]
    assert [tuple(r) for r in reviews.unhappiest_reviewers(recs).collect()] == [("Ada", 4.0)]


TOKENS = ["<p>", "</p>", "<b>", "</b>", "<script>", "</script>", "<style>", "</style >", "<!--", "-->", "<", ">",
          "&amp;", "&lt;", "&#233;", "&#x41;", "&bogus;", "&", "a", " ", "word", '<a href="x">', "</a>",
          "<SCRIPT type=t>", "<br/>", "\u00a0", "&nbsp;", "\n", "<scripts>", "<!DOCTYPE html>", "</ span>",
          "\r", "\u2028", "<<b>p>"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TOKENS), max_size=12).map("".join), min_size=1, max_size=6))
def test_visible_text_matches_scanner_on_generated_markup(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.orderBy("i").select(visible_line_text("v"), visible_page_text("v")).collect()
    for (line_text, page), t in zip(got, texts):
        assert line_text == strip_markup(t)
        assert page == page_text([t])

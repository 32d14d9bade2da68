"""Held-out quality of the learned models, and the bookkeeping of the
loads (every line read is loaded or set aside)."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from tallyframe.plans import loads, models
from tallyframe.sources.reviews import parse_review_lines

from brute import json_record


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def test_tip_model_beats_mean_on_held_out_days(spark, sf, out_dir):
    evaluation, folder = models.tip_amount_model(spark.read.parquet(f"{sf}/taxi_trips.parquet"),
                                                 output_root=out_dir)
    row = evaluation.first()
    assert row.n_heldout > 0
    assert row.mae_model <= 0.8 * row.mae_baseline
    assert spark.read.parquet(f"{folder}/evaluation").count() == 1


def test_rating_model_beats_mean_on_held_out_reviews(spark, sf, out_dir):
    records = parse_review_lines(spark.read.parquet(f"{sf}/review_lines.parquet"))
    predictions, evaluation, folder = models.review_rating_model(records, output_root=out_dir)
    ev = spark.read.parquet(f"{folder}/evaluation").first()
    assert ev.mae_model <= 0.9 * ev.mae_baseline
    held = records.where((F.col("line_id") % 5 == 0) & F.col("review_text").isNotNull()).count()
    rows = predictions.collect()
    assert len(rows) == held and all(1.0 <= r.predicted_rating <= 5.0 for r in rows)


def test_review_load_accounts_for_every_line(spark, sf, out_dir):
    lines = spark.read.parquet(f"{sf}/review_lines.parquet")
    run = loads.load_review_lines(lines, output_root=out_dir)
    report = spark.read.parquet(f"{run}/report").first()
    assert report.n_read == report.n_loaded + report.n_rejected == lines.count()
    rows = duckdb.sql(f"SELECT line_id, value FROM '{sf}/review_lines.parquet'").fetchall()
    rejected = {i for i, v in rows if json_record(v) is None}
    assert {r.line_id for r in spark.read.parquet(f"{run}/quarantine").collect()} == rejected


def test_retail_load_report_and_quarantine(spark, sf, out_dir):
    rows = spark.read.parquet(f"{sf}/retail_rows.parquet")
    run = loads.load_retail_rows(rows, output_root=out_dir)
    failed = {r.column: r.n_failed for r in spark.read.parquet(f"{run}/report").collect()}
    assert set(failed) == {"order_date", "ship_date", "sales", "quantity", "discount", "profit"}
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    headers = rows.where(~F.trim("row_id").rlike("^[0-9]+$")).count()
    assert quarantined == headers > 0

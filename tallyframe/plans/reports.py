"""Human-readable reports: analysis results as fixed-format sentences, and
results written as key-tab-value text folders."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans import accounts, retail, reviews, taxi, text, transit
from tallyframe.session import shared_root
from tallyframe.sources.reports import write_report
from tallyframe.sources.reviews import parse_review_lines
from tallyframe.sources.tables import (
    ACCOUNTS, PURCHASE_ORDERS, RETAIL_COLUMNS, RETAIL_ROWS, REVIEW_LINES, STOP_TIMES, TAXI_TRIPS, TEXT_LINES,
    read_table)

# Report sentences per analysis, as (key template, value template); a
# {name} is filled from the result column of that name, {name:.2f} with
# fixed decimals.
SENTENCES = {
    "fare_summary": (" Median Price : {median_total:.2f} Dollars", " Average Price : {avg_total:.2f} Dollars"),
    "average_distance": ("Average trip distance = ", "{avg_distance:.2f} Miles"),
    "average_tip_percent": ("Average tips ratio = ", "{avg_tip_percent:.2f}%"),
    "common_party_size_expected": ("2 Passenger is the most frequent", ""),
    "common_party_size_other": ("2 Passenger is not the most frequent, it is : {passenger_count} with {n_trips} times", ""),
    "peak_hours": ("From {hour} h during one hour ", "{n_trips} Taxis in activity"),
    "top_pickup_zones": ("{n_trips}", "Demandes de taxis au départ de la zone : {zone}"),
    "top_dropoff_zones": ("{n_trips}", "Demandes de taxis au départ de la zone : {zone}"),
    "busiest_days": ("{n_trips}", "Taxis à la date : {pickup_date}"),
    "top_payment_by_day": ("The {day} / Most used payment Method is : ", "{payment_method}"),
    "busiest_stops": ("The station : {stop_name} is served ", "{n} Times"),
    "busiest_bus_stops": ("The station : {stop_name} is served ", "{n} Times"),
    "busiest_tram_stops": ("The station : {stop_name} is served ", "{n} Times"),
    "stop_mode_counts": ("Stop : {stop_name} : ", "Nb Bus : {n_bus} Nb Trams : {n_tram}"),
    "stop_traffic_levels": ("Pour la station : {stop_name}:{hour_text}H", "{traffic}"),
    "stop_hourly_profile": ("<Ligne{route},{hour}h,{n}>", ""),
    "most_active_reviewers": ("{reviewer_name} with ", "{n_reviews} Comments"),
    "reviews_per_month": ("In {month_name} : ", "{n_reviews} comments written"),
    "most_helpful_reviewers": ("AVG_Help_Rate : {score_out_of_10:.0f}/10", "{reviewer_name}"),
    "most_verbose_reviewers": ("AVG comment size : {avg_words:.0f}words per comment ", "{reviewer_name}"),
    "unhappiest_reviewers": ("AVG rate : {avg_rating:.2f}", "{reviewer_name}"),
    "order_quantities": ("{order_id}", "Somme : {total_quantity} Nb Exemplaires Distincts : {n_lines}"),
    "top_customers_by_profit": ("{customer_name}", "{total_profit:.2f}"),
    "sales_by_ship_date": ("{year_day_month}", "{line}"),
    "top_profit_lines": ("{line}", "{profit_value}"),
    "customer_order_comments": ("{name}", "[{comment_list}]"),
    "word_frequencies": ("{word}", "{n}"),
}

_FIELD = re.compile(r"\{(\w+)(?::\.(\d+)f)?\}")


def fill(template: str) -> Column:
    """A sentence column from a template: literal text kept, ``{col}`` the
    column as text, ``{col:.Nf}`` the number with N decimals; a null value
    reads 'null' (``format_string`` alone would truncate it)."""
    parts, pos = [], 0
    for m in _FIELD.finditer(template):
        parts.append(F.lit(template[pos:m.start()]))
        c = F.col(m.group(1))
        shown = c.cast("string") if m.group(2) is None else F.format_string(f"%.{m.group(2)}f", c)
        parts.append(F.when(c.isNull(), F.lit("null")).otherwise(shown))
        pos = m.end()
    parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def sentence(report: str, template_name: str | None = None) -> Column:
    """The (report, key, value) of a row."""
    key, value = SENTENCES[template_name or report]
    return F.struct(F.lit(report).alias("report"), fill(key).alias("key"), fill(value).alias("value"))


def sentences(report: str, df: DataFrame, template_name: str | None = None) -> DataFrame:
    return df.select(sentence(report, template_name).alias("_s")).select("_s.*")


def render_trip_reports(trips: DataFrame) -> DataFrame:
    """Sentences for the trip analyses.  The trips are read twice: for the
    counts that most analyses share, and for both means."""
    means = trips.agg(F.avg("trip_distance").alias("avg_distance"), F.avg(taxi.tip_percent()).alias("avg_tip_percent"))
    trips = taxi.condensed_trips(trips)
    party = taxi.common_party_size(trips)
    return (sentences("fare_summary", taxi.fare_summary(trips))
            .unionByName(means.select(F.inline(F.array(sentence("average_distance"), sentence("average_tip_percent")))))
            .unionByName(sentences("common_party_size", party.where(F.col("is_expected")),
                                   "common_party_size_expected"))
            .unionByName(sentences("common_party_size", party.where(~F.col("is_expected")),
                                   "common_party_size_other"))
            .unionByName(sentences("peak_hours", taxi.peak_hours(trips)))
            .unionByName(sentences("top_pickup_zones", taxi.top_pickup_zones(trips)))
            .unionByName(sentences("top_dropoff_zones", taxi.top_dropoff_zones(trips)))
            .unionByName(sentences("busiest_days", taxi.busiest_days(trips)))
            .unionByName(sentences("top_payment_by_day", taxi.top_payment_by_day(trips))))


def render_transit_reports(stop_times: DataFrame) -> DataFrame:
    """Sentences for the timetable analyses; a traffic level that is null
    (no departures) leaves its part out.  The timetable is read once."""
    stop_times = transit.condensed_stop_times(stop_times)
    levels = transit.stop_traffic_levels(stop_times).select(
        "stop_name", F.lpad(F.col("hour").cast("string"), 2, "0").alias("hour_text"),
        F.concat_ws("||", F.concat(F.lit("Tram traffic : "), "tram_level"),
                    F.concat(F.lit("Bus traffic : "), "bus_level")).alias("traffic"))
    return (sentences("busiest_stops", transit.busiest_stops(stop_times))
            .unionByName(sentences("busiest_bus_stops", transit.busiest_bus_stops(stop_times)))
            .unionByName(sentences("busiest_tram_stops", transit.busiest_tram_stops(stop_times)))
            .unionByName(sentences("stop_mode_counts", transit.stop_mode_counts(stop_times)))
            .unionByName(sentences("stop_hourly_profile", transit.stop_hourly_profile(stop_times)))
            .unionByName(sentences("stop_traffic_levels", levels)))


def render_review_reports(records: DataFrame) -> DataFrame:
    """Sentences for the review analyses; helpfulness reads as a whole
    mark out of 10.  The reviews are read twice: for their texts, and for all
    else."""
    verbose = reviews.most_verbose_reviewers(records)
    shared_root(records.sparkSession)
    records = records.select(
        "reviewer_name", "helpful_yes", "helpful_total", "rating", "review_time").checkpoint()
    helpful = reviews.most_helpful_reviewers(records).withColumn(
        "score_out_of_10", F.col("avg_helpfulness") * 10)
    return (sentences("most_active_reviewers", reviews.most_active_reviewers(records))
            .unionByName(sentences("reviews_per_month", reviews.reviews_per_month(records)))
            .unionByName(sentences("most_helpful_reviewers", helpful))
            .unionByName(sentences("most_verbose_reviewers", verbose))
            .unionByName(sentences("unhappiest_reviewers", reviews.unhappiest_reviewers(records))))


def render_retail_reports(rows: DataFrame) -> DataFrame:
    """Sentences for the retail analyses.  Whole lines read as in the export,
    their fields joined by commas."""
    line = F.concat_ws(",", *RETAIL_COLUMNS).alias("line")
    dated = retail.sales_by_ship_date(rows).select(
        F.array_join(F.reverse(F.split(F.trim("ship_date"), "/")), "/").alias("year_day_month"), line)
    return (sentences("order_quantities", retail.order_quantities(rows))
            .unionByName(sentences("top_customers_by_profit", retail.top_customers_by_profit(rows)))
            .unionByName(sentences("sales_by_ship_date", dated))
            .unionByName(sentences("top_profit_lines", retail.top_profit_lines(rows).select(line, "profit_value"))))


def render_order_reports(accounts_table: DataFrame, orders: DataFrame) -> DataFrame:
    """Each customer's order comments as a bracketed list."""
    listed = accounts.customer_order_comments(accounts_table, orders)
    return sentences("customer_order_comments", listed.select(
        "name", F.concat_ws(", ", "comments").alias("comment_list")))


def render_text_reports(lines: DataFrame) -> DataFrame:
    """The frequent words and their counts."""
    return sentences("word_frequencies", text.word_frequencies(lines))


def render_reports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rendered report: (report, key, value) sentences."""
    return (render_trip_reports(read_table(spark, tables_dir, TAXI_TRIPS))
            .unionByName(render_transit_reports(read_table(spark, tables_dir, STOP_TIMES)))
            .unionByName(render_review_reports(parse_review_lines(read_table(spark, tables_dir, REVIEW_LINES))))
            .unionByName(render_retail_reports(read_table(spark, tables_dir, RETAIL_ROWS)))
            .unionByName(render_order_reports(read_table(spark, tables_dir, ACCOUNTS),
                                              read_table(spark, tables_dir, PURCHASE_ORDERS)))
            .unionByName(render_text_reports(read_table(spark, tables_dir, TEXT_LINES))))


def report_writer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the top pickup zones as zone-tab-trips lines to a new
    run-stamped folder and return the lines written."""
    zones = taxi.top_pickup_zones(read_table(spark, tables_dir, TAXI_TRIPS))
    folder = write_report(zones, "top_pickup_zones", "zone", "n_trips")
    return spark.read.text(folder).withColumnRenamed("value", "line")

"""Word analyses of crawled HTML lines (``text_lines``).

Per-line analyses treat each line on its own: only comments, scripts and
styles that open and close on the line are removed.  Page text joins a
page's lines first, so those constructs may span lines there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.html import visible_line_text, visible_page_text
from tallyframe.functions.words import words
from tallyframe.operators.joins import with_one_row
from tallyframe.sources.reports import read_report, write_report
from tallyframe.sources.tables import TEXT_LINES, read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES)


def line_tokens(lines: DataFrame) -> DataFrame:
    """One row per word of each line's visible text: line id, 1-based
    position and the word, case and punctuation kept."""
    return lines.select("line_id", F.posexplode(words(visible_line_text("value"))).alias("_p", "token")) \
        .select("line_id", (F.col("_p") + 1).cast("int").alias("position"), "token")


def long_words(lines: DataFrame, min_length: int = 4) -> DataFrame:
    """Words of the visible text of every line with at least ``min_length``
    code points, one row each."""
    tokens = lines.select(F.explode(words(visible_line_text("value"))).alias("word"))
    return tokens.where(F.length("word") >= min_length)


def word_frequencies(lines: DataFrame, min_length: int = 4, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` code points occurring at least
    ``min_count`` times over all lines; counted with a partial (map-side)
    and final aggregate."""
    return (long_words(lines, min_length).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_count))


def page_word_index(lines: DataFrame, min_length: int = 4) -> DataFrame:
    """Search index: a row per word and page that holds it, with how often,
    the first line, the number of pages with the word, and its weight there
    (the count times the log of all pages over those with the word)."""
    found = lines.select("doc_name", "line_no", F.explode(words(visible_line_text("value"))).alias("word"))
    postings = (found.where(F.length("word") >= min_length).groupBy("word", "doc_name")
                .agg(F.count("*").alias("n"), F.min("line_no").alias("first_line_no")))
    spread = postings.groupBy("word").agg(F.count("*").alias("n_pages"))
    pages = lines.agg(F.count_distinct("doc_name").alias("_pages"))
    return with_one_row(postings.join(spread, "word"), pages).select(
        "word", "doc_name", "n", "first_line_no", "n_pages",
        (F.col("n") * F.log(F.col("_pages") / F.col("n_pages"))).alias("weight"))


def page_visible_text(lines: DataFrame) -> DataFrame:
    """Visible text of each page: its lines joined by newlines in line
    order, then stripped of markup with comments, scripts and styles
    allowed to span lines.  One page is one group; its lines are sorted
    inside the aggregate, never across pages."""
    pages = lines.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.array_sort(F.collect_list(F.struct("line_no", "line_id", "value"))).alias("_l"))
    joined = F.array_join(F.transform("_l", lambda s: F.coalesce(s["value"], F.lit(""))), "\n")
    return pages.select("doc_name", "n_lines", visible_page_text(joined).alias("text"))


def approx_heavy_hitter_words(lines: DataFrame, support: float = 0.002,
                              error: float = 0.0005, min_length: int = 4) -> DataFrame:
    """Frequent words found with bounded memory per task, in one aggregate:
    every word with at least ``support`` of all long words, none below
    ``error`` of them, counts within ``error`` of the truth.

    The sketch tracks so many words that its own error stays below a quarter
    of ``error``; a word is returned from halfway between the two shares."""
    if not 0 < error < support:
        raise ValueError("need 0 < error < support")
    least = (support + error) / 2
    tracked = int(16 / error)
    most = int(1 / (least - error / 4)) + 1
    found = long_words(lines, min_length).agg(
        F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("n"))
    return (found.select(F.explode("top").alias("top"), "n")
            .where(F.col("top.count") >= least * F.col("n"))
            .select(F.col("top.item").alias("word"), F.col("top.count").alias("n_est")))


def line_tokens_job(spark, tables_dir):
    return line_tokens(_lines(spark, tables_dir))


def page_word_index_job(spark, tables_dir):
    return page_word_index(_lines(spark, tables_dir))


def word_frequencies_job(spark, tables_dir):
    """Word frequencies, written as word-tab-count lines to a new run-stamped
    folder and returned as read from there."""
    return read_report(spark, write_report(word_frequencies(_lines(spark, tables_dir)), "word_frequencies", "word", "n"),
                       "word", "n").select("word", F.col("n").cast("bigint").alias("n"))


def page_visible_text_job(spark, tables_dir):
    return page_visible_text(_lines(spark, tables_dir))


def approx_heavy_hitter_words_job(spark, tables_dir):
    return approx_heavy_hitter_words(_lines(spark, tables_dir))

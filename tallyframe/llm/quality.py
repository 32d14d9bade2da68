"""Quality rules over texts, kept as a ledger of failure bits.

Every rule is evaluated once per text.  The ledger holds what was measured
and one bit per failed rule.  A policy is a named, versioned set of rules;
applying one is a bitwise AND, so policies can be compared, and the effect
of leaving out a rule counted, without reading the texts again.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.texts import read_documents, text_slices

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper_words")

#: The rules in the order of their bits; each is true where a text fails.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 4 * n_lines",
    "mostly_upper_case": "10 * n_upper_words > 3 * n_words",
}

#: Versioned policies: the rules a text must pass.  Published ones are never changed.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": ("few_words", "repeated_words"),
    "full-1": tuple(RULES),
}


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    if len(numbers) < 2_000_000:
        windows = (ids[:-2] * len(numbers) + ids[1:-1]) * len(numbers) + ids[2:]
    else:
        pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
        windows = pairs[:-1] * len(numbers) + ids[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    found = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= found
    return int(covered.sum())


def _measure(text: str) -> tuple[int, ...]:
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words), len(text) - len(raw) + len(raw.translate(None, BLANKS)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            _repeated_words(words), sum(map(bytes.isupper, words)))


def _measure_all(texts: pa.Array) -> pa.Array:
    rows = [_measure(text) for part in text_slices(texts) for text in part]
    table = np.array(rows, np.int64).reshape(len(rows), len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(table[:, i]) for i in range(len(MEASURES))], list(MEASURES))


def rule_mask(policy: str) -> int:
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def quality_ledger(documents: DataFrame, text: str = "text", output: str = "quality") -> DataFrame:
    """Add a struct column: every measurement, and ``failed`` with one bit
    per failed rule in the order of ``RULES``.

    Whole texts are measured.  Words are runs of characters other than blank,
    tab, line feed, vertical tab, form feed and carriage return.  A null text
    measures like an empty one.  A column already named ``output`` is
    replaced."""
    measure = F.arrow_udf(_measure_all, f"struct<{','.join(f'{name}:bigint' for name in MEASURES)}>")
    measured = documents.withColumn(output, measure(text))

    def bit(place: int, rule: str) -> Column:
        for name in MEASURES:
            rule = rule.replace(name, f"`{output}`.{name}")
        return F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)).cast("bigint")

    failed = sum((bit(place, rule) for place, rule in enumerate(RULES.values())), F.lit(0).cast("bigint"))
    return measured.withColumn(output, F.col(output).withField("failed", failed))


def passes(policy: str, ledger: str = "quality") -> Column:
    """True where a text passes every rule of the policy."""
    return F.col(f"{ledger}.failed").bitwiseAND(F.lit(rule_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str, column: str = "quality") -> DataFrame:
    """Per rule of a policy: texts that fail it, and texts that fail nothing
    else, which leaving the rule out would keep.  No texts, no rows missing:
    every rule has a row."""
    mask = rule_mask(policy)
    failed = F.col(f"{column}.failed").bitwiseAND(F.lit(mask))
    counts = ledger.groupBy(failed.alias("failed")).count()
    places = ledger.sparkSession.createDataFrame(
        [(rule, 1 << list(RULES).index(rule)) for rule in POLICIES[policy]], "rule string, bit bigint")
    return (places.join(F.broadcast(counts), F.col("failed").bitwiseAND(F.col("bit")) != 0, "left")
            .groupBy("rule").agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n_failed"),
                                 F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))),
                                            F.lit(0)).alias("n_failed_alone")))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of every document with the verdicts of the base policy and
    the full one.  Returns doc_id, the measurements, base_failed, kept and
    the failure bits."""
    ledger = quality_ledger(read_documents(spark, tables_dir).select("doc_id", "text"))
    return ledger.select("doc_id", "quality.*", (~passes("base-1")).alias("base_failed"),
                         passes("full-1").alias("kept"))


def without_low_quality(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the full policy; their columns stay as they
    are."""
    return quality_ledger(documents, output="_quality").where(passes("full-1", "_quality")).drop("_quality")

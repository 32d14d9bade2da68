"""Language of texts by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier over
character n-grams predicts each position of the codeword.  A text gets the
language whose codeword has the smallest loss against the predictions, each
position weighted by how well its classifier does on that language.  Close
calls are flagged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.ngrams import WordScores, fit_logistic, word_ngrams
from tallyframe.llm.texts import fold_of, read_documents, text_slices, words_in_worker

SIZES, BITS = (2, 3), 14
UNKNOWN = "und"
SCALE = 10.0


@dataclass(frozen=True)
class LanguageModel:
    """``codes`` and ``trust`` have a row per language and a column per
    binary classifier; ``weights`` a row per n-gram bucket."""
    languages: list[str]
    codes: np.ndarray
    trust: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every text (row) against every codeword."""
        each = np.logaddexp(0, -margins[:, None, :] * self.codes[None, :, :])
        return (each * self.trust[None, :, :]).sum(axis=2)


def codewords(classes: int, seed: int = 7) -> np.ndarray:
    """One row of +1 and -1 per class.  Up to six classes get every way to
    split them in two; more get the random code, of a length growing with
    the logarithm of their number, whose closest rows are furthest apart."""
    if classes <= 6:
        splits = np.arange(max(1, 2 ** (classes - 1) - 1))
        rows = [np.ones(len(splits), int)]
        rows += [np.where((splits >> bit) & 1, 1, -1) for bit in range(classes - 1)]
        return np.array(rows[:classes])
    draw, length = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    best, gap = None, -1
    for _ in range(200):
        code = draw.choice([-1, 1], (classes, length))
        apart = (length - code @ code.T) // 2
        nearest = int(apart[~np.eye(classes, dtype=bool)].min())
        if nearest > gap and (np.abs(code.sum(axis=0)) < classes).all():
            best, gap = code, nearest
    return best


def _ngram_shares(texts: pa.Array) -> pa.Array:
    buckets, shares = [], []
    for part in text_slices(texts):
        for text in part:
            words = text.lower().split()
            found, counts = np.unique(word_ngrams(words, SIZES, BITS)[0], return_counts=True)
            buckets.append(found)
            shares.append((counts * (SCALE / max(len(words), 1))).astype(np.float32))
    return pa.StructArray.from_arrays([pa.array(buckets, pa.list_(pa.int32())),
                                       pa.array(shares, pa.list_(pa.float32()))], ["bucket", "share"])


def train_languages(documents: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang",
                    max_rows: int = 1_600) -> LanguageModel:
    """Learn languages from labelled texts.

    ``max_rows`` bounds the rows learned from.  It is shared evenly between
    the languages, and of each those with the smallest key hashes are taken.
    Rows without key, text or language are left out."""
    known = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"),
                             F.col(language).alias("_lang")).where(
        F.col("_key").isNotNull() & F.col("_text").isNotNull() & F.col("_lang").isNotNull())
    sizes = {row["_lang"]: row["count"] for row in known.groupBy("_lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.empty((0, 1)), np.empty((0, 1)), np.zeros((1 << BITS, 1)), np.zeros(1))
    each = max(1, max_rows // len(languages))
    chance = F.coalesce(*[F.when(F.col("_lang") == name, F.lit(each / size)) for name, size in sizes.items()])
    place = F.pmod(F.xxhash64("_key"), F.lit(1_000_000)) / 1_000_000
    shares = F.arrow_udf(_ngram_shares, "struct<bucket:array<int>,share:array<float>>")
    rows = known.where(place < chance).select("_lang", shares("_text").alias("_found")).toArrow()
    codes = codewords(len(languages)).astype(float)
    label = np.array([languages.index(name) for name in rows["_lang"].to_pylist()], np.int64)
    found = rows["_found"].combine_chunks()
    owners = np.repeat(np.arange(len(label)), found.field("bucket").value_lengths().to_numpy(zero_copy_only=False))
    features, values = found.field("bucket").flatten().to_numpy(), found.field("share").flatten().to_numpy()
    balance = 1 / np.bincount(label, minlength=len(languages)).clip(1)[label]
    weights, bias, trust = np.zeros((1 << BITS, codes.shape[1])), np.zeros(codes.shape[1]), np.ones(codes.shape)
    for bit in range(codes.shape[1]):
        wanted = codes[label, bit]
        weights[:, bit], bias[bit] = fit_logistic(features, values, owners, (wanted > 0).astype(float),
                                                  1 << BITS, penalty=1e-4, weights_of_rows=balance, steps=50)
        right = (np.bincount(owners, values * weights[features, bit], len(label)) + bias[bit]) * wanted > 0
        trust[:, bit] = np.bincount(label, right, len(languages)) / np.bincount(label, minlength=len(languages)).clip(1)
    trust = (trust + 1e-3) / (trust + 1e-3).sum(axis=1, keepdims=True)
    return LanguageModel(languages, codes, trust, weights * SCALE, bias)


def identify_language(documents: DataFrame, model: LanguageModel, text: str = "text",
                      output: str = "language", close: float = 0.6) -> DataFrame:
    """Add a struct column: ``lang`` (the nearest codeword's language),
    ``score`` (0 to 1: its share of the likelihood over all codewords) and
    ``ambiguous`` (the score lies below ``close``).

    Whole texts are read.  A null text, one without any letter, or a model
    without languages gives ``und``, score 0, ambiguous.  A column already
    named ``output`` is replaced."""
    @F.arrow_udf("struct<lang:string,score:double,ambiguous:boolean>")
    def identify(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        table = words_in_worker(("language", model.name),
                               lambda: WordScores(model.weights.astype(np.float32), SIZES))
        for part in text_slices(texts):
            words = [text.lower().split() for text in part]
            counts = np.array([len(own) for own in words])
            rows = table.rows_of([word for own in words for word in own])
            sums = np.zeros((len(part), len(model.bias)))
            if len(rows):
                filled = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[filled]
                sums[filled] = np.add.reduceat(table.table[rows], starts, axis=0, dtype=np.float64)
            if not model.languages:
                names += [UNKNOWN] * len(part)
                scores += [0.0] * len(part)
                continue
            losses = model.losses(sums / np.maximum(counts, 1)[:, None] + model.bias)
            losses *= model.codes.shape[1]
            best = losses.argmin(axis=1)
            share = 1 / np.exp(np.clip(losses.min(axis=1, keepdims=True) - losses, -50, 0)).sum(axis=1)
            for row, value in enumerate(part):
                letters = any(map(str.isalpha, value))
                names.append(model.languages[best[row]] if letters else UNKNOWN)
                scores.append(float(share[row]) if letters else 0.0)
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()),
             pa.array([score < close for score in scores], pa.bool_())], ["lang", "score", "ambiguous"])
    return documents.withColumn(output, identify(text))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out fold.
    Returns doc_id, held_out, lang_pred, score, ambiguous."""
    documents = read_documents(spark, tables_dir).select("doc_id", "text", "lang")
    model = train_languages(documents.where(fold_of(F.col("doc_id")) != 1))
    found = identify_language(documents.select("doc_id", "text"), model, output="_found")
    return found.select("doc_id", (fold_of(F.col("doc_id")) == 1).alias("held_out"),
                        F.col("_found.lang").alias("lang_pred"), F.col("_found.score").alias("score"),
                        F.col("_found.ambiguous").alias("ambiguous"))

"""Toxicity of texts: a linear classifier over character n-grams whose
features are scaled by naive Bayes log-count ratios.

A feature is the presence of a hashed n-gram in a text.  Its log-count ratio
compares how often toxic and other texts hold it.  Ratios that chance could
explain (by their standard error) are set to zero, which leaves a few hundred
telling n-grams; a logistic regression then weighs them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.ngrams import fit_logistic, word_ngrams
from tallyframe.llm.texts import fold_of, read_documents, text_slices, words_in_worker

SIZES, BITS = (3, 4, 5), 18
THRESHOLD = 0.7


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the telling n-gram buckets, and the intercept."""
    buckets: np.ndarray
    weights: np.ndarray
    bias: float
    name: str = field(default_factory=lambda: uuid.uuid4().hex)


class _Scorer:
    """Scores texts; remembers which telling n-grams a word holds."""

    def __init__(self, model: ToxicityModel, most: int = 500_000):
        self.weight_of = np.zeros(1 << BITS)
        self.weight_of[model.buckets] = model.weights
        self.telling = self.weight_of != 0
        self.bias, self.most = model.bias, most
        self.held: dict[str, tuple[int, ...]] = {}

    def learn(self, words: set[str]) -> None:
        if len(self.held) + len(words) > self.most:
            self.held = {word: self.held[word] for word in words if word in self.held}
        new = [w for w in words if w not in self.held]
        self.held.update(dict.fromkeys(new, ()))
        for at in range(0, len(new), 50_000):
            buckets, owners = word_ngrams(new[at:at + 50_000], SIZES, BITS)
            for bucket, owner in zip(buckets[hit := self.telling[buckets]].tolist(), owners[hit].tolist()):
                self.held[new[at + owner]] += (bucket,)

    def scores(self, texts: list[str]) -> np.ndarray:
        words = [set(text.lower().split()) for text in texts]
        self.learn(set().union(*words))
        margins = np.full(len(texts), self.bias)
        for row, own in enumerate(words):
            if found := set().union(*map(self.held.__getitem__, own)):
                margins[row] += self.weight_of[sorted(found)].sum()
        return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _present_ngrams(texts: pa.Array) -> pa.Array:
    found = [np.unique(word_ngrams(list(set(text.lower().split())), SIZES, BITS)[0])
             for part in text_slices(texts) for text in part]
    return pa.array(found, pa.list_(pa.int32()))


def _feature_blocks(found: pa.ChunkedArray, rows: int = 500) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features and the rows they belong to, some rows at a time, so that
    the driver holds little beside the features themselves."""
    done = 0
    for chunk in found.chunks:
        for at in range(0, len(chunk), rows):
            part = chunk.slice(at, rows)
            counts = part.value_lengths().to_numpy(zero_copy_only=False)
            yield part.flatten().to_numpy(), np.repeat(np.arange(done, done + len(part)), counts)
            done += len(part)


def train_toxicity(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                   label: str = "toxic", max_rows: int = 8_000, min_z: float = 4.0) -> ToxicityModel:
    """Learn from the texts of labelled documents.

    ``max_rows`` bounds the labelled rows learned from; beyond it, those
    with the smallest key hashes are taken.  Rows with a null key or label
    are left out.  Without both a toxic and another text the model scores
    every text by the share of toxic rows (0 when there are none)."""
    sample = (labels.select(F.col(key).alias("_key"), F.col(label).cast("int").alias("_label"))
              .dropna().orderBy(F.xxhash64("_key"), "_key", "_label").limit(max_rows))
    present = F.arrow_udf(_present_ngrams, "array<int>")
    rows = (documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
            .join(F.broadcast(sample), "_key")
            .select("_label", present("_text").alias("_found")).toArrow())
    target = rows["_label"].to_numpy().astype(float)
    toxic = target.sum()
    if not 0 < toxic < len(target):
        share = min(max(toxic / max(len(target), 1), 1e-6), 1 - 1e-6)
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), float(np.log(share / (1 - share))))
    size = 1 << BITS
    with_toxic, with_other = np.full(size, 0.5), np.full(size, 0.5)
    for features, owners in _feature_blocks(rows["_found"]):
        ill = target[owners] > 0
        with_toxic += np.bincount(features[ill], minlength=size)
        with_other += np.bincount(features[~ill], minlength=size)
    ratio = np.log(with_toxic / (toxic + 1)) - np.log(with_other / (len(target) - toxic + 1))
    telling = np.flatnonzero(np.abs(ratio) > min_z * np.sqrt(1 / with_toxic + 1 / with_other))
    place = np.full(size, -1)
    place[telling] = np.arange(len(telling))
    used = [(place[features[place[features] >= 0]], owners[place[features] >= 0])
            for features, owners in _feature_blocks(rows["_found"])]
    features, owners = (np.concatenate(side) for side in zip(*used))
    weights, bias = fit_logistic(features, ratio[telling][features], owners, target, len(telling), penalty=1e-3)
    return ToxicityModel(telling, weights * ratio[telling], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text",
                   output: str = "score") -> DataFrame:
    """Add a toxicity score between 0 and 1 (higher: more likely toxic).

    Whole texts are scored.  A null or empty text gets the score of a text
    without telling n-grams.  A column already named ``output`` is
    replaced."""
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        scorer = words_in_worker(("toxicity", model.name), lambda: _Scorer(model))
        parts = [scorer.scores(part) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts) if parts else np.empty(0), pa.float64())
    return documents.withColumn(output, score(text))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the
    held-out fold.  Returns doc_id, held_out, score, predicted."""
    documents = read_documents(spark, tables_dir)
    labels = read_documents(spark, tables_dir, "labels").where(fold_of(F.col("doc_id")) != 1)
    model = train_toxicity(documents, labels)
    return (score_toxicity(documents.select("doc_id", "text"), model)
            .select("doc_id", (fold_of(F.col("doc_id")) == 1).alias("held_out"), "score",
                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))


def without_toxic(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents scored below the threshold, learned from every label
    outside the held-out fold; their columns stay as they are."""
    labels = read_documents(spark, tables_dir, "labels").where(fold_of(F.col("doc_id")) != 1)
    scored = score_toxicity(documents, train_toxicity(documents, labels), output="_toxicity")
    return scored.where(F.col("_toxicity") < THRESHOLD).drop("_toxicity")

"""Character n-grams of words, and linear models over them.

A word's n-grams run over the word with one blank on either side, so that
beginnings and endings differ from middles.  They are hashed into a fixed
number of buckets.  A linear score of a text is a sum over its words, so a
worker scores each distinct word once and looks it up from then on.
"""

from __future__ import annotations

import numpy as np

MIX = np.uint64(0x9E3779B97F4A7C15)
STEP = np.uint64(0x100000001B3)


def word_ngrams(words: list[str], sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashed n-grams of many words at once: the bucket (below 2**bits) of
    every n-gram, and the position in ``words`` of the word it lies in.
    Words hold no blanks."""
    chars = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le", "surrogatepass"), np.uint32)
    blanks = np.cumsum(chars == 32)
    codes = chars.astype(np.uint64)
    found, owners = [], []
    for n in sizes:
        last = len(chars) - n + 1
        if last <= 0:
            continue
        value = np.zeros(last, np.uint64)
        for k in range(n):
            value = value * STEP + codes[k:last + k]
        inside = blanks[n - 2:last + n - 2] == blanks[:last]
        value = (value[inside] ^ np.uint64(n)) * MIX
        value ^= value >> np.uint64(31)
        found.append(((value * MIX) >> np.uint64(64 - bits)).astype(np.int32))
        owners.append(blanks[:last][inside] - 1)
    if not found:
        return np.empty(0, np.int32), np.empty(0, np.int64)
    return np.concatenate(found), np.concatenate(owners)


class WordScores:
    """Scores of words under one or more weight vectors, kept per worker.

    ``weights`` has one row per n-gram bucket and one column per output.
    The table is emptied when it holds ``most`` words, which bounds its
    memory; scores do not depend on what it holds."""

    def __init__(self, weights: np.ndarray, sizes: tuple[int, ...], most: int = 600_000):
        self.weights, self.sizes, self.most = weights, sizes, most
        self.bits = int(weights.shape[0]).bit_length() - 1
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, self.weights.shape[1]), np.float32)

    def rows_of(self, words: list[str]) -> np.ndarray:
        """The row in ``table`` of every word."""
        new = list(set(words).difference(self.rows))
        if len(self.rows) + len(new) > self.most:
            self._clear()
            new = list(set(words))
        if new:
            first = len(self.rows)
            while first + len(new) > len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            for at in range(0, len(new), 50_000):
                part = new[at:at + 50_000]
                buckets, owners = word_ngrams(part, self.sizes, self.bits)
                for column in range(self.table.shape[1]):
                    self.table[first + at:first + at + len(part), column] = np.bincount(
                        owners, self.weights[buckets, column], len(part))
            self.rows.update(zip(new, range(first, first + len(new))))
        return np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))


def fit_logistic(features: np.ndarray, values: np.ndarray, owners: np.ndarray, labels: np.ndarray,
                 size: int, penalty: float, weights_of_rows: np.ndarray | None = None,
                 steps: int = 150, rate: float = 0.1) -> tuple[np.ndarray, float]:
    """L2-penalised logistic regression over sparse rows given as triples
    (feature, value, row), by full-gradient Adam steps.  ``labels`` are 0 or
    1.  Returns the weights and the intercept."""
    n = len(labels)
    importance = np.ones(n) if weights_of_rows is None else weights_of_rows
    importance = importance / importance.sum()
    weights, bias = np.zeros(size + 1), 0.0
    mean, spread = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, steps + 1):
        margin = np.bincount(owners, values * weights[features], n) + weights[size]
        miss = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) * importance
        gradient = np.append(np.bincount(features, values * miss[owners], size), miss.sum())
        gradient[:size] += penalty * weights[:size]
        mean = 0.9 * mean + 0.1 * gradient
        spread = 0.99 * spread + 0.01 * gradient**2
        weights -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    bias = float(weights[size])
    return weights[:size], bias

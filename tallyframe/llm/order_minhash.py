"""Order MinHash fingerprints, whose likeness follows the edit distance.

A text's k-mers are its runs of ``RUN_WORDS`` words, numbered by occurrence
so that repeats count.  Under each of ``HASHES`` hash functions the ``PICKED``
smallest k-mers are taken in the order in which they stand in the text and
hashed together.  Two texts agree on a function only if they share those
k-mers in the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.texts import text_slices, words_in_worker

RUN_WORDS, PICKED, HASHES = 2, 2, 64
_FACTORS = np.random.default_rng(20).integers(1 << 31, size=HASHES).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0xBF58476D1CE4E5B9)


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(30))) * _MIX
    return values ^ (values >> np.uint64(29))


def numbered_kmers(text: str, hashes: dict[str, int]) -> np.ndarray:
    """Hashes of a text's k-mers with their occurrence numbers, in text
    order.  Fewer words than a k-mer has give one k-mer of what is there."""
    words = text.split()
    ids = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    last = max(1, len(ids) - RUN_WORDS + 1)
    runs = np.zeros(last, np.uint64)
    for place in range(min(RUN_WORDS, len(ids))):
        runs = _mixed(runs + np.uint64(place + 1)) + ids[place:last + place]
    order = np.argsort(runs, kind="stable")
    new = np.append(True, runs[order][1:] != runs[order][:-1])
    occurrence = np.empty(last, np.uint64)
    occurrence[order] = np.arange(last) - np.flatnonzero(new)[np.cumsum(new) - 1]
    return _mixed(runs ^ _mixed(occurrence + np.uint64(7)))


def fingerprint(text: str, hashes: dict[str, int]) -> str:
    """64 tuple hashes of four hexadecimal digits each."""
    kmers = numbered_kmers(text, hashes)
    low = (kmers >> np.uint64(32)).astype(np.uint32)
    first, best = np.zeros((PICKED, HASHES), np.int64), np.full((PICKED, HASHES), np.iinfo(np.uint32).max, np.uint32)
    for at in range(0, len(low), 4096):
        values = low[None, at:at + 4096] * _FACTORS[:, None]
        for _ in range(PICKED):
            where = values.argmin(axis=1)
            value, place = values[np.arange(HASHES), where], where + at
            values[np.arange(HASHES), where] = np.iinfo(np.uint32).max
            for rank in range(PICKED):
                less = value < best[rank]
                best[rank], value = np.where(less, value, best[rank]), np.where(less, best[rank], value)
                first[rank], place = np.where(less, place, first[rank]), np.where(less, first[rank], place)
    joined = np.zeros(HASHES, np.uint64)
    for place in np.sort(first, axis=0):
        joined = _mixed(joined + np.uint64(3)) ^ kmers[place]
    return (_mixed(joined) >> np.uint64(48)).astype(">u2").tobytes().hex()


def with_order_minhash(documents: DataFrame, text: str = "text", output: str = "fingerprint") -> DataFrame:
    """Add the Order MinHash fingerprint of whole texts.  Null reads as
    empty; all texts without a word share one fingerprint.  A column already
    named ``output`` is replaced."""
    def compute(texts: pa.Array) -> pa.Array:
        hashes = words_in_worker("word hashes", _WordHashes)
        found = []
        for part in text_slices(texts):
            if len(hashes) > 500_000:
                hashes.clear()
            found += [fingerprint(text, hashes) for text in part]
        return pa.array(found, pa.string())
    return documents.withColumn(output, F.arrow_udf(compute, "string")(text))


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of tuples on which two fingerprints agree, 0 to 1; null if
    either is null."""
    def compare(a: pa.Array, b: pa.Array) -> pa.Array:
        width = 4 * HASHES
        both = np.array(a.is_valid()) & np.array(b.is_valid())
        sides = [np.array("".join(value or " " * width for value in side.to_pylist()).encode())
                 for side in (a, b)]
        tuples = [np.frombuffer(side.tobytes(), "S4").reshape(-1, HASHES) if len(a) else np.empty((0, HASHES))
                  for side in sides]
        return pa.array((tuples[0] == tuples[1]).mean(axis=1), pa.float64(), mask=~both)
    return F.arrow_udf(compare, "double")(left, right)

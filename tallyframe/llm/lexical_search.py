"""Ranked search for the documents that share the most telling terms with each
of a set of items.

Documents are read once, into how often each holds the items' terms.  Blocks of
documents are then searched for every item: bit masks say which of the item's
terms each document holds, and documents with equal masks form a group.  No
member of a group can score more than the block's greatest contributions of
those terms.  Groups are evaluated from the greatest such bound down, until the
bound falls below the worst score that still counts.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import read_documents, text_slices, words_in_worker
from tallyframe.llm.word_cache import PieceIds
from tallyframe.session import shared_root

FIRST = 20
ITEMS_AT_ONCE = 1000
BLOCK_ROWS = 4096
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
TO_LOWER = {code: code + 32 for code in range(65, 91)}
NO_ID = np.iinfo(np.int64).max


def terms_of(text: str) -> list[str]:
    """Runs of digits, letters and characters beyond ASCII; A-Z count as a-z."""
    return TERM.findall(text.translate(TO_LOWER))


def term_counts(documents: DataFrame, vocabulary: list[str], key: str = "doc_id", text: str = "text") -> DataFrame:
    """How often each document holds each term of the vocabulary: ``key``,
    n_terms (all terms, repeats included), and terms and times as arrays of
    32-bit numbers.  Documents without any term are left out."""
    name = zlib.crc32("\0".join(vocabulary).encode("utf-8", "surrogatepass"))
    numbers = {term: number for number, term in enumerate(vocabulary, 1)}

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [[numbers.get(term, 0) for term in terms_of(piece)] for piece in pieces]
        return np.array([number for own in found for number in own], np.uint32), np.cumsum(list(map(len, found)))

    def count(texts: pa.Array) -> pa.Array:
        known = words_in_worker(("terms", name), lambda: PieceIds(encode))
        rows: list[tuple[int, bytes, bytes]] = []
        for part in text_slices(texts, 500_000):
            ids, ends = known.encode_texts(part)
            for start, end in zip(np.append(0, ends[:-1]), ends):
                terms, times = np.unique(ids[start:end], return_counts=True)
                first = int(len(terms) > 0 and terms[0] == 0)
                rows.append((int(end - start), (terms[first:] - 1).astype("<u4").tobytes(),
                             times[first:].astype("<u4").tobytes()))
        sizes, terms, times = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()),
                                           pa.array(times, pa.binary())], ["n_terms", "terms", "times"])
    counted = F.arrow_udf(count, "struct<n_terms:bigint,terms:binary,times:binary>")(text)
    return documents.select(F.col(key), counted.alias("_counted")).select(key, "_counted.*").where("n_terms > 0")


def term_weights(counted: DataFrame, terms: int) -> tuple[np.ndarray, int, int]:
    """The weight of every term, the number of documents and of their terms."""
    def holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            held = b"".join(raw.as_py() for raw in batch.column(0))
            found += np.bincount(np.frombuffer(held, "<u4"), minlength=terms)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], ["term", "n"])

    documents, length = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    sums = counted.select("terms").mapInArrow(holders, "term bigint, n bigint").groupBy("term").agg(
        F.sum("n").alias("n")).toArrow()
    held = np.zeros(terms, np.int64)
    held[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64), documents, length


class Postings:
    """What every term adds to the scores of a block's documents, by term."""

    def __init__(self, sizes: np.ndarray, owner: np.ndarray, terms: np.ndarray, times: np.ndarray,
                 weights: np.ndarray, documents: int, length: int):
        slowing = 75 + 25 * sizes * documents // length
        order = np.argsort(terms, kind="stable")
        terms, self.rows, times = terms[order], owner[order], times[order].astype(np.int64)
        self.adds = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * slowing[self.rows]))
        self.starts = np.searchsorted(terms, np.arange(len(weights) + 1))
        self.size = len(sizes)

    def search(self, terms: np.ndarray, repeats: np.ndarray, first: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows and scores of the documents that may be among the ``first``
        for an item's terms; scores below ``least`` are of no interest."""
        spans = [(a, b, n) for a, b, n in zip(self.starts[terms], self.starts[terms + 1], repeats) if b > a]
        if not spans:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        masks = np.zeros((-(-len(spans) // 64), self.size), np.uint64)
        most = np.array([self.adds[a:b].max() * n for a, b, n in spans])
        for place, (a, b, _) in enumerate(spans):
            masks[place // 64, self.rows[a:b]] |= np.uint64(1 << place % 64)
        rows = np.flatnonzero(masks.any(axis=0))
        group = np.zeros(len(rows), np.int64)
        for mask in masks[:, rows]:
            values, own = np.unique(mask, return_inverse=True)
            group = np.unique(group * len(values) + own, return_inverse=True)[1]
        member = np.unique(group, return_index=True)[1]
        bits = np.unpackbits(masks[:, rows[member]].T.copy().view(np.uint8), axis=1, bitorder="little")
        bounds = bits[:, :len(spans)].astype(np.int64) @ most
        order = np.argsort(-bounds[group], kind="stable")
        rows, bounds = rows[order], bounds[group][order]
        found, scores, at, step = [], np.empty(0, np.int64), 0, 4 * first
        while at < len(rows) and bounds[at] >= max(least, 1):
            part = np.sort(rows[at:at + step])
            own = np.zeros(len(part), np.int64)
            for a, b, n in spans:
                place = np.minimum(np.searchsorted(self.rows[a:b], part), b - a - 1) + a
                own += np.where(self.rows[place] == part, n * self.adds[place], 0)
            found.append(part)
            scores = np.append(scores, own)
            if len(scores) >= first:
                least = max(least, int(np.partition(scores, -first)[-first]))
            at, step = at + step, 2 * step
        return np.concatenate([np.empty(0, np.int64), *found]), scores


def _best_in_blocks(items: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, documents: int, length: int,
                    first: int):
    """The best documents of each partition for every item."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in items]
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                keys, sizes, terms, times = whole.slice(at, BLOCK_ROWS).columns
                keys = keys.fill_null(NO_ID).to_numpy()
                owner = np.repeat(np.arange(len(keys)), [len(raw.as_py()) // 4 for raw in terms])
                terms, times = (np.frombuffer(b"".join(raw.as_py() for raw in side), "<u4") for side in (terms, times))
                block = Postings(sizes.to_numpy(), owner, terms, times, weights, documents, length)
                for number, (own, repeats) in enumerate(items):
                    had_keys, had_scores = best[number]
                    least = int(had_scores[-1]) if len(had_scores) == first else 1
                    rows, scores = block.search(own, repeats, first, least)
                    if len(rows):
                        both = np.append(had_keys, keys[rows]), np.append(had_scores, scores)
                        order = np.lexsort((both[0], -both[1]))[:first]
                        order = order[both[1][order] > 0]
                        best[number] = both[0][order], both[1][order]
        item = np.repeat(np.arange(len(items)), [len(keys) for keys, _ in best])
        keys, scores = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*best) if best else ((), ())))
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(keys), pa.array(scores)], ["_item", "_key", "score"])
    return search


def rank_documents(documents: DataFrame, items: DataFrame, first: int = FIRST, key: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``first`` documents for every item, by score and then by ``key``.

    Returns ``item``, rank, ``key`` and score; documents with score 0 are left
    out.  Null texts hold no terms.  Repeated documents count as documents of
    their own; repeated rows of items count once.  Items are searched a
    thousand at a time, each time through all documents."""
    spark = documents.sparkSession
    shared_root(spark)
    items = items.select(F.col(item), F.col(item_text).alias("_text")).distinct().checkpoint()
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = []
    for number in range(blocks):
        own = items.where(F.pmod(F.xxhash64(item, "_text"), F.lit(blocks)) == number).collect()
        held = [Counter(terms_of(row["_text"] or "")) for row in own]
        vocabulary = sorted(set().union(*held))
        numbers = {term: place for place, term in enumerate(vocabulary)}
        counted = term_counts(documents, vocabulary, key, text).checkpoint()
        weights, total, length = term_weights(counted, len(vocabulary))
        asked = [(np.array([numbers[term] for term in terms], np.int64), np.array(list(terms.values()), np.int64))
                 for terms in held]
        best = counted.mapInArrow(_best_in_blocks(asked, weights, total, length, first),
                                  "_item bigint, _key bigint, score bigint")
        names = spark.createDataFrame([(place, row[item]) for place, row in enumerate(own)],
                                      f"_item bigint, `{item}` {items.schema[item].dataType.simpleString()}")
        order = Window.partitionBy("_item").orderBy(F.desc("score"), "_key")
        found.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= first).join(
            F.broadcast(names), "_item").select(item, "rank", F.nullif("_key", F.lit(int(NO_ID))).alias(key), "score"))
    return reduce(DataFrame.union, found)


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that come closest to each benchmark item."""
    return rank_documents(read_documents(spark, tables_dir), read_documents(spark, tables_dir, "benchmark"))

"""Removing text that repeats across a corpus, byte for byte.

A byte goes if a string of ``STRING`` bytes covers it that also starts
earlier in the corpus.  Finding those strings means sorting suffixes, but not
all of them and not in one place:

1. Every string start belongs to the run of starts around it whose strings
   find their smallest hash of 32 bytes in the same place.  Equal strings have
   equal smallest hashes, so only runs that share one can hold equal strings.
   Spark brings those together.
2. Runs with the same text are settled by their order alone.  Of runs that
   share the hash but not all of their text, Spark fetches the text and
   deals it out by hash, and the suffixes in each part are ordered by
   deep-shallow sorting, which shows which strings are equal.  Where more than
   ``MOST_RUNS`` such runs share a hash, their strings are dealt out one by one,
   by a hash of the whole string.
3. Passages that a large share of documents hold would give a few hashes to
   too many runs.  Their 32-byte windows are found on a bounded sample and
   avoided as smallest hashes, so runs around such a passage spread by what
   surrounds it.  Strings made of nothing else are few; their first places
   are found by an aggregate and sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.deep_shallow import eight_at, sort_suffixes
from tallyframe.llm.texts import kept_in_worker, read_documents, text_slices, whole_groups

STRING, GRAM = 100, 32
WIDTH = STRING - GRAM + 1
SAMPLE_ROWS, COMMON_ROWS = 1_000, 15
SLOT_BITS = 22
COMMON = np.uint64(1) << np.uint64(63)
# These stand in place of a run's smallest hash, which is never negative.
COVERED, DEALT = -1, -2
MOST_RUNS = 10_000
_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xD6E8FEB86659FD93)


def _join(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(32))) * _A + right
    return (mixed ^ (mixed >> np.uint64(29))) * _B


class _Slice:
    """The bytes of some texts side by side, with hashes of what starts at
    every byte."""

    def __init__(self, texts: list[str]):
        raw = [text.encode("utf-8", "surrogatepass") for text in texts]
        self.sizes = np.array(list(map(len, raw)), np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        eight = np.append(eight_at(np.frombuffer(b"".join(raw), np.uint8)), np.zeros(STRING, np.uint64))
        sixteen = _join(eight[:-8], eight[8:])
        self.eight, self.grams = eight, _join(sixteen[:-16], sixteen[16:])
        # Where a string starts, and the text it lies in.
        counts = np.maximum(self.sizes - STRING + 1, 0)
        self.owner = np.repeat(np.arange(len(raw)), counts)
        self.starts = np.arange(counts.sum()) + np.repeat(self.begins - (np.cumsum(counts) - counts), counts)

    def strings(self, at: np.ndarray) -> np.ndarray:
        """Hashes of the strings that start at the given bytes."""
        grams = self.grams
        return _join(_join(grams[at], grams[at + GRAM]), _join(grams[at + 2 * GRAM], self.eight[at + STRING - 8]))

    def common(self, slots: np.ndarray) -> np.ndarray:
        """True for 32-byte windows marked as common."""
        return slots[(self.grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]


def _slots(common: bytes) -> np.ndarray:
    return kept_in_worker(("common", xxhash.xxh3_64_intdigest(common)),
                          lambda: np.unpackbits(np.frombuffer(common, np.uint8)).astype(bool))


def _least_in_window(values: np.ndarray) -> np.ndarray:
    """Where the smallest of every ``WIDTH`` values in a row stands, the first
    one at a tie."""
    places = np.arange(len(values), dtype=np.int32)

    def wider(step: int, length: int) -> None:
        nonlocal values, places
        right, left = values[step:step + length], values[:length]
        less = right < left
        values, places = np.where(less, right, left), np.where(less, places[step:step + length], places[:length])

    wide = 1
    while 2 * wide <= WIDTH:
        wider(wide, len(values) - wide)
        wide *= 2
    wider(WIDTH - wide, len(values) - (WIDTH - wide))
    return places


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns.values()], list(columns))


def _identified(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Slice, np.ndarray, np.ndarray]]:
    """Slices of the batches' texts with their ids and text marks."""
    for batch in batches:
        ids, marks = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        done = 0
        for texts in text_slices(batch.column(2), 400_000):
            piece = slice(done, done + len(texts))
            yield _Slice(texts), ids[piece], marks[piece]
            done += len(texts)


def _runs(common: bytes):
    """Runs of string starts: smallest hash, hash of the run's text, document
    id, and its text mark, first start and length in one number."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = _slots(common)
        for texts, ids, marks in _identified(batches):
            if not len(texts.starts):
                continue
            grams = texts.grams >> np.uint64(1)
            if slots.any():
                grams[texts.common(slots)] |= COMMON
            places, owner = _least_in_window(grams)[texts.starts], texts.owner
            first = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (owner[1:] != owner[:-1])))
            length = np.diff(np.append(first, len(places)))
            least = grams[places[first]]
            rare = least < COMMON
            first, length, least = first[rare], length[rare], least[rare]
            at, own = texts.starts[first], owner[first]
            content = _join(texts.strings(at), texts.strings(at + length - 1) + length.astype(np.uint64))
            yield _batch(key=least.view(np.int64), content=content.view(np.int64), id=ids[own],
                         place=marks[own] << 39 | (at - texts.begins[own]) << 7 | length)
    return runs


def _first_places(common: bytes):
    """First places, within one task's texts, of the strings made of common
    windows alone."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, found = _slots(common), [np.empty((3, 0), np.int64)]
        for texts, ids, marks in _identified(batches):
            at, own = _common_strings(texts, slots)
            found.append(np.array([texts.strings(at).view(np.int64), ids[own],
                                   marks[own] << 39 | (at - texts.begins[own]) << 7]))
            if sum(part.shape[1] for part in found) > 1_000_000:
                found = [_firsts(found)]
        yield _batch(**dict(zip(("string", "id", "place"), _firsts(found))))
    return places


def _common_strings(texts: _Slice, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rare = np.append(0, np.cumsum(~texts.common(slots)))
    inside = rare[texts.starts + WIDTH] == rare[texts.starts]
    return texts.starts[inside], texts.owner[inside]


def _firsts(found: list[np.ndarray]) -> np.ndarray:
    every = np.concatenate(found, axis=1)
    every = every[:, np.lexsort((every[2], every[1], every[0]))]
    return every[:, np.append(True, every[0][1:] != every[0][:-1])] if every.shape[1] else every


def _settle(most: int):
    """Compare runs that share their smallest hash.  A run whose text was
    there before is ``COVERED``; of the others, those that don't have the hash
    to themselves keep it, for their text to be compared, or are ``DEALT``
    where they are more than ``most``."""
    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for key, content, ids, place in whole_groups(batches):
            same = key[1:] == key[:-1]
            some = np.append(False, same) | np.append(same, False)
            key, content, ids, place = key[some], content[some], ids[some], place[some]
            order = np.lexsort((place, ids, content, key))
            key, content, ids, place = key[order], content[order], ids[order], place[order]
            # Rows with equal id and text are one document: its runs count once.
            new = np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1]) | (ids[1:] != ids[:-1])
                            | (place[1:] != place[:-1]))[:len(key)]
            key, content, ids, place = key[new], content[new], ids[new], place[new]
            new_key = np.append(True, key[1:] != key[:-1])[:len(key)]
            first = new_key | np.append(True, content[1:] != content[:-1])[:len(key)]
            group = np.cumsum(new_key) - 1
            texts = (np.bincount(group, first) if len(group) else np.empty(0))[group]
            wanted = ~first | (texts > 1)
            yield _batch(id=ids[wanted], mark=place[wanted] >> 39, place=place[wanted],
                         key=np.where(first, np.where(texts > most, DEALT, key), COVERED)[wanted])
    return settle


def _fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the runs to compare, and the covered runs of each document
    joined to ranges."""
    rows = (row for batch in batches for row in _to_compare(batch))
    types = [*[pa.int64()] * 5, pa.binary()]
    while part := list(islice(rows, 20_000)):
        yield pa.RecordBatch.from_arrays([pa.array(values, kind) for values, kind in zip(zip(*part), types)],
                                         ["key", "id", "mark", "start", "stop", "window"])


def _to_compare(batch: pa.RecordBatch) -> Iterator[tuple[int, int, int, int, int, bytes | None]]:
    for own, mark, text, places, hashes in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2),
                                               batch.column("places"), batch.column("keys")):
        raw = text.as_py().encode("utf-8", "surrogatepass")
        place, key = places.values.to_numpy(), hashes.values.to_numpy()
        first, length = place >> 7 & 0xFFFFFFFF, place & 127
        for start, stop in _merged(first[key == COVERED], (first + length)[key == COVERED]):
            yield own ^ start, own, mark, start, stop, None
        for value, start, size in zip(*(x[key != COVERED].tolist() for x in (key, first, length))):
            if value != DEALT:
                yield value, own, mark, start, start + size, raw[start:start + size + STRING - 1]
                continue
            for at in range(start, start + size):
                string = raw[at:at + STRING]
                yield xxhash.xxh3_64_intdigest(string) >> 1, own, mark, at, at + 1, string


def _merged(starts: np.ndarray, stops: np.ndarray, gap: int = 0) -> list[tuple[int, int]]:
    """Ranges joined where they touch, or lie at most ``gap`` apart."""
    if not len(starts):
        return []
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate(stops[order])
    new = np.append(True, starts[1:] > ends[:-1] + gap)
    return list(zip(starts[new].tolist(), ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)].tolist()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of runs that share a hash; return the ranges of
    starts whose strings also start earlier."""
    for _, ids, marks, starts, stops, windows in whole_groups(batches):
        given = np.array([window is None for window in windows])
        yield _batch(id=ids[given], mark=marks[given], start=starts[given], stop=stops[given])
        ids, marks, starts, stops, windows = (x[~given] for x in (ids, marks, starts, stops, windows))
        if not len(ids):
            continue
        counts = stops - starts
        owner = np.repeat(np.arange(len(ids)), counts)
        inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        begins = np.cumsum(counts + STRING - 1) - (counts + STRING - 1)
        text = np.frombuffer(b"".join(windows), np.uint8)
        order, group = sort_suffixes(text, begins[owner] + inside, STRING)
        # Runs at the same place of equal rows are equally old.
        by_age, age = np.lexsort((starts, marks, ids)), np.empty(len(ids), np.int64)
        age[by_age] = np.cumsum(np.append(False, np.any([np.diff(x[by_age]) != 0 for x in (ids, marks, starts)], axis=0)))
        age = (age[owner] << 7 | inside)[order]
        heads = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        repeated = np.zeros(len(owner), bool)
        repeated[order] = age != np.minimum.reduceat(age, heads)[group]
        again = np.flatnonzero(repeated)
        if len(again):
            run = np.append(True, (again[1:] != again[:-1] + 1) | (owner[again[1:]] != owner[again[:-1]]))
            first, last = again[run], again[np.append(np.flatnonzero(run)[1:] - 1, len(again) - 1)]
            own = owner[first]
            yield _batch(id=ids[own], mark=marks[own], start=starts[own] + inside[first],
                         stop=starts[own] + inside[last] + 1)


def _common_windows(base: DataFrame) -> bytes:
    """A bitmap of 32-byte windows that many documents hold, from a sample of
    about ``SAMPLE_ROWS`` documents."""
    share = min(1.0, SAMPLE_ROWS / max(1, base.count()))
    sample = base.where(F.pmod(F.xxhash64("_id", "_mark"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _, _ in _identified(batches):
            slots = (texts.grams >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
            inside = [slots[at:at + max(0, size - GRAM + 1)] for at, size in zip(texts.begins, texts.sizes)]
            yield _batch(slot=np.concatenate([np.unique(own) for own in inside]))

    found = (sample.mapInArrow(windows, "slot bigint").groupBy("slot").count()
             .where(F.col("count") >= COMMON_ROWS).select("slot").toArrow()["slot"].to_numpy())
    marked = np.zeros(1 << SLOT_BITS, bool)
    marked[found] = True
    return np.packbits(marked).tobytes()


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text", output: str = "repeats",
                   whole_characters: bool = False) -> DataFrame:
    """Add a struct column: ``kept`` (the remaining bytes) and ``spans`` (the
    removed byte ranges, start and end).

    Earlier means a smaller ``key`` (a long; null comes first), or the same
    text at an earlier byte.  Matches are judged on the texts as given and
    never cross them.  A null text reads as empty; texts below 100 bytes keep
    all.  Rows with equal key and text count as one document and get equal
    results.  ``whole_characters`` also removes the rest of a character that
    a span would cut.  A column already named ``output`` is replaced."""
    documents = documents.drop(output)
    body = F.coalesce(F.col(text), F.lit(""))
    base = documents.select(F.coalesce(F.col(key), F.lit(-(1 << 63))).cast("bigint").alias("_id"),
                            F.shiftrightunsigned(F.xxhash64(body), 40).alias("_mark"), body.alias("_text"),
                            F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text]).alias("_row"),
                            F.col(text).isNull().alias("_null"))
    slim = base.select("_id", "_mark", "_text")
    common = _common_windows(slim)
    places = np.empty((3, 0), np.int64)
    if any(common):
        firsts = (slim.mapInArrow(_first_places(common), "string bigint, id bigint, place bigint")
                  .groupBy("string").agg(F.min(F.struct("id", "place")).alias("first"))
                  .select("string", "first.*").orderBy("string").toArrow())
        places = np.array([firsts[name].to_numpy() for name in ("string", "id", "place")])
    settled = (slim.mapInArrow(_runs(common), "key bigint, content bigint, id bigint, place bigint")
               .repartition("key").sortWithinPartitions("key")
               .mapInArrow(_settle(MOST_RUNS), "_id bigint, _mark bigint, place bigint, key bigint"))
    by_document = settled.groupBy("_id", "_mark").agg(F.collect_list("place").alias("places"),
                                                      F.collect_list("key").alias("keys"))
    ranges = (base.join(by_document.hint("shuffle_hash"), ["_id", "_mark"])
              .mapInArrow(_fetch, "key bigint, id bigint, mark bigint, start bigint, stop bigint, window binary")
              .repartition("key").sortWithinPartitions("key")
              .mapInArrow(_compare, "_id bigint, _mark bigint, start bigint, stop bigint")
              .groupBy("_id", "_mark").agg(F.collect_list("start").alias("_starts"),
                                           F.collect_list("stop").alias("_stops")))

    def cut(ids: pa.Array, marks: pa.Array, texts: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
        kept, spans, row = [], [], 0
        slots = _slots(common)
        for part in text_slices(texts, 400_000):
            more: dict[int, np.ndarray] = {}
            if places.shape[1]:
                piece = _Slice(part)
                at, own = _common_strings(piece, slots)
                known = np.searchsorted(places[0], piece.strings(at).view(np.int64))
                own_id = ids.slice(row, len(part)).to_numpy()[own]
                own_place = marks.slice(row, len(part)).to_numpy()[own] << 39 | (at - piece.begins[own]) << 7
                again = (places[1][known] != own_id) | (places[2][known] != own_place)
                at, own = (at - piece.begins[own])[again], own[again]
                heads = np.flatnonzero(np.append(True, own[1:] != own[:-1])) if len(own) else np.empty(0, np.int64)
                more = dict(zip(own[heads].tolist(), np.split(at, heads[1:])))
            for place, value in enumerate(part):
                first, last = (x[row + place].values for x in (starts, stops))
                first = np.empty(0, np.int64) if first is None else first.to_numpy()
                last = np.empty(0, np.int64) if last is None else last.to_numpy()
                extra = more.get(place, np.empty(0, np.int64))
                raw = value.encode("utf-8", "surrogatepass")
                own_spans = _merged(np.concatenate([first, extra]), np.concatenate([last, extra + 1]) + STRING - 1)
                if whole_characters:
                    own_spans = [_whole(raw, *span) for span in own_spans]
                edges = [0, *(edge for span in own_spans for edge in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in own_spans])
            row += len(part)
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(spans, pa.list_(span))],
                                          ["kept", "spans"])

    result = F.arrow_udf(cut, "struct<kept:binary,spans:array<struct<start:bigint,end:bigint>>>")
    columns = [F.when(~F.col("_null"), F.col("_text")).alias(text) if c == text else F.col(f"_row.`{c}`").alias(c)
               for c in documents.columns]
    return (base.join(ranges.hint("shuffle_hash"), ["_id", "_mark"], "left")
            .withColumn(output, result("_id", "_mark", "_text", "_starts", "_stops")).select(*columns, output))


def _whole(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """A span widened to character boundaries."""
    while 0 < start < len(raw) and raw[start] & 0xC0 == 0x80:
        start -= 1
    while end < len(raw) and raw[end] & 0xC0 == 0x80:
        end += 1
    return start, end


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of every document:
    doc_id, n_bytes, n_removed, n_spans and the SHA-256 of what is kept."""
    found = remove_repeats(read_documents(spark, tables_dir).select("doc_id", "text"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return found.select("doc_id", size.alias("n_bytes"), (size - F.octet_length("repeats.kept")).alias("n_removed"),
                        F.size("repeats.spans").cast("bigint").alias("n_spans"),
                        F.sha2("repeats.kept", 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The documents without their repeated strings; n_chars follows the new
    text, other columns stay.  Documents of which nothing is left go."""
    found = remove_repeats(documents, output="_repeats", whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("_repeats.kept").cast("string"))
    return (found.where(F.col("text").isNull() | (F.size("_repeats.spans") == 0) | (F.octet_length("_repeats.kept") > 0))
            .withColumn("text", text).withColumn("n_chars", F.char_length("text").cast("bigint"))
            .select(documents.columns))

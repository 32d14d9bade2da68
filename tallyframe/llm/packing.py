"""Packing token pieces into fixed windows with minimum bin slack.

Texts are tokenized and cut into full windows and one remainder each.  Only
the number of pieces of every length matters for packing, and there are at
most as many lengths as a window has tokens.  For each window, a subset-sum
dynamic program over a bitset finds the multiset of remaining lengths that
comes closest to the window's capacity; backtracking gives how many pieces of
each length it takes.  A multiset is reused as long as the counts allow, so
the program runs a few thousand times whatever the number of pieces.  Spark
then deals the pieces of every length to the windows that want them.
"""

from __future__ import annotations

import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.byte_pairs import byte_encoder
from tallyframe.llm.texts import batches_of, read_documents, text_slices, unused_name, words_in_worker
from tallyframe.llm.word_cache import PieceIds
from tallyframe.session import shared_root

WINDOW = 2048
END_ID = 1
ROWS_PER_BLOCK = 50_000


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths, with the longest one in it, whose sum comes
    closest to ``capacity`` without passing it.

    Bit s of the set after a length is 1 if some choice among the lengths so
    far sums to s.  Longer lengths come first, and the search ends once the
    window can be filled exactly."""
    ordered = sorted(counts, reverse=True)
    longest = ordered[0]
    room = capacity - longest
    within = (1 << (room + 1)) - 1
    reached, steps = 1, []
    for length in ordered:
        free = min(counts[length] - (length == longest), room // length)
        if free <= 0:
            continue
        steps.append((length, free, reached))
        chunk = 1
        while free > 0:
            some = min(chunk, free)
            reached |= (reached << (some * length)) & within
            free -= some
            chunk *= 2
        if reached >> room & 1:
            break
    left = reached.bit_length() - 1
    taken = {longest: 1}
    for length, free, before in reversed(steps):
        used = 0
        while not before >> left & 1:
            left -= length
            used += 1
        if used:
            taken[length] = taken.get(length, 0) + used
    return taken


@dataclass(frozen=True)
class WindowPlan:
    """Where the pieces of every length go.  An entry stands for the pieces
    of one length that one multiset takes: those numbered from ``first`` on,
    ``each`` per window, from ``offset`` on in the windows that begin with
    number ``window``."""
    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    offset: np.ndarray
    window: np.ndarray


def plan_windows(counts: dict[int, int], capacity: int) -> WindowPlan:
    """Pack pieces, given as the number of pieces per length."""
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError("a piece is empty or longer than the window")
    left = {length: n for length, n in counts.items() if n}
    given: dict[int, int] = dict.fromkeys(left, 0)
    entries, window = [], 0
    while left:
        taken = fill_window(left, capacity)
        times = min(left[length] // n for length, n in taken.items())
        offset = 0
        for length, n in sorted(taken.items(), reverse=True):
            entries.append((length, given[length], n, offset, window))
            given[length] += n * times
            offset += n * length
            left[length] -= n * times
            if not left[length]:
                del left[length]
        window += times
    entries.sort()
    return WindowPlan(*np.array(entries, np.int64).reshape(-1, 5).T)


def pack_pieces(pieces: DataFrame, capacity: int = WINDOW, length: str = "length",
                order: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of known length.

    Pieces of one length are interchangeable, and are numbered in the order
    of a hash of the ``order`` columns.  Pieces are first counted in blocks,
    so that a length that very many share is numbered by many tasks.  Every
    piece gets a place, rows that repeat included; the pieces of a sequence
    lie side by side from offset 0.  Pieces of length 0 or above ``capacity``
    raise an error.  Columns named sequence_id or offset are replaced."""
    shared_root(pieces.sparkSession)
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = pieces.select(columns).checkpoint()
    blocks = max(1, pieces.count() // ROWS_PER_BLOCK)
    block = unused_name(pieces, "_block")
    pieces = pieces.withColumn(block, F.pmod(F.xxhash64(*order), F.lit(blocks)))
    sizes = pieces.groupBy(length, block).agg(F.count("*").alias("_n"))
    counts = {row[0]: row[1] for row in sizes.groupBy(length).agg(F.sum("_n")).collect()}
    plan = plan_windows(counts, capacity)
    before = sizes.select(length, block, (F.sum("_n").over(
        Window.partitionBy(length).orderBy(block)) - F.col("_n")).alias("_before"))
    number = F.row_number().over(Window.partitionBy(length, block).orderBy(*order)) - 1

    begins = (plan.length << 48) + plan.first

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        size, rank = lengths.to_numpy().astype(np.int64), numbers.to_numpy()
        # Entries are in the order of length and first number: of those of
        # its length, a piece belongs to the last that begins at or before it.
        entry = np.searchsorted(begins, (size << 48) + rank, "right") - 1
        inside = rank - plan.first[entry]
        window = plan.window[entry] + inside // plan.each[entry]
        offset = plan.offset[entry] + inside % plan.each[entry] * size
        return pa.StructArray.from_arrays([pa.array(window), pa.array(offset)], ["sequence_id", "offset"])

    placed = F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")
    return (pieces.withColumn("_number", number).join(before, [length, block])
            .withColumn("_place", placed(F.col(length), F.col("_number") + F.col("_before")))
            .select(*columns, "_place.*"))


def _cut_rows(rows: list[list[bytes]]) -> pa.Array:
    """The pieces of each text, and its number of tokens."""
    return pa.StructArray.from_arrays([pa.array([sum(map(len, parts)) // 4 for parts in rows], pa.int64()),
                                       pa.array(rows, pa.list_(pa.binary()))], ["tokens", "parts"])


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int = WINDOW, end_id: int = END_ID,
                 key: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts and cut them into pieces of at most ``capacity``
    tokens.

    A text's ids are those that the tokenizers library gives for the
    byte-level BPE in ``tokenizer_file``, then ``end_id``.  A null
    text reads as empty and gives one piece with ``end_id`` alone.  Returns
    ``key``, start, length, ids (little-endian unsigned 32-bit numbers) and
    doc_tokens."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    name = zlib.crc32(definition.encode())
    end = np.array([end_id], "<u4").tobytes()

    def cut(texts: pa.Array) -> pa.Array:
        known = words_in_worker(("byte pieces", name), lambda: PieceIds(byte_encoder(definition), most=300_000))
        done = [_cut_rows([])]
        for part in text_slices(texts, 500_000):
            ids, ends = known.encode_texts(part)
            raw, stops = ids.astype("<u4").tobytes(), (4 * ends).tolist()
            rows = []
            for start, stop in zip([0, *stops], stops):
                own = raw[start:stop] + end
                rows.append([own[at:at + 4 * capacity] for at in range(0, len(own), 4 * capacity)])
            done.append(_cut_rows(rows))
        return pa.concat_arrays(done)

    tokenized = documents.select(F.col(key), F.arrow_udf(cut, "struct<tokens:bigint,parts:array<binary>>")(
        text).alias("_cut"))
    return (tokenized.select(key, F.col("_cut.tokens").alias("doc_tokens"),
                             F.posexplode("_cut.parts").alias("_place", "ids"))
            .select(key, (F.col("_place").cast("bigint") * capacity).alias("start"),
                    F.expr("octet_length(ids) div 4").alias("length"), "ids", "doc_tokens"))


def packed_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents packed into sequences of 2048 tokens: a row per piece with
    doc_id, start, length, the CRC-32 of its ids, doc_tokens, sequence_id and
    offset."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = token_pieces(documents, os.path.join(folder, "byte_bpe_50k.json"))
    pieces = pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens")
    with batches_of(documents.sparkSession, "8m"):
        return pack_pieces(pieces)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_documents(read_documents(spark, tables_dir))


def pack_corpus(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """The given documents packed into training sequences."""
    return packed_documents(documents)

"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

Many words are encoded together.  Their symbols lie in one flat array.  In
each round every word finds its best-ranked adjacent pair (the leftmost, at
equal rank) and merges it; all words merge at the same time.  Words without a
pair left drop out, and the rounds end when none remains.

Ids equal those of the sentencepiece library for models of type BPE with
byte fallback, a blank put in front of the text and no other normalisation.
"""

from __future__ import annotations

import codecs
import os
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.texts import kept_in_worker, read_documents, text_slices, words_in_worker
from tallyframe.llm.word_cache import PieceIds

BLANK = "▁"
NO_PAIR = np.int64(1) << np.int64(31)
DECODED_ROWS = 200

codecs.register_error("replace_each_byte", lambda error: ("�" * (error.end - error.start), error.end))


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces with their scores.  ``kinds`` has one letter per piece: n for
    normal, b for a byte, c for control, u for unknown."""
    pieces: list[str]
    scores: np.ndarray
    kinds: str

    @property
    def name(self) -> int:
        return zlib.crc32("\n".join(self.pieces).encode())


def load_vocabulary(model_file: str) -> PieceVocabulary:
    """Read a SentencePiece BPE model on the driver; workers get its tables."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = range(model.get_piece_size())
    kinds = "".join("b" if model.is_byte(i) else "u" if model.is_unknown(i) else
                    "c" if model.is_control(i) or model.is_unused(i) else "n" for i in ids)
    return PieceVocabulary([model.id_to_piece(i) for i in ids], np.array([model.get_score(i) for i in ids]), kinds)


class PieceMerger:
    """Encodes batches of words by merge rounds."""

    def __init__(self, vocabulary: PieceVocabulary):
        normal = [i for i, kind in enumerate(vocabulary.kinds) if kind == "n"]
        symbols = {vocabulary.pieces[i]: i for i in normal}
        self.size = len(vocabulary.pieces)
        ranks = np.unique(-vocabulary.scores[normal], return_inverse=True)[1]
        shared = np.bincount(ranks)[ranks] > 1
        pairs = {}
        for place, i in enumerate(normal):
            piece = vocabulary.pieces[i]
            for cut in range(1, len(piece)):
                left, right = symbols.get(piece[:cut]), symbols.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = (ranks[place], i, shared[place])
        keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k][0] for k in keys.tolist()] + [NO_PAIR], np.int64)
        self.merged = np.array([pairs[k][1] for k in keys.tolist()] + [0], np.int64)
        # All occurrences of a pair may merge in one round if the new symbol
        # can never start a better-ranked merge of its own.
        best = np.full(self.size, NO_PAIR)
        np.minimum.at(best, keys // self.size, self.ranks[:-1])
        np.minimum.at(best, keys % self.size, self.ranks[:-1])
        ties = np.array([pairs[k][2] for k in keys.tolist()] + [True], bool)
        self.at_once = (best[self.merged] > self.ranks) & ~ties & (self.ranks < NO_PAIR)
        self._index(np.append(keys, -1))
        self.chars = np.full(0x110000, -1, np.int32)
        for piece, i in symbols.items():
            if len(piece) == 1:
                self.chars[ord(piece)] = i
        self.bytes = np.array([vocabulary.pieces.index(f"<0x{value:02X}>") for value in range(256)])

    def _index(self, keys: np.ndarray) -> None:
        """Find pairs with two probes: one hash table for most, and a second
        for those whose slot another pair took."""
        self.keys, self.tables = keys, []
        left = np.arange(len(keys) - 1)
        draw = np.random.default_rng(0)
        bits = len(keys).bit_length() + 3
        while len(left):
            factor = np.uint64(draw.integers(1, 1 << 62)) * np.uint64(2) + np.uint64(1)
            table = np.full(1 << bits, len(keys) - 1, np.int32)
            slots = (keys[left].astype(np.uint64) * factor) >> np.uint64(64 - bits)
            table[slots] = left
            self.tables.append((factor, np.uint64(64 - bits), table))
            left = left[table[slots] != left]

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """The place of every pair in the pair table, or the last place."""
        found, open_ = np.full(len(keys), len(self.keys) - 1), np.arange(len(keys))
        for factor, shift, table in self.tables:
            place = table[(keys[open_].astype(np.uint64) * factor) >> shift]
            hit = self.keys[place] == keys[open_]
            found[open_[hit]] = place[hit]
            open_ = open_[~hit & (place < len(self.keys) - 1)]
        return found

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in one array, and where each word's ids end.  A
        word has its blank in front."""
        text = "".join(words).replace(" ", BLANK)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(words)), list(map(len, words)))
        symbols = self.chars[codes].astype(np.int64)
        unknown = symbols < 0
        symbols[unknown] = -1 - codes[unknown].astype(np.int64)
        done_symbols, done_owner = [], []
        rank, pair = np.full(len(symbols), NO_PAIR), np.full(len(symbols), len(self.keys) - 1)
        self._look_up(symbols, owner, rank, pair, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            first = np.minimum.reduceat((rank << 31) | np.arange(len(rank)), starts)
            best = first >> 31
            over = np.repeat(best == NO_PAIR, lengths)
            done_symbols.append(symbols[over])
            done_owner.append(owner[over])
            take = (rank == np.repeat(best, lengths)) & self.at_once[pair]
            take[(first & (NO_PAIR - 1))[best < NO_PAIR]] = True
            places = np.flatnonzero(take)
            run = np.append(True, places[1:] != places[:-1] + 1) if len(places) else np.empty(0, bool)
            places = places[(places - places[run][np.cumsum(run) - 1]) % 2 == 0] if len(places) else places
            symbols[places] = self.merged[pair[places]]
            keep = ~over
            keep[places + 1] = False
            places = np.cumsum(keep)[places] - 1
            symbols, owner, rank, pair = symbols[keep], owner[keep], rank[keep], pair[keep]
            # Only pairs that hold a new symbol have changed.
            self._look_up(symbols, owner, rank, pair, np.concatenate([places, places[places > 0] - 1]))
        return self._ids(np.concatenate(done_symbols), np.concatenate(done_owner), len(words))

    def _look_up(self, symbols: np.ndarray, owner: np.ndarray, rank: np.ndarray, pair: np.ndarray,
                 at: np.ndarray) -> None:
        """Set the rank of the pairs that start at the places ``at``, and
        where they stand in the pair table."""
        rank[at], pair[at] = NO_PAIR, len(self.keys) - 1
        at = at[at < len(symbols) - 1]
        left, right = symbols[at], symbols[at + 1]
        same = (owner[at] == owner[at + 1]) & (left >= 0) & (right >= 0)
        at = at[same]
        pair[at] = place = self._find(left[same] * self.size + right[same])
        rank[at] = self.ranks[place]

    def _ids(self, symbols: np.ndarray, owner: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(owner, kind="stable")
        symbols, owner = symbols[order], owner[order]
        unknown = symbols < 0
        if unknown.any():
            codes = -1 - symbols[unknown]
            sizes = np.ones(len(symbols), np.int64)
            sizes[unknown] = 1 + (codes[:, None] >= [0x80, 0x800, 0x10000]).sum(axis=1)
            octets = codes.astype("<u4").tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
            symbols, owner, unknown = (np.repeat(column, sizes) for column in (symbols, owner, unknown))
            symbols[unknown] = self.bytes[np.frombuffer(octets, np.uint8)]
        return symbols, np.searchsorted(owner, np.arange(words), "right")


def encode_pieces(documents: DataFrame, vocabulary: PieceVocabulary, text: str = "text",
                  output: str = "ids") -> DataFrame:
    """Add the token ids of whole texts as an integer array, without begin or
    end ids.  A null or empty text has no ids.  A column already named
    ``output`` is replaced."""
    def encode(texts: pa.Array) -> pa.Array:
        known = words_in_worker(("pieces", vocabulary.name), lambda: PieceIds(PieceMerger(vocabulary).encode))
        ids, sizes = [np.empty(0, np.uint32)], [np.zeros(1, np.int64)]
        for part in text_slices(texts, 500_000):
            values, ends = known.encode_texts(part, " ")
            ids.append(values)
            sizes.append(np.diff(ends, prepend=0))
        ends = np.cumsum(np.concatenate(sizes))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids).view(np.int32)))
    return documents.withColumn(output, F.arrow_udf(encode, "array<int>")(text))


def decode_pieces(encoded: DataFrame, vocabulary: PieceVocabulary, ids: str = "ids",
                  output: str = "decoded") -> DataFrame:
    """Add the text that token ids stand for.  Control ids give nothing, the
    unknown id gives " ⁇ ", bytes that form no character give U+FFFD each.  Null
    ids give an empty text; an id outside the vocabulary raises an error.  A
    column already named ``output`` is replaced."""
    def table() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        kinds = zip(vocabulary.pieces, vocabulary.kinds)
        raws = [bytes([int(piece[3:5], 16)]) if kind == "b" else b"" if kind == "c" else
                " ⁇ ".encode() if kind == "u" else piece.replace(BLANK, " ").encode() for piece, kind in kinds]
        sizes = np.array(list(map(len, raws)))
        return np.frombuffer(b"".join(raws), np.uint8), np.cumsum(sizes) - sizes, sizes

    blank = np.array([kind == "n" and piece.startswith(BLANK) for piece, kind in zip(vocabulary.pieces, vocabulary.kinds)])
    control = np.array([kind == "c" for kind in vocabulary.kinds])

    def decode(batch: pa.Array) -> pa.Array:
        octets, first, size = kept_in_worker(("piece bytes", vocabulary.name), table)
        texts = []
        for at in range(0, len(batch), DECODED_ROWS):
            part = batch.slice(at, DECODED_ROWS)
            own = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            if len(own) and own.min() < 0:
                raise ValueError("a token id is negative")
            sizes = size[own]
            ends = np.cumsum(sizes)
            joined = octets[np.repeat(first[own] - ends + sizes, sizes) + np.arange(sizes.sum())].tobytes()
            stops = np.cumsum(pc.fill_null(pc.list_value_length(part), 0).to_numpy().astype(np.int64))
            starts = np.append(0, stops[:-1])
            # The blank that was put in front goes, behind control ids too.
            said = np.append(np.flatnonzero(~control[own]), len(own))
            begins = said[np.searchsorted(said, starts)]
            drop = (begins < stops) & blank[own[np.minimum(begins, len(own) - 1)]] if len(own) else starts < 0
            cuts = np.append(0, ends)
            texts += [joined[a:b].decode("utf-8", "replace_each_byte")
                      for a, b in zip((cuts[starts] + drop).tolist(), cuts[stops].tolist())]
        return pa.array(texts, pa.string())
    return encoded.withColumn(output, F.arrow_udf(decode, "string")(ids))


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with the 32k piece vocabulary and decoded
    again.  Returns doc_id, n_tokens and SHA-256 digests of the ids (decimal,
    joined by commas) and of the decoded text."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = load_vocabulary(os.path.join(folder, "piece_bpe_32k.model"))
    encoded = encode_pieces(read_documents(spark, tables_dir).select("doc_id", "text"), vocabulary)
    decoded = decode_pieces(encoded.select("doc_id", "ids"), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

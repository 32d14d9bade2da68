"""Phrases whose words occur together more often than chance.

Phrases grow by a word at a time.  A phrase can only reach the least count if
it does without its last word and without its first, so the frequent phrases of
one length are put into double-array tries and sent to all tasks.  There numpy walks the
tries from every position of the texts at once, a level at a time; where a walk
ends in an accepting state, the phrase and the next word may be a candidate.

Frequent words are numbered, and so are the phrases of a trie.  A candidate is
thus one number, made of the phrase's and the next word's.  Tasks count these
numbers and Spark adds the counts up; only what is frequent in all is turned
back into words.

Texts are encoded once, as arrays of word numbers in which rare words and
the ends of pieces are breaks.  A trie holds a bounded number of phrases; what
is more goes to further tries, each with its own pass over the arrays.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.texts import read_documents, text_slices, whole_groups, words_in_worker
from tallyframe.llm.word_cache import PieceIds
from tallyframe.session import shared_root

LEAST, LONGEST, REPORTED = 100, 5, 2000
TRIE_PHRASES = 1_000_000
FILTER_BITS = 26
COUNTED_AT_ONCE = 8_000_000
WORDS_PER_BUCKET = 4_000_000
DIGIT_BITS = 8
SPREAD = 0x9E3779B97F4A7C15

WORD_OR_END = re.compile(r"[^ \t.,;:!?\n\x0b\x0c\r]+|[.,;:!?\n\x0b\x0c\r]")
ENDS = frozenset(".,;:!?\n\x0b\x0c\r")
TO_LOWER = {code: code + 32 for code in range(65, 91)}


def word_counts(documents: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """How often each word occurs per language: lang, word, n.  A null text has
    no words; a null language counts as und."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in sorted(set(names)):
                own = batch.column(1).take(pa.array(np.flatnonzero(names == name)))
                chunks: Counter[str] = Counter()
                for part in text_slices(own):
                    for value in part:
                        chunks.update(value.split(" "))
                words: dict[str, int] = {}
                for chunk, times in chunks.items():
                    for word in WORD_OR_END.findall(chunk.translate(TO_LOWER)):
                        words[word] = words.get(word, 0) + times
                for end in ENDS:
                    words.pop(end, None)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(words), pa.string()), pa.array(list(words), pa.string()),
                     pa.array(list(words.values()), pa.int64())], ["lang", "word", "n"])
    rows = documents.select(F.coalesce(language, F.lit("und")), text)
    return rows.mapInArrow(count, "lang string, word string, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def word_hash(word: str, language: str) -> Column:
    """The number that stands for a word of a language in encoded texts.  The
    blank keeps languages apart from words."""
    return F.xxhash64(word).bitwiseXOR(F.xxhash64(F.concat(F.lit(" "), language)))


def _hash_pieces(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Every word as the two halves of its hash; two zeros end a piece."""
    found = [WORD_OR_END.findall(piece.translate(TO_LOWER)) for piece in pieces]
    hashes = [0 if word in ENDS else xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"), 42)
              for words in found for word in words]
    return np.array(hashes, "<u8").view("<u4"), 2 * np.cumsum(list(map(len, found)))


def encode_texts(documents: DataFrame, vocabulary: np.ndarray, text: str = "text", language: str = "lang") -> DataFrame:
    """Texts as arrays of word numbers, several texts to a row.  A word's
    number is the place of its hash in ``vocabulary``, which is sorted and
    starts with 0; words that are not there become breaks (0)."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, vocabulary = words_in_worker("phrase words", lambda: PieceIds(_hash_pieces)), sent.value
        for batch in batches:
            names = batch.column(0).to_pylist()
            marks = {name: np.uint64(xxhash.xxh64_intdigest(f" {name}".encode(), 42)) for name in set(names)}
            at = 0
            for part in text_slices(batch.column(1), 500_000):
                halves, ends = known.encode_texts(part)
                words, ends = halves.astype("<u4").view("<u8"), ends // 2
                own = np.repeat(np.array([marks[name] for name in names[at:at + len(part)]], np.uint64),
                                np.diff(ends, prepend=0))
                words = np.where(words == 0, words, words ^ own)
                numbers = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                numbers[vocabulary[numbers] != words] = 0
                # A break follows every text, and one is enough.
                numbers = np.insert(numbers, ends, 0)
                keep = (numbers != 0) | np.append(True, numbers[:-1] != 0)
                yield pa.RecordBatch.from_arrays([pa.array([numbers[keep].astype("<u4").tobytes()], pa.binary())], ["words"])
                at += len(part)
    rows = documents.select(F.coalesce(language, F.lit("und")), text)
    return rows.mapInArrow(encode, "words binary")


def _phrase_hashes(words: np.ndarray) -> np.ndarray:
    """A hash for each row of word numbers."""
    hashes = np.zeros(len(words), np.uint64)
    for place in range(words.shape[1]):
        hashes = (hashes ^ words[:, place].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    return hashes


def phrase_filter(phrases: np.ndarray, bits: np.ndarray | None = None) -> np.ndarray:
    """A filter of 2**FILTER_BITS bits that passes the given phrases and few
    others; adds to ``bits`` if given."""
    bits = np.zeros(1 << FILTER_BITS - 6, np.uint64) if bits is None else bits
    slots = _phrase_hashes(phrases) >> np.uint64(64 - FILTER_BITS)
    np.bitwise_or.at(bits, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
    return bits


def _passes(phrases: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slots = _phrase_hashes(phrases) >> np.uint64(64 - FILTER_BITS)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


class DoubleArrayTrie:
    """Phrases of one length in two arrays.  From state s, the label w leads to
    state t = base[s] + w if check[t] is s.

    A word is spelled as a few digits, its labels.  With whole words as labels,
    families of many scattered children would find no free places in arrays of
    reasonable size.  ``base`` of a phrase's last state is the phrase's place
    in ``phrases``."""

    def __init__(self, phrases: np.ndarray, n_words: int):
        """``phrases`` has a distinct row of word numbers for each phrase, all
        from 1 to below ``n_words``."""
        bits = max(1, (n_words - 1).bit_length())
        self.digits = -(-bits // DIGIT_BITS)
        self.bits = -(-bits // self.digits)
        self.phrases = phrases[np.lexsort(phrases.T[::-1])]
        self.base, self.check = np.zeros((2, 2 << self.bits), np.int32)
        self.check[1:] = -1
        states = np.zeros(len(phrases), np.int64)
        for place in range(phrases.shape[1]):
            for labels in self._spelled(self.phrases[:, place]):
                states = self._place(states, labels)
        self.base[states] = np.arange(len(phrases))
        # Where every single word leads, so that walks begin with one look.
        self.first = np.full(n_words, -1, np.int32)
        at, states = self._step(np.arange(n_words), np.zeros(n_words, np.int64), np.arange(n_words))
        self.first[at] = states

    def _spelled(self, words: np.ndarray) -> list[np.ndarray]:
        return [words.astype(np.int64) >> self.bits * digit & (1 << self.bits) - 1 for digit in reversed(range(self.digits))]

    def _grow(self, places: int) -> None:
        self.base = np.append(self.base, np.zeros(places, np.int32))
        self.check = np.append(self.check, np.full(places, -1, np.int32))

    def _place(self, parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Give every parent a base at which its children find free places;
        returns the rows' new states.  Rows of a parent, and of a child, lie
        together.  The last places, as many as there are labels, stay free."""
        width = 1 << self.bits
        rows = np.flatnonzero(np.append(True, (parents[1:] != parents[:-1]) | (labels[1:] != labels[:-1])))
        starts = np.flatnonzero(np.append(True, parents[rows][1:] != parents[rows][:-1]))
        counts = np.diff(np.append(starts, len(rows)))
        owners, children = parents[rows[starts]], labels[rows]
        # Large families get a stretch of their own.
        large = np.flatnonzero(counts > width // 16)
        self.base[owners[large]] = len(self.check) - width + width * np.arange(len(large))
        self._grow(width * len(large) + len(rows))
        self._settle(owners[large], starts[large], counts[large], children)
        draw, least = np.random.default_rng(1), width // 32
        while least:
            # The larger of the others come first, while there is room; all of
            # about one size try places at once, and those that clash again.
            left, tries = np.flatnonzero((counts > least) & (counts <= max(2 * least, 2))), 0
            while len(left):
                tries += 1
                if tries % 16 == 0:
                    self._grow(int(counts[left].sum()) * 2 + width)
                bases = draw.integers(1, len(self.check) - 2 * width + 1, len(left))
                own = np.repeat(np.arange(len(left)), counts[left])
                within = np.arange(len(own)) - np.repeat(np.cumsum(counts[left]) - counts[left], counts[left])
                places = bases[own] + children[starts[left][own] + within]
                free = np.bincount(own, self.check[places] >= 0, len(left)) == 0
                own, places = own[free[own]], places[free[own]]
                self.check[places] = own
                lost = np.bincount(own, self.check[places] != own, len(left)) > 0
                self.check[places] = -1
                won = free & ~lost
                self.base[owners[left[won]]] = bases[won]
                self._settle(owners[left[won]], starts[left[won]], counts[left[won]], children)
                left = left[~won]
            least //= 2
        single = starts[counts == 1]
        free = np.flatnonzero(self.check[:-width] < 0)[:len(single)]
        if len(free) < len(single):
            self._grow(len(single))
            free = np.flatnonzero(self.check[:-width] < 0)[:len(single)]
        self.base[parents[rows[single]]], self.check[free] = free - children[single], parents[rows[single]]
        return self.base[parents] + labels

    def _settle(self, owners: np.ndarray, starts: np.ndarray, counts: np.ndarray, children: np.ndarray) -> None:
        """Mark the places of whole families as taken."""
        own = np.repeat(np.arange(len(owners)), counts)
        within = np.arange(len(own)) - np.repeat(np.cumsum(counts) - counts, counts)
        self.check[self.base[owners[own]] + children[starts[own] + within]] = owners[own]

    def _step(self, at: np.ndarray, states: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Go on by a word, ``words[i]`` from ``states[i]``: who got there, and where."""
        for digit in reversed(range(self.digits)):
            following = self.base[states] + (words >> self.bits * digit & (1 << self.bits) - 1)
            inside = self.check[following] == states
            at, states, words = at[inside], following[inside], words[inside]
        return at, states

    def accepted(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where phrases of the trie start, and their places in ``phrases``."""
        states = self.first[words[:max(0, len(words) - self.phrases.shape[1] + 1)]]
        at = np.flatnonzero(states >= 0)
        states = states[at]
        for place in range(1, self.phrases.shape[1]):
            at, states = self._step(at, states, words[at + place].astype(np.int64))
        return at, self.base[states]


def extended_phrases(encoded: DataFrame, vocabulary: np.ndarray, n_words: int, least: int = LEAST,
                     trie: DoubleArrayTrie | None = None, endings: np.ndarray | None = None) -> DataFrame:
    """Phrases that occur at least ``least`` times and are a phrase of the trie
    and one more word, or two words without a trie.  Their words without the
    first must pass the filter ``endings``.  Returns words, an array of
    hashes, and n.

    A candidate's number is spread over a range of a power of two, which can be
    undone.  Its first bits are then its bucket, the others its code.  Tasks
    send each bucket's codes and counts as two packed arrays.  ``n_words``,
    about how many words the texts have, sets the number of buckets, so that a
    bucket fits in memory at any size; a candidate adds one number to it per
    block of text."""
    numbers = len(vocabulary)
    length = 2 if trie is None else trie.phrases.shape[1] + 1
    bits = max(8, ((numbers if trie is None else len(trie.phrases)) * numbers).bit_length())
    bucket_bits = min(bits, max(8, (n_words // WORDS_PER_BUCKET).bit_length(), bits - 32))
    code_bits, mask = np.uint64(bits - bucket_bits), np.uint64((1 << bits) - 1)
    spread, undo = np.uint64(SPREAD), np.uint64(pow(SPREAD, -1, 1 << 64))
    context = encoded.sparkSession.sparkContext
    sent, known = context.broadcast((trie, endings)), context.broadcast((vocabulary, None if trie is None else trie.phrases))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        trie, endings = sent.value

        def flush() -> pa.RecordBatch:
            codes, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            buckets = codes >> code_bits
            codes &= (np.uint64(1) << code_bits) - np.uint64(1)
            starts = np.flatnonzero(np.append(True, buckets[1:] != buckets[:-1]))
            packed = [pa.array([part.tobytes() for part in np.split(values.astype("<u4"), starts[1:])], pa.binary())
                      for values in (codes, times)]
            return pa.RecordBatch.from_arrays([pa.array(buckets[starts].astype(np.int64)), *packed],
                                              ["bucket", "codes", "times"])
        for batch in batches:
            for raw in batch.column(0):
                words = np.frombuffer(raw.as_buffer(), "<u4")
                if trie is None:
                    at = np.flatnonzero((words[:-1] != 0) & (words[1:] != 0))
                    begun = words[at]
                else:
                    at, begun = trie.accepted(words[:-1])
                    ends = words[at[:, None] + np.arange(1, length)]
                    keep = ends[:, -1] != 0
                    keep[keep] = _passes(ends[keep], endings)
                    at, begun = at[keep], begun[keep]
                if len(at):
                    numbered = begun.astype(np.uint64) * np.uint64(numbers) + words[at + length - 1]
                    held.append(numbered * spread & mask)
                if sum(map(len, held)) > COUNTED_AT_ONCE:
                    yield flush()
        if held:
            yield flush()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, phrases = known.value
        for buckets, *packed in whole_groups(batches):
            ends = np.append(np.flatnonzero(buckets[1:] != buckets[:-1]) + 1, len(buckets))
            for start, end in zip(np.append(0, ends[:-1]), ends):
                codes, times = (np.frombuffer(b"".join(parts[start:end]), "<u4") for parts in packed)
                order = np.argsort(codes, kind="stable")
                codes = codes[order]
                new = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
                times = np.add.reduceat(times[order].astype(np.int64), new)
                often = times >= least
                numbered = (np.uint64(buckets[start]) << code_bits | codes[new[often]].astype(np.uint64)) * undo & mask
                begun, last = np.divmod(numbered.astype(np.int64), numbers)
                words = np.column_stack([begun if phrases is None else phrases[begun], last])
                hashes = pa.array(vocabulary[words].view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.FixedSizeListArray.from_arrays(hashes, length).cast(pa.list_(pa.int64())), pa.array(times[often])],
                    ["words", "n"])
    packed = encoded.mapInArrow(count, "bucket bigint, codes binary, times binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(add_up, "words array<bigint>, n bigint")


def frequent_phrases(encoded: DataFrame, vocabulary: np.ndarray, n_words: int, least: int = LEAST,
                     longest: int = LONGEST) -> DataFrame:
    """All phrases of 2 to ``longest`` words that occur at least ``least``
    times in texts of about ``n_words`` words: words, n."""
    found = [extended_phrases(encoded, vocabulary, n_words, least).checkpoint()]
    for length in range(3, longest + 1):
        before = found[-1]
        tries = max(1, -(-before.count() // TRIE_PHRASES))

        def part(number: int) -> np.ndarray:
            own = before.where(F.pmod(F.xxhash64("words"), F.lit(tries)) == number).select("words").toArrow()["words"]
            hashes = own.combine_chunks().flatten().to_numpy().view(np.uint64)
            return np.searchsorted(vocabulary, hashes).astype(np.uint32).reshape(-1, length - 1)

        endings = reduce(lambda bits, number: phrase_filter(part(number), bits), range(tries), None)
        parts = [extended_phrases(encoded, vocabulary, n_words, least, DoubleArrayTrie(phrases, len(vocabulary)),
                                  endings).checkpoint() for phrases in map(part, range(tries)) if len(phrases)]
        if not parts:
            break
        found.append(reduce(DataFrame.union, parts))
    return reduce(DataFrame.union, found)


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, reported: int = REPORTED,
                 text: str = "text", language: str = "lang") -> DataFrame:
    """The phrases of each language that stand out most from chance.

    A phrase with count a is cut in two parts with counts l and r; among n words
    its score is the whole part of 1000 * a * n / (l * r), at the cut where that
    is least (the first of equals).  A phrase that only occurs inside one longer
    phrase is left out.  Returns lang, rank, phrase, a, l, r, n and score for the
    first ``reported`` by score, a and phrase.  Null texts read as empty, a null
    language as und; repeated rows count each time."""
    shared_root(documents.sparkSession)
    counts = word_counts(documents, text, language).checkpoint()
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    words = counts.where(F.col("n") >= least).withColumn("hash", word_hash("word", "lang"))
    # Eight bytes for each frequent word; 0 stands for breaks.
    hashes = words.select("hash").toArrow()["hash"].to_numpy().view(np.uint64)
    vocabulary = np.unique(np.append(hashes, np.uint64(0)))
    encoded = encode_texts(documents, vocabulary, text, language).checkpoint()
    n_words = words.agg(F.sum("n")).first()[0] or 0
    phrases = frequent_phrases(encoded, vocabulary, n_words, least, longest).checkpoint()
    sizes = phrases.union(words.select(F.array("hash"), "n"))

    size = F.size("words")
    cut = F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    parts = phrases.select("words", F.col("n").alias("a"), cut).select(
        "words", "a", "cut", F.slice("words", F.lit(1), F.col("cut")).alias("left"),
        F.slice("words", F.col("cut") + 1, size - F.col("cut")).alias("right"))
    parts = (parts.join(sizes.select(F.col("words").alias("left"), F.col("n").alias("l")), "left")
             .join(sizes.select(F.col("words").alias("right"), F.col("n").alias("r")), "right"))
    # A phrase is as frequent as a longer one only if it always lies in it.
    longer = phrases.where(size > 2).select("n", F.explode(F.array(
        F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1))).alias("words"))
    inside = longer.groupBy("words").agg(F.max("n").alias("a"))
    free = phrases.select("words", F.col("n").alias("a")).join(inside, ["words", "a"], "left_anti").select("words")

    named = free.select("words", F.posexplode("words").alias("place", "hash")).join(words, "hash").groupBy("words").agg(
        F.min("lang").alias("lang"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "word"))),
                                                              lambda item: item["word"]), " ").alias("phrase"))
    exact = "decimal(19,0)"
    score = F.expr(f"cast(1000 * cast(a as {exact}) * cast(total as decimal(15,0)) as decimal(38,0)) div "
                   f"(cast(l as {exact}) * cast(r as {exact}))")
    scored = parts.join(named, "words").join(F.broadcast(totals), "lang").withColumn("score", score)
    best = scored.groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("_best"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (best.select("lang", "phrase", "a", "_best.l", "_best.r", "n", "_best.score")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of all documents, per language."""
    return collocations(read_documents(spark, tables_dir))

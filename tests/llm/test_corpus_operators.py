"""Each corpus operator against a brute-force version, an exact round trip
or held-out accuracy, on rows that the tests make up."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyframe.llm import (language, lattice, lexical_search, order_minhash, packing, phrases, piece_codec, quality,
                            repeats, sharding, simhash, toxicity, url_filter)
from tallyframe.llm.byte_pairs import byte_encoder
from tallyframe.llm.deep_shallow import sort_suffixes
from tallyframe.llm.word_cache import PieceIds

TOKENIZERS = os.environ.get("TOKENIZER_DIR")
with_tokenizers = pytest.mark.skipif(not TOKENIZERS, reason="TOKENIZER_DIR is not set")


def odd_texts(seed):
    """Made-up texts of odd characters, blanks and special tokens."""
    draw = random.Random(seed)
    parts = ["a", "the", "ing", " ", "   ", "\n", "\t", "é", "漢", "🎉", "▁", "<s>", "\0", "aaaa", "==", "\xa0", "12",
             "<|endoftext|>", "'s", "\u3000"]
    return ["".join(draw.choices(parts, k=draw.randint(0, 14))) for _ in range(1500)]


def distinct_texts(df):
    return {row.doc_id: row.text or "" for row in df.collect()}


def test_fill_window_comes_as_close_as_any_choice():
    draw = random.Random(3)
    for _ in range(200):
        capacity = draw.randint(5, 40)
        lengths = [draw.randint(1, capacity) for _ in range(draw.randint(1, 8))]
        counts = {n: lengths.count(n) for n in lengths}
        taken = packing.fill_window(counts, capacity)
        longest = max(lengths)
        rest = list(lengths)
        rest.remove(longest)
        sums = {longest + sum(c) for k in range(len(rest) + 1) for c in itertools.combinations(rest, k)}
        assert sum(n * times for n, times in taken.items()) == max(s for s in sums if s <= capacity)
        assert all(times <= counts[n] for n, times in taken.items())


@with_tokenizers
def test_packing_places_every_token_once(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(TOKENIZERS, "byte_bpe_50k.json"))
    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    pieces = packing.token_pieces(odd_documents, file, capacity=64)
    rows = packing.pack_pieces(pieces, capacity=64).collect()
    texts, found = distinct_texts(odd_documents), {}
    for row in rows:
        found.setdefault(row.doc_id, {})[row.start] = np.frombuffer(row.ids, "<u4").tolist()
    for key, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [packing.END_ID]
        assert [i for start in sorted(found[key]) for i in found[key][start]] == ids
    windows = {}
    for row in rows:
        windows.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for own in windows.values():
        ends = np.cumsum([length for _, length in sorted(own)])
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert packing.pack_pieces(packing.token_pieces(no_documents, file)).count() == 0


@with_tokenizers
def test_byte_pairs_match_the_library():
    from tokenizers import Tokenizer

    file = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as lines:
        definition = lines.read()
    library, known = Tokenizer.from_str(definition), PieceIds(byte_encoder(definition), most=300)
    texts = [*odd_texts(6), "a" + " " * 120_000 + "b" + "\n" * 60_000, "long" * 20_000]
    for at in range(0, len(texts), 100):
        part = texts[at:at + 100]
        ids, ends = known.encode_texts(part)
        for text, start, end in zip(part, [0, *ends], ends):
            assert ids[start:end].tolist() == library.encode(text, add_special_tokens=False).ids


def test_quality_ledger_and_ablation(spark, odd_documents):
    text = "a b c a b c\n\nsame line\nsame line\n#x"
    df = spark.createDataFrame([(1, text, "old"), (2, None, "old")], "doc_id long, text string, quality string")
    first, second = quality.quality_ledger(df).orderBy("doc_id").collect()
    assert first.quality[:7] == (11, 24, 1, 4, 1, 6, 0)
    assert second.quality[:7] == (0,) * 7
    ledger = quality.quality_ledger(odd_documents)
    failed = [row.quality.failed for row in ledger.collect()]
    for row in quality.rule_ablation(ledger, "full-1").collect():
        bit = 1 << list(quality.RULES).index(row.rule)
        assert (row.n_failed, row.n_failed_alone) == (sum(f & bit > 0 for f in failed), sum(f == bit for f in failed))


def brute_repeats(texts):
    seen, result = set(), {}
    for key in sorted(texts):
        raw = texts[key].encode()
        gone = np.zeros(len(raw), bool)
        for start in range(len(raw) - 99):
            if raw[start:start + 100] in seen:
                gone[start:start + 100] = True
            seen.add(raw[start:start + 100])
        result[key] = bytes(np.frombuffer(raw, np.uint8)[~gone])
    return result


@pytest.mark.parametrize("common_rows", [15, 2])
def test_repeats_match_brute_force(odd_documents, no_documents, monkeypatch, common_rows):
    # With 2, passages count as common, and take the other way.
    monkeypatch.setattr(repeats, "COMMON_ROWS", common_rows)
    rows = repeats.remove_repeats(odd_documents).collect()
    expected = brute_repeats(distinct_texts(odd_documents))
    assert len(rows) == odd_documents.count()
    assert {row.doc_id: bytes(row.repeats.kept) for row in rows} == expected
    assert repeats.remove_repeats(no_documents).count() == 0


def assert_like_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeats.remove_repeats(df).collect()
    expected = brute_repeats({-1 if key is None else key: text for key, text in rows})
    assert len(found) == len(rows)
    assert all(bytes(row.repeats.kept) == expected[-1 if row.doc_id is None else row.doc_id] for row in found)


def test_a_repeated_row_keeps_text_found_nowhere_else(spark):
    from tests.llm.conftest import prose

    own, lone = prose(20, 80), prose(21, 80)
    part = prose(22, 30) + own[50:300] + prose(23, 30)
    assert_like_brute_force(spark, [(1, own), (1, own), (None, lone), (None, lone), (2, part), (2, part), (3, own)])


def test_text_around_nul_bytes_is_kept(spark):
    from tests.llm.conftest import prose

    # Made-up padding, as damaged files have it.
    rows = [(i, prose(30 + i, 40) + "\0" * size + prose(40 + i, 40)) for i, size in enumerate((32, 32, 45, 300))]
    assert_like_brute_force(spark, rows)


def test_a_widespread_passage_is_dealt_out(spark, monkeypatch):
    from tests.llm.conftest import prose

    compare, shared = repeats._compare, prose(60, 40)
    rows = [(i, prose(70 + i, 30) + shared + prose(90 + i, 30)) for i in range(12)]

    def watched(batches):
        batches, strings = list(batches), {}
        for row in (row for batch in batches for row in batch.to_pylist() if row["window"] is not None):
            strings[row["key"]] = strings.get(row["key"], 0) + row["stop"] - row["start"]
        assert max(strings.values(), default=0) <= len(rows)
        yield from compare(iter(batches))

    monkeypatch.setattr(repeats, "MOST_RUNS", 1, raising=False)
    monkeypatch.setattr(repeats, "_compare", watched)
    assert_like_brute_force(spark, rows)


def test_suffixes_are_sorted_and_grouped():
    draw = random.Random(1)
    for depth in (1, 8, 41, 100):
        text = ("".join(draw.choices("ab", k=30)) * 8).encode() + b"z" * depth
        starts = np.arange(len(text) - depth)
        order, group = sort_suffixes(np.frombuffer(text, np.uint8), starts, depth)
        strings = [text[s:s + depth] for s in order]
        assert strings == sorted(strings)
        assert all((a == b) == (g == h) for a, b, g, h in zip(strings, strings[1:], group, group[1:]))


def test_language_of_held_out_texts(spark, no_documents):
    # Made-up languages: each has its own syllables.
    sounds = {"aa": ["ka", "ki", "ko"], "bb": ["sch", "ung", "ein"], "cc": ["ción", "el", "os"]}
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices(sounds[lang], k=3)) for _ in range(30)), lang)
            for i in range(90) for lang in [sorted(sounds)[i % 3]]]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_languages(df.where("doc_id < 60"))
    got = language.identify_language(df.where("doc_id >= 60"), model).collect()
    assert all(row.language.lang == row.lang and 0 <= row.language.score <= 1 for row in got)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {row.language.lang for row in language.identify_language(odd, model).collect()} == {"und"}
    empty = language.train_languages(no_documents)
    assert {row.language.lang for row in language.identify_language(df, empty).collect()} == {"und"}
    for classes in (2, 5, 9):
        code = language.codewords(classes)
        assert len({tuple(row) for row in code.tolist()}) == classes


def test_order_minhash_follows_edits(spark, odd_documents):
    from tests.llm.conftest import prose

    text = prose(9, 400)
    words = text.split()
    moved = " ".join(words[200:] + words[:200])
    rows = [(text, text), (text, " ".join(words[:380])), (text, " ".join(words[:200])), (text, prose(10, 400)),
            (text, moved), (None, "")]
    df = spark.createDataFrame(rows, "text string, other string")
    marked = order_minhash.with_order_minhash(order_minhash.with_order_minhash(df), "other", "other_mark")
    near = [row[0] for row in marked.select(order_minhash.likeness("fingerprint", "other_mark")).collect()]
    assert near[0] == near[5] == 1 and 1 > near[1] > near[2] > near[3] and near[4] < near[1]
    assert order_minhash.with_order_minhash(odd_documents).where("length(fingerprint) = 256").count() == 15


def test_url_rules_match_plain_comparison(spark):
    rules = [("allow", "com/"), ("block", "Bad.com/x/"), ("allow", "www.bad.com/x/y"), ("block", "net/")]
    urls = ["http://bad.com/x/1", "https://WWW.bad.com/x/yes?q", "http://notbad.com/x/", "http://a.net", "x.net/", None,
            "http://a.net/#", "ftp://bad.com/x", "http://bad.com/X/", ""]
    df = spark.createDataFrame([(url, "old") for url in urls], "url string, rule string")
    for row in url_filter.judge_urls(df, rules).collect():
        fits = [(len(r), r, v) for v, r in ((v, r.lower() if r[0] == "B" else r) for v, r in rules)
                for host, _, path in [r.partition("/")]
                if row.host and ("." + row.host).endswith("." + host) and row.path.startswith("/" + path)]
        assert (row.rule, row.verdict) == (max(fits)[1:] if fits else (None, "allow"))


def test_shards_keep_their_limit(spark, odd_documents, no_documents):
    df = spark.range(3000).select(F.when(F.col("id") < 1000, 7).otherwise(F.col("id")).alias("doc_id"),
                                  F.col("id").alias("other"), F.lit("x" * 50).alias("text"))
    rows = sharding.assign_shards(df, limit=2000).collect()
    sizes = {}
    for row in rows:
        sizes[row.shard_id] = sizes.get(row.shard_id, 0) + 50
        assert row.shard_bytes <= 2000
    assert len(rows) == 3000 and all(sizes[row.shard_id] == row.shard_bytes for row in rows)
    equal = spark.range(3000).select(F.lit(1).alias("doc_id"), F.lit("x" * 50).alias("text"), F.lit("own").alias("_hash"))
    rows = sharding.assign_shards(equal.union(equal.limit(7).withColumn("doc_id", F.lit(2))), limit=2000).collect()
    sizes = Counter(row.shard_id for row in rows)
    assert len(rows) == 3007 and {row._hash for row in rows} == {"own"}
    assert all(50 * sizes[row.shard_id] == row.shard_bytes <= 2000 for row in rows)
    assert sharding.assign_shards(odd_documents).count() == 15
    assert sharding.assign_shards(no_documents).count() == 0


def test_written_shards_hold_whole_rows(spark, no_documents, tmp_path):
    # One key and one length: only the texts tell these rows apart.
    rows = [(7, f"{i:050d}", "xx") for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    df.write.parquet(f"{tmp_path}/documents.parquet")
    written = sharding.write_shards(df, limit=2000, output_root=f"{tmp_path}/out")
    assert sorted(map(tuple, written.select(df.columns).collect())) == rows
    sizes = written.groupBy("shard_id", "shard_bytes").agg(F.sum("n_bytes").alias("own")).collect()
    assert len(sizes) > 8 and all(row.own == row.shard_bytes <= 2000 for row in sizes)
    assert sharding.document_shards(spark, str(tmp_path)).agg(F.sum("n_bytes")).first()[0] == 300 * 60
    assert sharding.write_shards(no_documents, output_root=f"{tmp_path}/out").count() == 0


def test_near_duplicates_match_all_pairs(spark, odd_documents, no_documents):
    draw = random.Random(4)
    values = [draw.getrandbits(64) for _ in range(150)]
    values += [v ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 6))) for v in values for _ in range(2)]
    # A dense group, larger than what is compared pair by pair.
    values += [values[0] ^ (1 << a) ^ (1 << b) for a, b in itertools.combinations(range(20), 2)]
    df = spark.createDataFrame([(v - (v >> 63 << 64),) for v in set(values)], "fingerprint long")
    links = simhash.near_fingerprints(df)
    roots = {r.node: r.root for r in simhash.smallest_reachable(links).collect()}
    nodes = np.array([r[0] for r in df.collect()])
    label = np.arange(len(nodes))
    for i, v in enumerate(nodes):
        for j in np.flatnonzero(np.bitwise_count((nodes ^ v).view(np.uint64)) <= 4):
            label[label == label[j]] = label[i]
    ours = [roots.get(int(v), int(v)) for v in nodes]
    assert len(set(ours)) == len(set(label.tolist())) == len(set(zip(ours, label.tolist())))
    assert simhash.fingerprints_of(["Ab c"])[0] == xxhash.xxh64_intdigest(b"ab c", 42)
    groups = {row.doc_id: row.component_id for row in simhash.near_duplicate_groups(odd_documents).collect()}
    assert groups[1] == 0 and groups[3] == groups[4] == groups[5] == 3
    assert simhash.near_duplicate_groups(no_documents).count() == 0


def test_one_document_stays_of_every_group(spark, no_documents):
    from tests.llm.conftest import prose

    a, b, c, d = (prose(50 + i, 60) for i in range(4))
    rows = [(5, a, "x"), (5, a, "x"), (5, a, "y"), (7, a, "x"), (None, a, "x"), (None, b, "x"), (None, b, "x"),
            (None, c, "x"), (None, c, None), (9, d, "x"), (None, None, "x"), (None, None, "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = simhash.one_per_group(spark, df, "")
    assert kept.columns == df.columns
    found = [(row.doc_id, row.text) for row in kept.collect()]
    assert len(found) == 5 and set(found) == {(5, a), (None, b), (None, c), (9, d), (None, None)}
    assert simhash.one_per_group(spark, no_documents, "").count() == 0


def test_toxicity_on_held_out_texts(spark, odd_documents, no_documents):
    from tests.llm.conftest import prose

    # Made-up insults stand in for toxic words.
    rows = [(i, prose(i, 40) + (" zzgrub you zzgrub" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df, df.where("doc_id < 400").select("doc_id", "toxic"))
    held = toxicity.score_toxicity(df.where("doc_id >= 400"), model).collect()
    assert all((row.score >= toxicity.THRESHOLD) == bool(row.toxic) for row in held)
    assert all(0 <= row.score <= 1 for row in toxicity.score_toxicity(odd_documents, model).collect())
    assert toxicity.score_toxicity(df, toxicity.train_toxicity(df, df.limit(0))).agg(F.max("score")).first()[0] < 0.01
    assert toxicity.score_toxicity(no_documents, model).count() == 0


@with_tokenizers
def test_pieces_match_the_library(spark, odd_documents, no_documents):
    import sentencepiece

    file = os.path.join(TOKENIZERS, "piece_bpe_32k.model")
    library, vocabulary = sentencepiece.SentencePieceProcessor(model_file=file), piece_codec.load_vocabulary(file)
    texts = odd_texts(5)
    # So few kept pieces that most are forgotten again.
    ids, ends = PieceIds(piece_codec.PieceMerger(vocabulary).encode, most=300).encode_texts(texts, " ")
    for text, start, end in zip(texts, [0, *ends], ends):
        assert ids[start:end].tolist() == library.encode(text)
    rows = piece_codec.decode_pieces(piece_codec.encode_pieces(odd_documents, vocabulary), vocabulary).collect()
    for row in rows:
        assert row.ids == library.encode(row.text or "") and row.decoded == library.decode(row.ids)
    assert piece_codec.encode_pieces(no_documents, vocabulary).count() == 0


def made_up_vectors():
    """Pairs at a known cosine, exact copies, a tight and a loose group."""
    draw, rows = np.random.default_rng(1), []
    for cosine in (0.9301, 0.95, 0.97, 0.99):
        for _ in range(50):
            a, b = np.linalg.qr(draw.normal(size=(24, 2)))[0].T
            rows += [a, 3 * (cosine * a + (1 - cosine ** 2) ** 0.5 * b)]
    for wide in (0, 0.02, 0.07):
        rows += [rows[0] + wide * draw.normal(size=24) for _ in range(150)]
    return np.array(rows)


def test_embedding_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(lattice, "BLOCK_ROWS", 60)
    vectors = made_up_vectors()
    odd = [(9000, None, 0), (9001, [0.0] * 24, 0), (9002, [float("nan")] * 24, 0), (9003, [None] * 24, 0),
           (9004, [1.0], 0), (9005, vectors[0].tolist(), None), (9006, [], 0), (9007, vectors[0].tolist(), 1)]
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)] + odd,
                               "vec_id long, embedding array<double>, label int")
    rows = {row.vec_id: row for row in lattice.near_embeddings(df).collect()}
    assert len(rows) == len(vectors) + len(odd)
    assert all(tuple(rows[key]) == (key, 0, key, True) for key, _, _ in odd)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    found = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (found <= true).all() and found.sum() >= 0.95 * true.sum()
    assert found[:400].sum() >= 0.9 * true[:400].sum()
    groups = {}
    for row in rows.values():
        groups.setdefault(row.component_id, []).append(row)
        assert row.kept == (row.vec_id == row.component_id)
    assert all(min(row.vec_id for row in own) == key for key, own in groups.items())
    assert lattice.near_embeddings(df.limit(0)).count() == 0


@pytest.mark.parametrize("compared_rows", [10_000, 150])
def test_no_embedding_link_is_left_out(spark, monkeypatch, compared_rows):
    monkeypatch.setattr(lattice, "COMPARED_ROWS", compared_rows)
    vectors = made_up_vectors()[:450]
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                               "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.93
    reached = near
    while (reached @ near != reached).any():
        reached = reached @ near
    expected = [(i, int(near[i].sum()) - 1, int(reached[i].argmax())) for i in range(len(vectors))]
    found = lattice.near_embeddings(df).select("vec_id", "n_links", "component_id").collect()
    assert sorted(map(tuple, found)) == expected


def test_lattice_points_are_the_nearest():
    steps = lattice.minimal_vectors()
    x = np.random.default_rng(2).normal(size=(500, 8)) * 3
    point = lattice.nearest_lattice_point(x)
    assert len(steps) == 240 and np.allclose((steps ** 2).sum(axis=1), 2)
    assert (np.allclose(2 * point, np.rint(2 * point)) and (point.sum(axis=1) % 2 == 0).all())
    best = ((x - point) ** 2).sum(axis=1)
    assert (((x[:, None] - point[:, None] - steps) ** 2).sum(axis=2).min(axis=1) >= best - 1e-9).all()


def brute_collocations(rows, least):
    """Counts every phrase of every text in plain Python."""
    found, texts = [], {}
    for text, language in rows:
        texts.setdefault(language or "und", []).append(text or "")
    for language, own in texts.items():
        counts, total = Counter(), 0
        for text in own:
            lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            for piece in re.split(r"[.,;:!?\n-\r]", lower):
                words = tuple(re.findall(r"[^ \t]+", piece))
                total += len(words)
                counts.update(words[i:i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
        frequent = {phrase: n for phrase, n in counts.items() if len(phrase) > 1 and n >= least}
        inside = {phrase[i:j] for phrase, n in frequent.items() for i in range(len(phrase))
                  for j in range(i + 2, len(phrase) + 1) if j - i < len(phrase) and n >= frequent[phrase[i:j]]}
        scored = []
        for phrase in frequent.keys() - inside:
            a = frequent[phrase]
            score, cut = min((1000 * a * total // (counts[phrase[:k]] * counts[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            scored.append((-score, -a, " ".join(phrase).encode(), counts[phrase[:cut]], counts[phrase[cut:]]))
        found += [(language, rank, phrase.decode(), -a, left, right, total, -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(scored), 1)]
    return sorted(found)


@pytest.mark.parametrize("trie_phrases", [1_000_000, 20])
def test_collocations_match_brute_force(spark, odd_documents, monkeypatch, trie_phrases):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", trie_phrases)
    draw = random.Random(8)
    words = ["New", "york", "city", "de", "la", "os", "x.y", "é", "a\tb", "漢\xa0字", "end!\n", "en", "es", "w" * 70]
    rows = [(" ".join(draw.choices(words, [9, 8, 7, 6, 5, 4, 3, 2, 2, 2, 2, 2, 2, 1], k=draw.randint(0, 80))),
             draw.choice(["en", "es", None])) for _ in range(200)]
    rows += [("one two three four five six " * 3, "en")] * 10 + [(None, "en"), (" ", None), ("...", "xx")]
    df = spark.createDataFrame([(*row, "x") for row in rows], "text string, lang string, word string")
    assert sorted(map(tuple, phrases.collocations(df, least=15).collect())) == brute_collocations(rows, 15)
    assert phrases.collocations(odd_documents.limit(0)).count() == 0


def brute_ranking(documents, items):
    """Scores every document for every item in plain Python."""
    counts = {key: Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", "".join(
        c.lower() if "A" <= c <= "Z" else c for c in text or ""))) for key, text in [*documents, *items]}
    held = {key: counts[key] for key, _ in documents if counts[key]}
    total, length = len(held), sum(map(Counter.total, held.values()))
    holders = Counter(term for terms in held.values() for term in terms)
    rows = []
    for item, _ in items:
        scored = []
        for key, terms in held.items():
            m = 75 + 25 * terms.total() * total // length
            score = sum(times * math.floor(1000 * math.log((2 * total + 2) / (2 * holders[term] + 1)))
                        * (10 ** 9 * terms[term] // (1000 * terms[term] + 12 * m))
                        for term, times in counts[item].items() if terms[term])
            scored.append((-score, key))
        rows += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:20], 1) if score]
    return sorted(rows)


def test_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_ROWS", 50)
    draw = random.Random(9)
    words = [f"w{i}" for i in range(150)] + ["É", "x-y", "THE", "a_b", "漢\xa0字", "7"] * 4
    documents = [(i, " ".join(draw.choices(words, k=draw.randint(0, 60)))) for i in range(600)]
    documents += [(i + 600, documents[0][1]) for i in range(40)] + [(700, None), (701, "..."), (702, "the " * 5000)]
    items = [(-1 - i, " ".join(draw.choices(words, k=n))) for i, n in enumerate([3, 0, 1, 30, 90, 10, 20, 5, 8, 2])]
    items += [(-20, None), (-21, documents[0][1]), (-22, "unseen words")]
    df = spark.createDataFrame([(*row, 1) for row in documents], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = sorted(map(tuple, lexical_search.rank_documents(df, asked).collect()))
    assert found == brute_ranking(documents, items)
    assert lexical_search.rank_documents(df.limit(0), asked).count() == 0
    assert lexical_search.rank_documents(df, asked.limit(0)).count() == 0


def test_tries_hold_many_large_families():
    draw, n_words = np.random.default_rng(4), 50_000
    followers = [draw.choice(np.arange(1, n_words), 300, replace=False) for _ in range(300)]
    pairs = np.array([(first, word) for first, own in enumerate(followers, 1) for word in own], np.uint32)
    trie = phrases.DoubleArrayTrie(draw.permutation(pairs), n_words)
    assert len(trie.base) < 40 * len(pairs)
    words = np.concatenate([pairs.ravel(), draw.integers(0, n_words, 100_000).astype(np.uint32)])
    at, numbers = trie.accepted(words)
    assert (trie.phrases[numbers] == np.column_stack([words[at], words[at + 1]])).all()
    known = set(map(tuple, pairs.tolist()))
    assert at.tolist() == [i for i, pair in enumerate(zip(words[:-1].tolist(), words[1:].tolist())) if pair in known]

"""Near-duplicate texts by SimHash fingerprints of 64 bits.

Two fingerprints that differ in at most ``distance`` bits share at least
8 - ``distance`` of their eight bytes.  An inverted index lists fingerprints
under the values they have at combinations of byte positions, one fewer than
that, chosen so that every such pair meets at least once.  Pairs that meet
are counted by the positional bytes they share; those that reach the
guaranteed number are verified bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import smallest_reachable
from tallyframe.llm.texts import read_documents, text_slices, whole_groups
from tallyframe.session import shared_root

SHINGLE_WORDS, DISTANCE, SEED = 4, 4, 42
FEW = 64


def fingerprints_of(texts: list[str], shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Fingerprints of texts as unsigned numbers.  A-Z count as a-z.  A text
    with fewer words than a shingle is one shingle; one without words has
    fingerprint 0."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").lower().split()
        joined = b" ".join(words)
        ends = np.cumsum([len(word) + 1 for word in words]) - 1 if words else np.empty(0, int)
        starts = np.append(0, ends[:-1] + 1) if words else ends
        last = max(1, len(words) - shingle_words + 1) if words else 0
        stops = ends[min(shingle_words, len(words)) - 1:] if words else ends
        hashes += [digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), stops.tolist())]
        counts.append(last)
    count = np.array(counts, np.int64)
    octets = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    owner = np.repeat(np.arange(len(texts)), count) * 256
    bits = (np.arange(256)[:, None] >> np.arange(8)) & 1
    result = np.zeros(len(texts), np.uint64)
    for place in range(8):
        seen = np.bincount(owner + octets[:, place], minlength=256 * len(texts)).reshape(-1, 256) @ bits
        value = ((2 * seen > count[:, None]) << np.arange(8)).sum(axis=1).astype(np.uint64)
        result |= value << np.uint64(8 * place)
    return result


def with_fingerprint(documents: DataFrame, text: str = "text", output: str = "fingerprint",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add the fingerprint of whole texts as a long with the same 64 bits.
    Null reads as empty.  A column already named ``output`` is replaced."""
    def compute(texts: pa.Array) -> pa.Array:
        parts = [fingerprints_of(part, shingle_words) for part in text_slices(texts)]
        return pa.array(np.concatenate(parts).view(np.int64) if parts else [], pa.int64())
    return documents.withColumn(output, F.arrow_udf(compute, "bigint")(text))


def _near(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """True where fingerprints share enough positional bytes and then differ
    in few enough bits."""
    differ = a ^ b
    shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
    near = shared >= 8 - distance
    near[near] = np.bitwise_count(differ[near]) <= distance
    return near


def _spanning_links(members: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect exactly what all near pairs among ``members``
    connect.  The reached members are compared with those not reached yet, so
    a dense group costs little more than its size."""
    links, left = [], members
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            node, frontier = frontier[0], frontier[1:]
            near = _near(np.full(len(left), node), left, distance)
            if near.any():
                found = left[near]
                links.append((np.full(len(found), node), found))
                frontier, left = np.concatenate([frontier, found]), left[~near]
    return links


def _links_in_lists(distance: int):
    """Near pairs within the lists of the index, which arrive sorted."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, values in whole_groups(batches):
            values = values.view(np.uint64)
            starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            sizes = np.diff(np.append(starts, len(keys)))
            found = [link for start, size in zip(starts[sizes > FEW], sizes[sizes > FEW])
                     for link in _spanning_links(values[start:start + size], distance)]
            few = np.repeat(sizes <= FEW, sizes)
            keys, values = keys[few], values[few]
            for step in range(1, min(FEW, len(keys))):
                same = np.flatnonzero(keys[step:] == keys[:-step])
                if not len(same):
                    break
                near = same[_near(values[same], values[same + step], distance)]
                found.append((values[near], values[near + step]))
            u, v = (np.concatenate([np.empty(0, np.uint64), *side]) for side in (zip(*found) if found else ((), ())))
            yield pa.RecordBatch.from_arrays([pa.array(u.view(np.int64)), pa.array(v.view(np.int64))], ["u", "v"])
    return links


def near_fingerprints(fingerprints: DataFrame, distance: int = DISTANCE, column: str = "fingerprint") -> DataFrame:
    """Links (u, v) that connect exactly the distinct fingerprints connected
    by pairs at most ``distance`` (0 to 6) bits apart."""
    if not 0 <= distance <= 6:
        raise ValueError("distance must lie between 0 and 6")
    shared = 8 - distance
    # One position is left out and one fewer match asked for: of the other
    # seven bytes, a near pair still shares that many.
    places = list(combinations(range(7), shared - 1))
    value = F.col(column)
    octet = [F.shiftrightunsigned(value, 8 * place).bitwiseAND(F.lit(255)) for place in range(7)]
    keys = []
    for number, chosen in enumerate(places):
        key = F.lit(number).cast("bigint")
        for place in chosen:
            key = key * 256 + octet[place] if shared <= 7 else F.xxhash64(key, octet[place])
        keys.append(key)
    index = fingerprints.select(F.explode(F.array(*keys)).alias("key"), column)
    dealt = index.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(_links_in_lists(distance), "u bigint, v bigint")


def near_duplicate_groups(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          distance: int = DISTANCE, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most
    ``distance`` bits.

    Returns ``key``, fingerprint (long) and component_id, the smallest key of
    the group; rows that repeat stay.  Null keys are ignored as component
    ids unless the group has no other.  Texts with one fingerprint count as
    one node, so groups of exact copies cost no more than their rows."""
    shared_root(documents.sparkSession)
    found = with_fingerprint(documents.select(key, text), text, "fingerprint", shingle_words).select(
        key, "fingerprint").checkpoint()
    nodes = found.groupBy("fingerprint").agg(F.min(key).alias("_least")).checkpoint()
    roots = smallest_reachable(near_fingerprints(nodes, distance))
    placed = (nodes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = placed.groupBy("root").agg(F.min("_least").alias("component_id"))
    classes = placed.join(smallest, "root").select("fingerprint", "component_id")
    return found.join(classes, "fingerprint").select(key, "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, the fingerprint as 16
    hexadecimal digits, component_id."""
    groups = near_duplicate_groups(read_documents(spark, tables_dir))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(spark: SparkSession, documents: DataFrame, tables_dir: str) -> DataFrame:
    """One document of every near-duplicate group: that with the smallest
    doc_id, or one without if the group has no other; columns stay as they
    are.  Among rows with that doc_id, a hash of the row decides."""
    columns = [F.col(f"`{c}`") for c in documents.columns]
    # The hash passes over nulls, so where they stand is hashed as well.
    content = F.xxhash64(*columns, *[column.isNull() for column in columns])
    rows = documents.withColumn("_row", F.struct(F.col("doc_id").isNull(), "doc_id", content))
    others = near_duplicate_groups(rows, "_row").where("_row != component_id").select("_row").distinct()
    # Equal rows are dropped where they are read, before they come together.
    return rows.dropDuplicates(["_row"]).join(others, "_row", "left_anti").select(columns)

"""Near-duplicate embeddings by lattice hashing.

Several random rotations turn each vector, 32 of its coordinates are taken in
four blocks of eight, and each block is decoded to the nearest point of the E8
lattice.  A vector lies in the cell of its four points, and also in the
neighbouring cells that it comes closest to.  Vectors that share a cell are
verified by their cosine.

Cells may part two vectors that are close enough.  So the groups found this way
are then compared with each other, in blocks of bounded size, and joined where
any of their vectors link.  That takes time with the square of the distinct
vectors of a label, but no more memory.

A cell is never compared pair by pair.  Its members are verified against a
few of them, which is enough to connect groups; links are then counted within
each group.  Members within half the allowed angle of the group's centre are
all linked to each other, so only the others are compared with the rest, in
blocks.  A group of copies therefore costs no more than its rows.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.components import smallest_reachable
from tallyframe.llm.texts import read_documents, whole_groups
from tallyframe.session import shared_root

COSINE = 0.93
TABLES, BLOCKS, NEIGHBOURS, SCALE = 6, 4, 4, 0.42
ANCHORS = 8
BLOCK_ROWS = 4000
COMPARED_ROWS, COMPARED_AT_ONCE = 10_000, 500


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of the E8 lattice: two entries of 1 or -1, or
    all entries a half with an even number of signs."""
    pairs = [np.eye(8)[i] * s + np.eye(8)[j] * t
             for i, j in itertools.combinations(range(8), 2) for s in (1, -1) for t in (1, -1)]
    halves = [np.array(signs) / 2 for signs in itertools.product((1, -1), repeat=8) if np.prod(signs) > 0]
    return np.array(pairs + halves)


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-number points whose entries add up to an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    off = x[odd] - point[odd]
    worst = np.abs(off).argmax(axis=1)
    point[odd, worst] += np.where(off[np.arange(len(odd)), worst] < 0, -1, 1)
    return point


def nearest_lattice_point(x: np.ndarray) -> np.ndarray:
    """The E8 lattice point nearest to every row of eight numbers."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(unit: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """Hashes of the cells that hold each unit vector: per table its own cell
    and the nearest neighbouring ones."""
    width, steps = max(unit.shape[1], 8 * BLOCKS), minimal_vectors()
    draw = np.random.default_rng(8)
    factors = draw.integers(1 << 62, size=(tables, BLOCKS, 8)) * 2 + 1
    found = []
    for table in range(tables):
        turn = np.linalg.qr(draw.normal(size=(width, width)))[0][:unit.shape[1], :8 * BLOCKS]
        turned = (unit @ turn * (SCALE * width ** 0.5)).reshape(-1, 8)
        point = nearest_lattice_point(turned)
        own = ((2 * point).astype(np.int64).reshape(-1, BLOCKS, 8) * factors[table]).sum(axis=(1, 2)) + table
        # The distance to a neighbour falls as the offset leans towards it.
        lean = ((turned - point) @ steps.T).reshape(len(unit), -1)
        best = np.argpartition(-lean, NEIGHBOURS, axis=1)[:, :NEIGHBOURS]
        moves = np.einsum("nki,nki->nk", (2 * steps[best % 240]).astype(np.int64), factors[table][best // 240])
        found += [own[:, None], own[:, None] + moves]
    return np.concatenate(found, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Unit vectors, in double precision, of lists of equal length."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _cells(vectors: pa.Array) -> pa.Array:
    lengths = np.asarray(pc.list_value_length(vectors))
    cells = np.empty((len(vectors), TABLES * (1 + NEIGHBOURS)), np.int64)
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        for at in range(0, len(rows), 1000):
            part = rows[at:at + 1000]
            cells[part] = lattice_cells(_matrix(vectors.take(pa.array(part))))
    return pa.FixedSizeListArray.from_arrays(pa.array(cells.ravel()), cells.shape[1]).cast(pa.list_(pa.int64()))


def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    if not len(left):
        return pa.array([], pa.float64())
    return pa.array(np.einsum("ij,ij->i", _matrix(left), _matrix(right)))


def _compare_blocks(least: float):
    """Pairs of groups with a link between the two parts of a block, or within
    the only one.  Rows come sorted by block."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, part, root, vectors in whole_groups(batches):
            ends = np.flatnonzero(np.append(block[1:] != block[:-1], True)) + 1
            for start, end in zip(np.append(0, ends[:-1]), ends):
                unit, groups = _matrix(pa.array(vectors[start:end])), root[start:end]
                first = part[start:end] == part[start:end].min()
                own, others = np.flatnonzero(first), np.flatnonzero(~first if not first.all() else first)
                theirs = unit[others].T
                for at in range(0, len(own), COMPARED_AT_ONCE):
                    mine = own[at:at + COMPARED_AT_ONCE]
                    near = unit[mine] @ theirs >= least
                    near &= groups[mine][:, None] != groups[others]
                    left, right = np.nonzero(near)
                    if len(left):
                        pairs = np.unique(np.column_stack([groups[mine[left]], groups[others[right]]]), axis=0)
                        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["u", "v"])
    return compare


def links_between_groups(members: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Pairs of groups, u and v, of which any two vectors of equal label and
    length link.  ``members`` has root, _label and vector.  Copies within a
    group are compared once."""
    kind = ["_label", "_length"]
    members = members.select("root", "_label", F.size("vector").alias("_length"), "vector").distinct().checkpoint()
    sizes = members.groupBy(kind).agg(F.ceil(F.count("*") / COMPARED_ROWS).alias("_parts"))
    # Every pair of parts meets in one block.
    dealt = members.join(sizes, kind).withColumn("_part", F.pmod(F.xxhash64("root", "vector"), "_parts"))
    blocks = dealt.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_parts") - 1))).select(
        F.xxhash64(*kind, F.least("_part", "_other"), F.greatest("_part", "_other")).alias("_block"),
        "_part", "root", "vector")
    return blocks.repartition("_block").sortWithinPartitions("_block").mapInArrow(
        _compare_blocks(cosine), "u bigint, v bigint").distinct()


def _count_in_blocks(least: float):
    """Links of the rows of each block with its fringe.  Rows come sorted by
    block: role 0 for the block's own members, 1 for fringe vectors that
    visit it.  Own core members aren't counted with each other."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, row, fringe, visits, vectors in whole_groups(batches):
            ends = np.flatnonzero(np.append(block[1:] != block[:-1], True)) + 1
            ids, counts = [], []
            for start, end in zip(np.append(0, ends[:-1]), ends):
                own = np.flatnonzero(~visits[start:end]) + start
                guests = np.flatnonzero(visits[start:end]) + start
                members = _matrix(pa.array(vectors[own])) if len(own) else None
                for at in range(0, len(guests) if len(own) else 0, BLOCK_ROWS):
                    part = guests[at:at + BLOCK_ROWS]
                    near = members @ _matrix(pa.array(vectors[part])).T >= least
                    near &= row[own][:, None] != row[part]
                    # A fringe vector visits all members and counts its links
                    # as a guest; core members count theirs with the fringe.
                    ids += [row[own][~fringe[own]], row[part]]
                    counts += [near[~fringe[own]].sum(axis=1), near.sum(axis=0)]
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(ids)), pa.array(np.concatenate(counts).astype(np.int64))], ["_row", "_n"])
    return count


def count_links(members: DataFrame, cosine: float = COSINE) -> DataFrame:
    """The number of links of every row within its group.  ``members`` has
    _row, root and vector; returns _row and n_links."""
    centre = members.groupBy("root").agg(
        vector_to_array(Summarizer.mean(array_to_vector(F.col("vector").cast("array<double>")))).alias("_centre"),
        F.count("*").alias("_size"))
    half_angle = float(np.cos(np.arccos(cosine) / 2)) + 1e-9
    like_centre = F.arrow_udf(_cosine, "double")(F.col("vector").cast("array<double>"), "_centre")
    placed = members.join(centre, "root").select(
        "_row", "root", "vector", (like_centre < half_angle).alias("_fringe"), "_size").checkpoint()
    others = placed.groupBy("root").agg(F.count_if("_fringe").alias("_others"))
    dealt = placed.join(others.where("_others > 0"), "root")
    # Both sides are dealt to parts; every pair of parts meets in one block.
    parts, guest_parts = F.ceil(F.col("_size") / BLOCK_ROWS), F.ceil(F.col("_others") / BLOCK_ROWS)

    def side(rows: DataFrame, own_parts: Column, other_parts: Column, visits: bool) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("bigint"), other_parts - 1)).alias("_theirs")
        mine = F.pmod(F.xxhash64("_row"), own_parts).alias("_mine")
        pair = ("_theirs", "_mine") if visits else ("_mine", "_theirs")
        return rows.select("*", every, mine).select(
            F.xxhash64("root", *pair).alias("_block"), "_row", "_fringe", F.lit(visits).alias("_visits"), "vector")

    own, guests = side(dealt, parts, guest_parts, False), side(dealt.where("_fringe"), guest_parts, parts, True)
    blocks = own.union(guests).repartition("_block").sortWithinPartitions("_block")
    counted = blocks.mapInArrow(_count_in_blocks(cosine), "_row bigint, _n bigint").groupBy("_row").agg(
        F.sum("_n").alias("_n"))
    within = F.when(F.col("_fringe"), 0).otherwise(F.col("_size") - F.col("_others") - 1)
    return placed.join(others, "root").join(counted, "_row", "left").select(
        "_row", (within + F.coalesce("_n", F.lit(0))).alias("n_links"))


def near_embeddings(vectors: DataFrame, cosine: float = COSINE, key: str = "vec_id", vector: str = "embedding",
                    label: str = "label") -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least
    ``cosine``, and group what links connect.

    Returns ``key``, n_links, component_id (the group's smallest key) and
    kept, a row for every row of the table; repeated rows count as vectors of
    their own.  Rows with a null label, and vectors that are null, empty, zero
    or hold a null, NaN or infinite number, link with nothing.  All links are
    found, and verified in double precision."""
    shared_root(vectors.sparkSession)
    column = F.col(vector)
    sound = (F.col(label).isNotNull() & (F.size(column) > 0) & F.forall(column, lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists(column, lambda x: x != 0))
    rows = vectors.select(F.monotonically_increasing_id().alias("_row"), F.col(key), column.alias("vector"),
                          F.col(label).alias("_label"), F.coalesce(sound, F.lit(False)).alias("_sound")).checkpoint()
    good = rows.where("_sound").select("_row", "_label", "vector")
    cells = F.explode(F.arrow_udf(_cells, "array<bigint>")("vector")).alias("_cell")
    inside = good.select("_row", "_label", F.size("vector").alias("_length"), cells).select(
        F.xxhash64("_label", "_length", "_cell").alias("_cell"), "_row")
    # The order in which anchors are chosen varies between cells, so that a
    # group held together by a few members is found whole.
    order = F.xxhash64("_row", F.pmod("_cell", F.lit(ANCHORS)))
    anchors = inside.groupBy("_cell").agg(F.min_by("_row", order).alias("_anchor"), F.count("*").alias("_n"))
    met = inside.join(anchors.where("_n > 1"), "_cell").where("_row != _anchor").select("_row", "_anchor").distinct()
    sides = met.join(good, "_row").join(good.select(
        F.col("_row").alias("_anchor"), F.col("vector").alias("_other"), F.col("_label").alias("_same")), "_anchor")
    alike = sides.where("_label = _same AND size(vector) = size(_other)").withColumn(
        "_cosine", F.arrow_udf(_cosine, "double")("vector", "_other"))
    roots = smallest_reachable(alike.where(F.col("_cosine") >= cosine).select(
        F.col("_row").alias("u"), F.col("_anchor").alias("v")))
    grouped = good.join(roots.withColumnRenamed("node", "_row"), "_row", "left").withColumn(
        "root", F.coalesce("root", "_row"))
    missed = links_between_groups(grouped, cosine).checkpoint()
    if not missed.isEmpty():
        roots = smallest_reachable(roots.select(F.col("node").alias("u"), F.col("root").alias("v")).union(missed))
    placed = roots.union(roots.select("root", "root").distinct())
    counts = count_links(good.join(placed.withColumnRenamed("node", "_row"), "_row"), cosine)
    found = rows.select("_row", key).join(placed.withColumnRenamed("node", "_row"), "_row", "left").join(
        counts, "_row", "left")
    least = found.where("root IS NOT NULL").groupBy("root").agg(F.min(key).alias("component_id"))
    component = F.coalesce("component_id", F.col(key))
    return found.join(least, "root", "left").select(
        key, F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col(key).eqNullSafe(component).alias("kept"))


def document_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_embeddings(read_documents(spark, tables_dir, "embeddings"))

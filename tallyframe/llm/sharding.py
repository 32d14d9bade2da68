"""Splitting a table into shards of bounded size by extendible hashing.

A directory maps prefixes of a row's key hash to shards.  It starts with one
shard; only shards above the byte limit are split, on the next bit of the
hash, so most shards stay close to the limit and adding rows never moves
those of other shards.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructField, StructType

from tallyframe.llm.texts import read_documents, unused_name
from tallyframe.operators.numbering import row_number
from tallyframe.session import new_run_dir, shared_root

SHARD_BYTES = 1 << 26
SHARD_FILES = 8
STEP_BITS = 12
HASH_BITS = 60


@dataclass(frozen=True)
class Directory:
    """Shards in the order of the hash values where they begin; ``depth`` is
    the number of prefix bits that a shard's rows share."""
    begin: np.ndarray
    depth: np.ndarray
    size: np.ndarray


def build_directory(rows: DataFrame, limit: int, hashed: str = "_hash", size: str = "_size") -> Directory:
    """Split until every shard holds at most ``limit`` bytes or one hash
    value.

    Sizes are summed per prefix, twelve more bits at a time, and only below
    prefixes that are still too large; what reaches the driver is a few
    numbers per shard."""
    shards, open_ = [], [(0, 0)]
    while open_:
        depth = open_[0][1]
        step = min(STEP_BITS, HASH_BITS - depth)
        within = rows
        if depth:
            parents = rows.sparkSession.createDataFrame([(prefix,) for prefix, _ in open_], "_parent bigint")
            within = rows.withColumn("_parent", F.shiftright(hashed, HASH_BITS - depth)).join(
                F.broadcast(parents), "_parent", "left_semi")
        sums = within.groupBy(F.shiftright(hashed, HASH_BITS - depth - step).alias("prefix")).agg(
            F.sum(size).alias("bytes")).toArrow()
        prefixes, sizes = sums["prefix"].to_numpy(), sums["bytes"].to_numpy()
        order = np.argsort(prefixes)
        prefixes, below = prefixes[order], np.append(0, np.cumsum(sizes[order]))
        waiting, open_ = open_, []
        while waiting:
            prefix, own = waiting.pop()
            left = depth + step - own
            first, last = np.searchsorted(prefixes, [prefix << left, (prefix + 1) << left])
            total = int(below[last] - below[first])
            if total <= limit or own == HASH_BITS:
                shards.append((prefix << (HASH_BITS - own), own, total))
            elif left == 0:
                open_.append((prefix, own))
            else:
                waiting += [(2 * prefix, own + 1), (2 * prefix + 1, own + 1)]
    return Directory(*np.array(sorted(shards), np.int64).reshape(-1, 3).T)


def assign_shards(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",), size: Column | None = None,
                  limit: int = SHARD_BYTES) -> DataFrame:
    """Add shard_id, shard_depth and shard_bytes.

    ``size`` gives a row's bytes (default: those of the column text; null
    counts as 0).  Rows with equal keys, nulls included, share a shard while
    that fits its limit.  A key too large for one shard cannot be split by
    hash bits: its rows go on to further shards of that key by the hash of
    their contents, and rows that are equal throughout by their number.  A row
    larger than ``limit`` is alone or with rows of size 0.  Columns of these
    names are replaced."""
    shared_root(documents.sparkSession)
    size = F.octet_length("text") if size is None else size
    whole = F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns if c not in keys])
    half = HASH_BITS // 2
    # The upper half of the bits comes from the key, the lower from the rest.
    upper = F.shiftrightunsigned(F.xxhash64(*keys), 64 - half)
    hashed = F.shiftleft(upper, half) + F.shiftrightunsigned(whole, 64 - half)
    hash_name, shard_name = unused_name(documents, "_hash"), unused_name(documents, "_shard")
    rows = documents.withColumn(hash_name, hashed)
    bytes_of_row = F.coalesce(size, F.lit(0)).cast("bigint")
    sizes = rows.select(F.col(hash_name).alias("_hash"), bytes_of_row.alias("_size")).checkpoint()
    directory = build_directory(sizes, limit)

    def place(values: pa.Array) -> pa.Array:
        shard = np.searchsorted(directory.begin, values.to_numpy(), "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(shard), pa.array(directory.depth[shard]), pa.array(directory.size[shard])],
            ["shard_id", "shard_depth", "shard_bytes"])

    found = F.arrow_udf(place, "struct<shard_id:bigint,shard_depth:bigint,shard_bytes:bigint>")(hash_name)
    full = directory.begin[(directory.depth == HASH_BITS) & (directory.size > limit)]
    if len(full):
        equal = documents.sparkSession.createDataFrame([(int(value),) for value in full], f"`{hash_name}` bigint")
        own = _number_equal_rows(rows.withColumn(shard_name, bytes_of_row).join(F.broadcast(equal), hash_name),
                                 hash_name, shard_name, limit, len(directory.begin))
        rest = rows.join(F.broadcast(equal), hash_name, "left_anti").withColumn(shard_name, found)
        placed = rest.unionByName(own)
    else:
        placed = rows.withColumn(shard_name, found)
    return placed.withColumns({name: F.col(f"`{shard_name}`.{name}") for name in (
        "shard_id", "shard_depth", "shard_bytes")}).drop(hash_name, shard_name)


def _number_equal_rows(rows: DataFrame, hashed: str, shard: str, limit: int, next_shard: int) -> DataFrame:
    """Deal rows with equal hashes to shards numbered from ``next_shard``, as
    many to each as fit.  Column ``shard`` holds their size, then the shard."""
    place, number = unused_name(rows, "_place"), unused_name(rows, "_number")
    rows = rows.withColumn(place, F.monotonically_increasing_id()).checkpoint()
    numbered = row_number(rows, [hashed, place], number)
    groups, first = [], 1
    for value, count, most in sorted(rows.groupBy(hashed).agg(F.count("*"), F.max(shard)).collect()):
        fit = max(1, limit // max(most, 1))
        groups.append((value, first, fit, count, most, next_shard))
        first, next_shard = first + count, next_shard + -(-count // fit)
    table = rows.sparkSession.createDataFrame(
        groups, f"`{hashed}` bigint, _first bigint, _fit bigint, _count bigint, _most bigint, _shards bigint")
    part = F.floor((F.col(number) - F.col("_first")) / F.col("_fit"))
    own = F.least(F.col("_fit"), F.col("_count") - part * F.col("_fit")) * F.col("_most")
    dealt = F.struct((F.col("_shards") + part).alias("shard_id"), F.lit(HASH_BITS).cast("bigint").alias("shard_depth"),
                     own.alias("shard_bytes"))
    return numbered.join(F.broadcast(table), hashed).withColumn(shard, dealt).drop(
        place, number, "_first", "_fit", "_count", "_most", "_shards")


def row_size(rows: DataFrame) -> Column:
    """Bytes of whole rows: strings and binary by their length, nested values
    by their JSON text, others as 8."""
    def size(field: StructField) -> Column:
        column = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (StringType, BinaryType)):
            return F.coalesce(F.octet_length(column), F.lit(0)).cast("bigint")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            return F.coalesce(F.octet_length(F.to_json(F.struct(column))), F.lit(0)).cast("bigint")
        return F.lit(8).cast("bigint")
    return sum((size(field) for field in rows.schema), F.lit(0).cast("bigint"))


def write_shards(documents: DataFrame, keys: tuple[str, ...] = ("doc_id",), limit: int = SHARD_BYTES,
                 output_root: str | None = None) -> DataFrame:
    """Write whole rows as Parquet to a new folder, one subfolder
    ``shard_id=N`` per shard, and return them as read from there.

    Rows carry n_bytes (their own size), shard_depth and shard_bytes; columns
    of these names are replaced.  A shard comes as up to ``SHARD_FILES``
    files, so that several tasks write it."""
    folder = new_run_dir(documents.sparkSession, "shards", output_root)
    sized = documents.withColumn("n_bytes", row_size(documents.drop("n_bytes")))
    shards = assign_shards(sized, keys, F.col("n_bytes"), limit)
    part = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns]), F.lit(SHARD_FILES))
    shards.repartition("shard_id", part).write.partitionBy("shard_id").parquet(folder)
    return documents.sparkSession.read.schema(shards.schema).parquet(folder)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written to shards of at most 64 MiB: doc_id, n_bytes (of
    the whole row), shard_id, shard_depth, shard_bytes."""
    return write_shards(read_documents(spark, tables_dir)).select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes")

"""Reading document tables and walking Arrow batches of text in slices of
bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SLICE_BYTES = 1_000_000
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_KEPT: dict[Any, Any] = {}
_WORDS: dict[Any, Any] = {}


def read_documents(spark: SparkSession, tables_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def fold_of(key: Column) -> Column:
    """One of three folds, from the key's decimal text.  Models learn from
    folds 0 and 2; fold 1 is held out."""
    return F.crc32(key.cast("string").cast("binary")) % 3


def unused_name(rows: DataFrame, name: str) -> str:
    """``name``, with underscores behind it as long as a column has it."""
    while name in rows.columns:
        name += "_"
    return name


@contextmanager
def batches_of(spark: SparkSession, most: str) -> Iterator[None]:
    """Jobs started inside send Python workers Arrow batches of about ``most``
    bytes.  A worker and its executor each hold a whole batch and its result,
    so long texts ask for less than the default."""
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, most)
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[list[str]]:
    """The texts of a batch in order, as lists of at most ``most_bytes``
    bytes each (a longer text is a list of its own).  Null reads as empty.

    Before each list, Arrow gives back memory that it no longer uses.  Python
    workers live through many tasks and would otherwise keep it."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    ends, start = np.cumsum(sizes), 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
        pa.default_memory_pool().release_unused()
        yield pc.fill_null(texts.slice(start, stop - start), "").to_pylist()
        start = stop


def kept_in_worker(key: Any, make: Callable[[], Any], most: int = 4) -> Any:
    """A value built once per Python worker and reused by its later tasks.
    The few latest keys are kept."""
    if key not in _KEPT:
        while len(_KEPT) >= most:
            _KEPT.pop(next(iter(_KEPT)))
        _KEPT[key] = make()
    return _KEPT[key]


def words_in_worker(key: Any, make: Callable[[], Any]) -> Any:
    """The same for what remembers many words: a worker holds one of these at
    a time, so that a job's steps do not add up."""
    if key not in _WORDS:
        _WORDS.clear()
        _WORDS[key] = make()
    return _WORDS[key]


def whole_groups(batches: Iterator[pa.RecordBatch], key: int = 0) -> Iterator[list[np.ndarray]]:
    """The columns of sorted batches, cut so that all rows of a key come
    together.  Only one key's rows, and one batch, are held at a time."""
    held: list[list[np.ndarray]] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        cut = int(np.searchsorted(columns[key], columns[key][-1]))
        if held and held[-1][key][-1] != columns[key][0]:
            yield [np.concatenate(parts) for parts in zip(*held)]
            held = []
        if cut:
            held.append([column[:cut] for column in columns])
            yield [np.concatenate(parts) for parts in zip(*held)]
            held = []
        held.append([column[cut:] for column in columns])
    if held:
        yield [np.concatenate(parts) for parts in zip(*held)]

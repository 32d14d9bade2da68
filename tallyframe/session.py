"""Session construction and shared-folder helpers.

Jobs that write (reports, loads, checkpoints, streaming state) keep their
files under the cluster's shared checkpoint folder, ``spark.checkpoint.dir``.
On a cluster that setting names shared storage; it is only filled in here
when a session has none (local runs and tests).
"""

from __future__ import annotations

import datetime as _dt
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def build_session(master: str | None = "local[*]", app: str = "tallyframe",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """A session tuned for these jobs: AQE with partition coalescing and
    skew-join splitting, UTC session time zone, no web UI.  ``master=None``
    keeps the master that spark-submit configured."""
    builder = SparkSession.builder if master is None else SparkSession.builder.master(master)
    builder = (
        builder.appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for everything the jobs write: the session's
    checkpoint folder.  When the session has none, a local run gets a fresh
    folder as its checkpoint folder; on a cluster that is an error."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rsplit("/", 1)[0]
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all machines share")
        root = tempfile.mkdtemp(prefix="tallyframe-")
        log.warning("spark.checkpoint.dir is unset; using %s", root)
        sc.setCheckpointDir(root)
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_root(spark), "tallyframe", *parts])


def new_run_dir(spark: SparkSession, name: str, root: str | None = None) -> str:
    """A folder name that no earlier run used: the job name, a UTC time
    stamp and a random suffix.  Writers use mode ``errorifexists`` on it, so
    an existing folder is never overwritten or reused."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    leaf = f"{name}-{stamp}-{uuid.uuid4().hex[:10]}"
    base = root.rstrip("/") if root else shared_path(spark, "runs")
    return f"{base}/{leaf}"


@contextmanager
def parts_written_together(spark: SparkSession, parts: int) -> Iterator[None]:
    """Writes started inside keep a file open for each of up to ``parts``
    partition folders.  Otherwise each task first sorts all of its rows by
    folder.  Spark goes back to sorting once it has as many files open as the
    setting says, hence one more."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(parts + 1))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def stable_key(*parts: str) -> str:
    """A short stable name for a (job, input) pair, used for checkpoint
    folders that must be found again after a restart."""
    return uuid.uuid5(uuid.NAMESPACE_URL, "|".join(parts)).hex[:16]

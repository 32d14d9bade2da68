"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and works on everything the stage
before it kept.  Stages are written as Parquet to the session's shared
folder and read again, so a lost executor costs at most one stage's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.llm.packing import pack_corpus
from tallyframe.llm.quality import without_low_quality
from tallyframe.llm.repeats import without_repeats
from tallyframe.llm.simhash import one_per_group
from tallyframe.llm.texts import read_documents
from tallyframe.llm.toxicity import without_toxic
from tallyframe.session import new_run_dir

STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", without_low_quality),
    ("near duplicates", one_per_group),
    ("repeated passages", without_repeats),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents of a table folder; returns the
    packed pieces."""
    docs = read_documents(spark, sf_dir)
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

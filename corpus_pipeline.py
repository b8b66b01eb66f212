"""From raw documents to training shards, in five steps.

Each step takes the rows that the one before it kept, and what it decides takes
effect: toxic documents go, one document of each near-duplicate group stays, documents
that hold benchmark items go, the rest is drawn to the target mixture and dealt into
shards. All steps but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.llm.decontamination import drop_leaks
from keyflow.llm.mixing import mixed_documents
from keyflow.llm.sharding import interleaved_shards
from keyflow.llm.simhash import drop_near_duplicates
from keyflow.llm.toxicity import drop_toxic
from keyflow.session import new_run_dir
from keyflow.sources.logs import table_path
from keyflow.sources.sinks import write_table

SHARDS = 40


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(spark, docs, sf_dir)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaks(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that the expected tokens per domain match the target weights."""
    return mixed_documents(spark, docs, sf_dir)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal documents into shards with the same mixture of sources; adds ``shard`` and ``slot``."""
    return interleaved_shards(docs, SHARDS)


STAGES = [("toxicity", toxicity), ("near_duplicates", near_duplicates), ("decontamination", decontamination),
          ("mixing", mixing), ("sharding", sharding)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over ``documents``; each step's result is written to the shared folder and read by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, step in STAGES:
        docs = write_table(step(spark, docs, sf_dir), f"{folder}/{name}")
    return docs

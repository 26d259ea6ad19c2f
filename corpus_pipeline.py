"""A raw corpus made ready for training, in five stages.

Each stage is a function of ``(spark, docs, folder)`` that returns the documents
it keeps; its result is written as Parquet and read again as the input of the
next. ``run`` applies all of them to the folder's ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from benefit_audit.llm import decontamination, mixing, sharding, simhash, toxicity
from benefit_audit.sources.storage import Stager
from benefit_audit.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier trained on the folder's labels takes for toxic go."""
    return toxicity.without_toxic(docs, toxicity.fit(docs, read_table(spark, folder, "labels")), threshold=0.3)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates stays: the one with the smallest id."""
    return simhash.one_of_each(docs, shingle=3, distance=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that repeat ten words or more of a benchmark item go."""
    return decontamination.without_items(docs, read_table(spark, folder, "benchmark"), window=10)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeat until the corpus has grown by half, by the weights of their sources; none is dropped."""
    return mixing.repeat_to_targets(docs, share=1.5, least=1.0, most=2.0, weights=(5, 2, 1))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their place in 16 shards of near equal bytes."""
    return sharding.reshard(docs, F.input_file_name(), shards=16)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    stage = Stager(spark)
    docs = read_table(spark, folder, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, folder), name)
    return docs

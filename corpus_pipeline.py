"""Corpus preparation: from raw documents to shards, one stage after the other.

Each stage takes the documents that the one before kept, written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridlens.llm import benchmark_index, curve_shards, line_frequency, mixing, sketch_dedup
from gridlens.llm.common import saved
from gridlens.llm.queries import read


def quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules, without the lines that many documents of their source share."""
    return line_frequency.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, linked from four fifths of their shingles in common."""
    return sketch_dedup.deduplicated(docs, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut benchmark passages out of the documents; those that consist of them to a notable part go."""
    return benchmark_index.decontaminated(docs, read(spark, base_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents by source weight, some more than once."""
    return mixing.mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents of the mix with their shard and their slot in it."""
    return curve_shards.sharded_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mix", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs

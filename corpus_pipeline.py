"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept, written as
Parquet, and passes on all their columns.  The last one mixes the sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waypost.llm.decontaminate import drop_contaminated
from waypost.llm.exact_dedup import drop_copies
from waypost.llm.mixing import MixSettings, mixed_blocks, plan_mix
from waypost.llm.near_dedup import NearSettings, drop_near_copies
from waypost.llm.toxicity import drop_toxic
from waypost.llm.work import saved

#: Training blocks of the mix are longer than those of a report on it.
MIX = MixSettings(block_words=256, shard_blocks=1024)
#: Near copies teach nothing new from four fifths of common text on.  With 60 bands, one such pair in a million is missed.
NEAR = NearSettings(similarity=80, bands=60)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted to the stored labels, does not reject."""
    return drop_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_copies(docs, NEAR)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: blocks of words by output shard and position, with the document each part is from."""
    return mixed_blocks(plan_mix(docs, MIX), MIX)


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir))
    return docs

"""From raw documents to training shards: each stage reads what the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import leaked_items
from quayside.llm.mixing import mixed_sample
from quayside.llm.near_duplicates import similar_groups
from quayside.llm.quality import scored, train
from quayside.llm.sharding import balanced_shards
from quayside.llm.tables import load, stored

SHARDS = 24
LIMITS = {"source": 0.25, "lang": 0.5}  # shares of all tokens above which a source or language is drawn down, by half at most


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = train(docs, load(spark, sf_dir, "labels"))
    name = max(docs.columns, key=len) + "_score"  # no column of the table has this name
    return scored(docs, model, name).where(F.col(name) >= 0.5).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked as near copies, keep the one with the smallest id."""
    groups = similar_groups(docs)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = leaked_items(docs, load(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that no source or language dominates; all others, and topics, keep their proportions."""
    sample = mixed_sample(docs, power=1.0, whole=1.0, limits=LIMITS)
    return docs.join(sample.where("NOT selected").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and its place there."""
    return balanced_shards(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``; each result is stored before the next stage reads it."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '_')}")
    return docs

"""Build a training corpus from raw documents in five stages.

Documents of poor quality go; of each group of near-duplicates one stays;
documents that hold passages of the benchmark go; the rest is mixed to the
sources' target weights, repeating documents where a source falls short;
and every record gets its shard. Each stage is stored before the next reads
it, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit.llm import decontaminate, jaccard, mixture, quality, shard
from cardiokit.session import new_output_dir

SHARDS = 40
LEAST_QUALITY = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score, learned from the labelled ones, is at least 0.3."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = quality.score(docs, quality.train(docs, labels), into="__score")
    return scored.where(F.col("__score") >= LEAST_QUALITY).drop("__score")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 0.8 of its runs of five words."""
    return jaccard.drop_near_copies(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a window of ten words of any benchmark item."""
    return decontaminate.remove_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixture.repeat_taken(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and their place in it."""
    return shard.number_slots(shard.assign_shards(docs, "doc_id", [1.0] * SHARDS), "doc_id")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("shingle_jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixture", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

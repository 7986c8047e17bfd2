"""The operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``,
``benchmark``, ``labels`` and ``embeddings``, and returns one row for each
document or vector with the figures that describe what the operator decided.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit.llm import (alignment, copies, decontaminate, jaccard, language, lattice, mixture, personal, periodic,
                           quality, repeats, shard)

SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _remainder(key: str, divisor: int) -> Column:
    """A fixed fold of each row, from the checksum of its id as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % divisor


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold windows of ten words of the benchmark, and how many words they mark."""
    found = decontaminate.find_passages(_table(spark, folder, "documents").select("doc_id", "text"),
                                        _table(spark, folder, "benchmark"))
    hits = decontaminate.n_hit()
    return found.select(
        "doc_id", F.col("passages.n_words").alias("n_words"), hits.alias("n_hit"),
        F.size("passages.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("passages.items", ",").cast("binary"), 256).alias("items_sha256"),
        (hits > 0).alias("contaminated"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard among 40 equal ones, its slot there, and its shard if there were 41."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(raw) + 16).cast("bigint").alias("size"), F.crc32(raw).alias("text_crc32"))
    placed = shard.number_slots(shard.assign_shards(docs, "doc_id", [1.0] * SHARDS), "doc_id")
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
                         F.col("slot").cast("bigint").alias("slot"),
                         shard.shard_of(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of the sources by weights 5, 2 and 1 takes."""
    mixed = mixture.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target",
                        (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, from a model that never saw a fifth of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 5) == 0
    model = quality.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings: links of each vector, its component, and whether it stays."""
    linked = lattice.link_vectors(_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents by shared runs of five words: set sizes and components."""
    return jaccard.link_texts(_table(spark, folder, "documents").select("doc_id", "text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and places of what strict patterns find, and all selected spans."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal(docs, personal.learn(docs))
    spans, strict = F.col("personal"), F.filter("personal", lambda s: s["base"])
    names = F.array(*map(F.lit, personal.KINDS))

    def joined(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint")

    counts = [count(k).alias(f"n_{name}") for k, name in enumerate(personal.KINDS)]
    return found.select("doc_id", *counts, F.sha2(joined(strict).cast("binary"), 256).alias("base_sha256"),
                        joined(spans).alias("spans"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document under a model that never saw a seventh of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _remainder("doc_id", 7) == 2
    model = language.train(docs.where(F.coalesce(~held_out, F.lit(True))))
    scored = language.score(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "language.n_tokens", "language.n_known",
                         F.lit(model.tokens).cast("bigint").alias("train_tokens"), "language.base_score", "language.score")


def unrepeated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    left = repeats.remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, of which the one with the largest id stays."""
    found = copies.find_copies(_table(spark, folder, "documents").select("doc_id", "text"), keep="largest")
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
                        F.lower(F.hex("fingerprint")).alias("text_sha256"))


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Words that repeat at once in each document: the run with most turns, and digests of all runs and of what stays."""
    runs = F.col("periodic.runs")
    turns = F.transform(runs, lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"]))
    best = F.array_max(turns)
    start, period, length = -best["col2"], -best["col3"], best["length"]
    lines = F.transform(runs, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return periodic.find_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size(runs).cast("bigint").alias("n_runs"), start.alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("periodic.collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each document.

    ``tokenizers`` is the folder of the vocabulary files; TOKENIZER_DIR names it by default.
    """
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.align_documents(
        _table(spark, folder, "documents").select("doc_id", "text"), os.path.join(tokenizers, "byte_bpe_50k.json"),
        os.path.join(tokenizers, "piece_bpe_32k.model"), groups_sha256=digest)

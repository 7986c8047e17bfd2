"""Deal records to weighted shards by rendezvous hashing.

Each record draws a score for every shard from a hash of its key and the
shard's number, and goes where its score is highest. The key and the list
of shards alone decide, so a new shard takes records only into itself, and
a lost shard's records spread over the others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

SLOT_BUCKETS = 1024


def shard_of(key: Column, weights: list[float]) -> Column:
    """Number of the shard that wins ``key``; a shard of weight 2 wins twice as many.

    A null key is a key like any other. Shards of weight 0 win nothing.
    """
    shards = F.array(*[F.struct(F.lit(n).alias("n"), F.lit(float(w)).alias("w"))
                       for n, w in enumerate(weights) if w > 0])
    hashed = F.coalesce(F.xxhash64(key), F.lit(0))

    def score(shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(hashed, shard["n"]), 11) + 0.5) / F.lit(float(1 << 53))
        return F.struct((-shard["w"] / F.ln(draw)).alias("score"), shard["n"].alias("n"))

    return F.array_max(F.transform(shards, score))["n"]


def assign_shards(records: DataFrame, key: str, weights: list[float], shard: str = "shard") -> DataFrame:
    """Add each record's shard number; other columns stay, one named ``shard`` is replaced."""
    return records.withColumn(shard, shard_of(F.col(key), weights))


def number_slots(records: DataFrame, key: str, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Number the records of every shard from 0 without gaps.

    A shard is cut into buckets by a hash of the key; buckets are counted
    first, so each is numbered on its own from where the one before it ends.
    Records with equal keys, and all with a null key, share a bucket and get
    different slots. The table of counts has at most ``SLOT_BUCKETS`` rows a shard.
    """
    bucket = F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(SLOT_BUCKETS)).cast("int")
    counts = records.select(F.col(shard).alias("__shard"), bucket.alias("__bucket")).groupBy(
        "__shard", "__bucket").count()
    before = Window.partitionBy("__shard").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__shard", "__bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__shard", "__bucket").orderBy(F.col(key))
    placed = records.withColumns({"__shard": F.col(shard), "__bucket": bucket})
    return (placed.withColumn("__rank", F.row_number().over(within))
            .join(F.broadcast(offsets), ["__shard", "__bucket"])
            .withColumn(slot, F.col("__offset") + F.col("__rank") - 1)
            .drop("__shard", "__bucket", "__rank", "__offset"))

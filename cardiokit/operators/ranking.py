"""Running totals and ordinals in descending order, without a global window.

A window partitioned by model and ordered by score puts every row of a
model into one task. Here rows are first cut into ``buckets`` contiguous
score ranges per group, at quantiles from a sketch, so that each range holds
about equally many rows however crowded the scores are. Per-bucket totals are a small table (groups x
buckets rows) whose running sum gives each bucket's offset; the offsets are
joined back and the exact running totals finished by a window per
(group, bucket), which spreads the work over many tasks. The join side is
bounded by groups x buckets, so Spark's size check broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def cut_points(df: DataFrame, by, value: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group ``_cuts``: values that part its rows into ``buckets`` ranges of about equal size.

    Each partition's rows get cut points first, and these are what a group's
    are drawn from: no task reads the large sketches of all partitions.
    """
    cuts = F.percentile_approx(value, [k / buckets for k in range(1, buckets)], 10 * buckets).alias("_cuts")
    parts = df.where(F.col(value).isNotNull()).withColumn("_part", F.spark_partition_id()).groupBy(*by, "_part").agg(cuts)
    return parts.select(*by, F.explode_outer("_cuts").alias(value)).groupBy(*by).agg(cuts)


def range_of(value: Column, cuts: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """How many cut points are at or below a value, by binary search."""
    steps = [1 << k for k in reversed(range(buckets.bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), lambda place, step: F.when(
        F.get(cuts, place + step - 1) <= value, place + step).otherwise(place))


def with_desc_buckets(df: DataFrame, by, score: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_bucket``: 0 holds each group's highest scores, ties share a bucket.

    The cut points, ``buckets`` numbers a group, go to all tasks: a shuffled
    join would bring all rows of a group to one.
    """
    by = list(by)
    bucket = F.lit(buckets - 1) - range_of(F.col(score), F.col("_cuts"), buckets)
    return df.join(F.broadcast(cut_points(df, by, score, buckets)), by).withColumn("_bucket", bucket).drop("_cuts")


def running_totals_desc(df: DataFrame, by, score: str, sums, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Inclusive running sums of ``sums`` in descending ``score`` order per group.

    ``df`` must hold one row per (group, score). Adds ``cum_<c>`` for each
    column, ``prev_<c>`` (the running sum at the previous row, NULL on the
    first row of a group), ``next_<c>`` (at the next row, NULL on the
    last), ``total_<c>`` (the group's total), plus ``_bucket``.
    """
    by = list(by)
    sums = list(sums)
    x = with_desc_buckets(df, by, score, buckets)
    totals = x.groupBy(*by, "_bucket").agg(
        *[F.sum(c).alias(f"_t_{c}") for c in sums],
        F.max_by(F.struct(*[F.col(c) for c in sums]), F.col(score)).alias("_first"))
    order = Window.partitionBy(*by).orderBy("_bucket")
    group = Window.partitionBy(*by)
    offsets = totals.select(
        *by, "_bucket",
        *[(F.sum(f"_t_{c}").over(order) - F.col(f"_t_{c}")).alias(f"_before_{c}") for c in sums],
        *[F.sum(f"_t_{c}").over(group).alias(f"total_{c}") for c in sums],
        F.lead("_first").over(order).alias("_next_first"),
        F.lag("_bucket").over(order).isNull().alias("_first_bucket"))
    joined = x.join(offsets, [*by, "_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(F.desc(score))
    upto = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    for c in sums:
        joined = joined.withColumn(f"cum_{c}", F.col(f"_before_{c}") + F.sum(c).over(upto))
    for c in sums:
        joined = joined.withColumn(
            f"prev_{c}",
            F.coalesce(F.lag(f"cum_{c}").over(within),
                       F.when(~F.col("_first_bucket"), F.col(f"_before_{c}"))))
        joined = joined.withColumn(
            f"next_{c}",
            F.coalesce(F.lead(f"cum_{c}").over(within),
                       F.col(f"cum_{c}") + F.col("_next_first")[c]))
    drop = [f"_before_{c}" for c in sums] + ["_next_first", "_first_bucket"]
    return joined.drop(*drop)


def ordinal_desc(df: DataFrame, by, score: str, bucket: str = "_bucket", start: int = 0) -> DataFrame:
    """Add ``ordinal``: position in descending ``score`` order per group.

    Uses the existing ``bucket`` column (descending buckets, as made by
    :func:`with_desc_buckets`) to count rows in earlier buckets, then
    numbers rows within each bucket.
    """
    by = list(by)
    counts = df.groupBy(*by, bucket).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*by).orderBy(bucket)
    offsets = counts.select(*by, bucket, (F.sum("_n").over(order) - F.col("_n")).alias("_offset"))
    within = Window.partitionBy(*by, bucket).orderBy(F.desc(score))
    return (df.join(offsets, [*by, bucket])
            .withColumn("ordinal", (F.col("_offset") + F.row_number().over(within) - 1 + start)
                        .cast("int"))
            .drop("_offset"))

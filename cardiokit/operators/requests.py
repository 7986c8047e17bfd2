"""Monitoring of the scoring request feed: per-site quality and feature drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.functions import columns as C
from cardiokit.functions import presets as P
from cardiokit.operators.scoring import first_deliveries, warnings_expr

REQUEST_NUMERIC = tuple(c for c in P.FEATURES if c != "sex")


def site_request_quality(requests: DataFrame, lateness: str = "1 hour") -> DataFrame:
    """Per sending site: requests, deliveries, late, incomplete, out-of-range, warned.

    A request belongs to the site of its first delivery. The largest site
    sends a fifth of the feed; both aggregations combine map-side.
    """
    first = first_deliveries(requests, with_counts=True)
    late = F.col("received_at") > F.col("submitted_at") + F.expr(f"INTERVAL {lateness}")
    out_of_range = F.lit(False)
    for name, (lo, hi) in P.CLAMP_RANGES.items():
        value = C.nan_to_null(name) if name == "oldpeak" else F.col(name)
        out_of_range = out_of_range | F.coalesce(~C.between(value, lo, hi), F.lit(False))
    warned = F.size(warnings_expr()) > 0
    flags = first.select(
        "site_id", "deliveries", late.alias("late"),
        C.any_missing(REQUEST_NUMERIC).alias("incomplete"),
        out_of_range.alias("clamped"), warned.alias("warned"))
    return flags.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.sum("deliveries").cast("bigint").alias("deliveries"),
        F.count_if("late").cast("bigint").alias("late_requests"),
        F.count_if("incomplete").cast("bigint").alias("incomplete_requests"),
        F.count_if("clamped").cast("bigint").alias("clamped_requests"),
        F.count_if("warned").cast("bigint").alias("warned_requests"))


def _moments(df: DataFrame, prefix: str, with_count: bool) -> DataFrame:
    aggs = []
    for name in REQUEST_NUMERIC:
        v = (C.nan_to_null(name) if name == "oldpeak" else F.col(name)).cast("double")
        aggs += [F.avg(v).alias(f"{name}__mean"), F.stddev_pop(v).alias(f"{name}__std")]
        if with_count:
            aggs.append(F.count(v).alias(f"{name}__n"))
    wide = df.agg(*aggs)
    rows = []
    for name in REQUEST_NUMERIC:
        fields = [F.lit(name).alias("feature"), F.col(f"{name}__mean").alias(f"{prefix}_mean"),
                  F.col(f"{name}__std").alias(f"{prefix}_std")]
        if with_count:
            fields.append(F.col(f"{name}__n").cast("bigint").alias(f"{prefix}_count"))
        rows.append(F.struct(*fields))
    return wide.select(F.inline(F.array(*rows)))


def request_feature_drift(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """Mean and population spread per feature: clean training rows vs first deliveries.

    ``smd`` is the standardised mean difference, NULL when the training
    spread is 0.
    """
    train = _moments(clean, "train", with_count=False)
    req = _moments(first_deliveries(requests), "request", with_count=True)
    smd = F.when(F.col("train_std") != 0,
                 (F.col("request_mean") - F.col("train_mean")) / F.col("train_std"))
    return train.join(req, "feature").select(
        "feature", "train_mean", "train_std", "request_mean", "request_std", "request_count",
        smd.alias("smd"))

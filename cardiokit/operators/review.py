"""Compare stored bundles: on labelled rows, within patient groups, and on past requests.

All bundles score in one pass: each row carries the place of the bundle that
is to score it, and a batch is scored bundle by bundle as matrix products.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.functions import columns as C
from cardiokit.functions import presets as P
from cardiokit.operators import evaluate as ev
from cardiokit.operators import scoring
from cardiokit.sources.bundles import Bundle

MODELS = ("ann", "svm")
BANDS = ("low", "medium", "high")


def probabilities(spark, bundles: list[Bundle]):
    """A ``pandas_udf`` over a bundle's place in the list and the 13 unscaled features: ann_prob and svm_prob."""
    shared = spark.sparkContext.broadcast([(b.mean, b.scale, scoring.model_parameters(b)) for b in bundles])

    @F.pandas_udf("ann_prob double, svm_prob double")
    def score(place: pd.Series, *cols: pd.Series) -> pd.DataFrame:
        x = scoring.columns_as_matrix(cols)
        found = np.full((len(x), 2), np.nan)
        for k in place.unique():
            mean, scale, parameters = shared.value[k]
            own = (place == k).to_numpy()
            found[own] = scoring.model_outputs((x[own] - mean) / scale, parameters)[:, [0, 2]]
        frame = pd.DataFrame(found, columns=["ann_prob", "svm_prob"])
        return frame.astype(object).where(frame.notna(), None)

    return score


def _by_place(place: Column, values: list) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), place + 1)


def score_labelled(clean: DataFrame, bundles: list[Bundle]) -> DataFrame:
    """Every clean row with a label of 0 or 1 under every bundle: both probabilities, and both predictions.

    Adds bundle_id, ann_prob, svm_prob, ann_pred and svm_pred. Values are not clamped.
    """
    place = F.col("place")
    rows = clean.where(F.col(P.LABEL).isin(0, 1)).withColumn("place", F.explode(F.lit(list(range(len(bundles))))))
    score = probabilities(clean.sparkSession, bundles)(place, *[F.col(c).cast("double") for c in P.FEATURES])
    scored = rows.withColumn("s", score).select("*", "s.*", _by_place(place, [b.bundle_id for b in bundles]).alias("bundle_id"))
    return scored.select("*", *[
        (F.col(f"{m}_prob") >= _by_place(place, [getattr(b, f"{m}_threshold") for b in bundles])).cast("int").alias(f"{m}_pred")
        for m in MODELS]).drop("s", "place")


def per_model(rows: DataFrame, fields: dict[str, str], *keep: str) -> DataFrame:
    """One row per scored row and model; ``fields`` names the model's columns, such as score for ann_prob and svm_prob."""
    return rows.select(*keep, F.inline(F.array(*[
        F.struct(F.lit(m).alias("model"), *[F.col(f"{m}_{c}").alias(name) for name, c in fields.items()]) for m in MODELS])))


def evaluate_bundles(clean: DataFrame, bundles: list[Bundle]) -> DataFrame:
    """Confusion counts, metrics and AUC of both models of every bundle on the clean rows.

    One row per bundle and model, with counts of 0 and no AUC where there are no rows.
    """
    spark = clean.sparkSession
    wanted = spark.createDataFrame([(b.bundle_id, m) for b in bundles for m in MODELS], "bundle_id bigint, model string")
    if not bundles:
        return ev.metrics_from_counts(wanted.select("*", *[F.lit(0).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])
                                      ).withColumn("auc", F.lit(None).cast("double"))
    by = ["bundle_id", "model"]
    scored = session.cut_lineage(score_labelled(clean, bundles).select(
        "bundle_id", F.col(P.LABEL).alias("label"), *[f"{m}_{c}" for m in MODELS for c in ("prob", "pred")]))
    rows = per_model(scored, {"score": "prob", "predicted": "pred"}, "bundle_id", "label")
    counts = wanted.join(rows.groupBy(*by).agg(*ev.confusion_cells()), by, "left").fillna(0)
    metrics = ev.metrics_from_counts(counts).join(ev.roc_auc(rows, by).select(*by, "auc"), by, "left")
    return metrics.select(*by, "tn", "fp", "fn", "tp", *[F.bround(m, 4).alias(m) for m in ev.METRICS if m != "auc"], "auc")


def errors_by_group(clean: DataFrame, bundle: Bundle, coded: tuple[str, ...] = P.CODED) -> DataFrame:
    """How often each model misses disease or raises a false alarm, in all rows and in groups of them.

    A group shares one value of a coded feature, or of two. Rows are first
    counted per combination of all coded features, so what is then dealt to
    the groups stays small however many rows there are.
    """
    scored = score_labelled(clean, [bundle])
    profiles = (scored.groupBy(*coded, F.col(P.LABEL).alias("label"), *[f"{m}_pred" for m in MODELS])
                .agg(F.count("*").alias("n")))
    value = {c: F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in coded}
    groups = [F.lit("all"), *value.values(), *[F.concat_ws(",", value[a], value[b]) for a, b in combinations(coded, 2)]]
    dealt = per_model(profiles.withColumn("patient_group", F.explode(F.array(*groups))), {"predicted": "pred"},
                      "patient_group", "label", "n")
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return (dealt.groupBy("model", "patient_group").agg(*ev.confusion_cells(F.col("n")))
            .select("*", C.safe_ratio(fn, fn + tp).alias("miss_rate"), C.safe_ratio(fp, fp + tn).alias("false_alarm_rate")))


def raised_risk(first: DataFrame, bundles: list[tuple[dt.datetime, Bundle]]) -> DataFrame:
    """Requests that the newest bundle puts in a higher risk band than the one in force when they arrived.

    ``bundles`` come with the times they were created, oldest first. In force
    is the newest one not created after the request was received.
    """
    # A request has no bundle in force before the first, and nothing to compare once the newest is in force.
    created = [F.lit(t.isoformat()).cast("timestamp_ntz") for t, _ in bundles]
    then = sum(((F.col("received_at") >= t).cast("int") for t in created), F.lit(-1))
    last = len(bundles) - 1
    old = first.withColumn("place", then).where((F.col("place") >= 0) & (F.col("place") < last))
    score = probabilities(first.sparkSession, [b for _, b in bundles])
    values = scoring.request_values()
    scored = old.select("request_id", "site_id", "submitted_at", "place", score("place", *values).alias("then"),
                        score(F.lit(last), *values).alias("now"))
    mean = {when: (F.col(f"{when}.ann_prob") + F.col(f"{when}.svm_prob")) / 2 for when in ("then", "now")}
    ids = [b.bundle_id for _, b in bundles] or [0]
    banded = scored.select(
        "request_id", "site_id", "submitted_at", _by_place(F.col("place"), ids).cast("bigint").alias("then_bundle_id"),
        mean["then"].alias("then_prob"), scoring.band_expr(mean["then"]).alias("then_band"),
        mean["now"].alias("now_prob"), scoring.band_expr(mean["now"]).alias("now_band"))
    order = F.array(*[F.lit(b) for b in BANDS])
    return banded.where(F.array_position(order, F.col("now_band")) > F.array_position(order, F.col("then_band")))

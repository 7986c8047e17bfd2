"""Batch scoring of requests with a stored bundle, and the row rules around it.

Pipeline per request (first delivery only): warnings on the raw values,
sex coding, clamping to the training ranges, scaling, network and SVM
probabilities, thresholds, mean, agreement, risk band and risk factors.

The only shuffle is the dedupe of deliveries by ``request_id``; everything
after it is a narrow projection. The bundle is collected once on the driver
(after a size check) and broadcast; the network and the kernel SVM run as
NumPy matrix products over Arrow batches in one ``pandas_udf``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiokit.functions import columns as C
from cardiokit.functions import numeric
from cardiokit.functions import presets as P
from cardiokit.sources.bundles import Bundle, network_layers

REQUEST_KEEP = ("request_id", "site_id", "submitted_at", "received_at")
SCALED = [f"x_{c}" for c in P.FEATURES]


# --------------------------------------------------------------------------
# Deliveries
# --------------------------------------------------------------------------

def first_deliveries(requests: DataFrame, with_counts: bool = False) -> DataFrame:
    """One row per ``request_id``: the earliest received row.

    Ties on ``received_at`` are broken by the other values, so the choice is
    deterministic. The aggregation is partial per task, so redeliveries
    collapse before the shuffle.
    """
    fields = ["received_at", "site_id", "submitted_at", *P.FEATURES]
    aggs = [F.min(F.struct(*fields)).alias("first")]
    if with_counts:
        aggs += [F.count(F.lit(1)).alias("deliveries"),
                 F.max("received_at").alias("last_received_at")]
    out = requests.groupBy("request_id").agg(*aggs)
    cols = ["request_id", *[F.col(f"first.{f}").alias(f) for f in fields]]
    if with_counts:
        cols += ["deliveries", "last_received_at"]
    return out.select(*cols)


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per request: site and submit time of the first arrival, arrival span, deliveries."""
    first = first_deliveries(requests, with_counts=True)
    return first.select(
        "request_id", "site_id", "submitted_at",
        F.col("received_at").alias("first_received_at"), "last_received_at",
        F.col("deliveries").cast("bigint").alias("deliveries"))


# --------------------------------------------------------------------------
# Row rules
# --------------------------------------------------------------------------

def clamped(name: str, ranges=P.CLAMP_RANGES) -> Column:
    lo, hi = ranges[name]
    value = C.nan_to_null(name) if name == "oldpeak" else F.col(name)
    return C.clamp(value, lo, hi)


def clamp_inputs(first: DataFrame, ranges=P.CLAMP_RANGES) -> DataFrame:
    """The five continuous inputs clipped to the training ranges; NaN becomes NULL."""
    return first.select("request_id", *[clamped(c, ranges).alias(c) for c in P.CONTINUOUS])


def clamp_audit(first: DataFrame, ranges=P.CLAMP_RANGES) -> DataFrame:
    """One row per request and input that clamping changed: before and after."""
    items = []
    for name in P.CONTINUOUS:
        before = (C.nan_to_null(name) if name == "oldpeak" else F.col(name)).cast("double")
        after = clamped(name, ranges).cast("double")
        changed = before.isNotNull() & (before != after)
        items.append(F.when(changed, F.struct(F.lit(name).alias("feature"),
                                              before.alias("before"), after.alias("after"))))
    changes = F.filter(F.array(*items), lambda s: s.isNotNull())
    return first.select("request_id", F.inline(changes))


def warnings_expr(rules=P.WARNING_RULES) -> Column:
    """Warning codes, in rule order, on the values as entered; NULL raises none."""
    return C.named_flags((code, C.compare(col, op, bound)) for code, col, op, bound in rules)


def input_warnings(first: DataFrame) -> DataFrame:
    return first.select("request_id", warnings_expr().alias("warnings"))


def risk_factors_expr(warnings: Column, rules=P.RISK_FACTOR_RULES, only_when_warned: bool = True) -> Column:
    """Risk factor names in rule order; thalach is checked after clamping."""
    flags = []
    for name, col, op, bound in rules:
        value = clamped(col) if col in P.CLAMP_RANGES and col == "thalach" else (
            C.nan_to_null(col) if col == "oldpeak" else F.col(col))
        flags.append((name, C.compare(value, op, bound)))
    factors = C.named_flags(flags)
    if only_when_warned:
        return F.when(F.size(warnings) > 0, factors)
    return factors


def risk_factors(first: DataFrame, only_when_warned: bool = True) -> DataFrame:
    w = warnings_expr()
    factors = risk_factors_expr(w, only_when_warned=only_when_warned)
    return first.select("request_id", factors.alias("risk_factors")).select(
        "request_id", "risk_factors",
        F.when(F.col("risk_factors").isNotNull(), F.size("risk_factors") > 0).alias("has_risk"))


def band_expr(mean_prob: Column, high: float = P.BAND_HIGH, medium: float = P.BAND_MEDIUM) -> Column:
    """'high' above ``high``, 'medium' above ``medium``, else 'low'; NULL stays NULL."""
    return (F.when(mean_prob.isNull(), F.lit(None).cast("string"))
            .when(mean_prob > high, F.lit("high"))
            .when(mean_prob > medium, F.lit("medium"))
            .otherwise(F.lit("low")))


# --------------------------------------------------------------------------
# Model inputs and scores
# --------------------------------------------------------------------------

def request_values(ranges=P.CLAMP_RANGES) -> list[Column]:
    """The 13 features of a request as doubles: sex coded, the rest clamped; NaN as NULL."""
    return [(C.request_sex("sex") if name == "sex" else clamped(name, ranges) if name in ranges else F.col(name))
            .cast("double").alias(name) for name in P.FEATURES]


def model_inputs(bundle: Bundle, ranges=P.CLAMP_RANGES) -> list[Column]:
    """The values of a request standardised with the bundle's scaler: ``x_<feature>``."""
    return [((v - F.lit(float(bundle.mean[k]))) / F.lit(float(bundle.scale[k]))).alias(f"x_{P.FEATURES[k]}")
            for k, v in enumerate(request_values(ranges))]


_SCORE_TYPE = T.StructType([
    T.StructField("ann_prob", T.DoubleType()),
    T.StructField("margin", T.DoubleType()),
    T.StructField("svm_prob", T.DoubleType()),
])


def model_parameters(bundle: Bundle) -> dict:
    """What :func:`model_outputs` needs of a bundle, small enough to broadcast."""
    return {
        "layers": bundle.network(),
        "kernel": bundle.svm_kernel,
        "coef": bundle.tensors.get("svm_coef"),
        "support": bundle.tensors.get("svm_support"),
        "dual": bundle.tensors.get("svm_dual"),
        "gamma": bundle.svm_gamma,
        "intercept": float(bundle.tensors["svm_intercept"][0, 0]),
        "a": float(bundle.platt_a),
        "b": float(bundle.platt_b),
    }


def model_outputs(x: np.ndarray, p: dict) -> np.ndarray:
    """Network probability, SVM margin and SVM probability of each row of scaled inputs; NaN where one is NaN."""
    found = np.full((x.shape[0], 3), np.nan)
    ok = ~np.isnan(x).any(axis=1)
    if ok.any():
        xo = x[ok]
        if p["kernel"] == "linear":
            margin = xo @ p["coef"][0] + p["intercept"]
        else:
            margin = numeric.rbf_margin(xo, p["support"], p["dual"][:, 0], p["gamma"], p["intercept"])
        found[ok] = np.column_stack([numeric.mlp_forward(xo, p["layers"]), margin,
                                     numeric.platt_probability(margin, p["a"], p["b"])])
    return found


def columns_as_matrix(cols) -> np.ndarray:
    return np.column_stack([c.to_numpy(dtype="float64", na_value=np.nan) for c in cols])


def scorer(spark, bundle: Bundle):
    """A ``pandas_udf`` over the 13 scaled inputs giving both models' outputs."""
    shared = spark.sparkContext.broadcast(model_parameters(bundle))

    @F.pandas_udf(_SCORE_TYPE)
    def score(*cols: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame(model_outputs(columns_as_matrix(cols), shared.value), columns=_SCORE_TYPE.names)
        return found.astype(object).where(found.notna(), None)

    return score


def network_scorer(spark, tensors: dict[str, np.ndarray]):
    """A ``pandas_udf`` over the 13 unscaled features, none missing, giving the network's probability."""
    shared = spark.sparkContext.broadcast((tensors["scaler_mean"], tensors["scaler_scale"], network_layers(tensors)))

    @F.pandas_udf("double")
    def score(*cols: pd.Series) -> pd.Series:
        mean, scale, layers = shared.value
        return pd.Series(numeric.mlp_forward((columns_as_matrix(cols) - mean) / scale, layers))

    return score


def with_scores(first: DataFrame, bundle: Bundle, prefix: str = "") -> DataFrame:
    """Adds ``ann_prob``, ``margin``, ``svm_prob`` (NULL for NULL or NaN inputs)."""
    score = scorer(first.sparkSession, bundle)
    scaled = first.select("*", *model_inputs(bundle))
    out = scaled.withColumn("_s", score(*[F.col(c) for c in SCALED])).drop(*SCALED)
    return out.select("*", *[F.col(f"_s.{f}").alias(f"{prefix}{f}")
                             for f in ("ann_prob", "margin", "svm_prob")]).drop("_s")


def mlp_score(first: DataFrame, bundle: Bundle) -> DataFrame:
    return with_scores(first, bundle).select("request_id", "ann_prob")


def svm_score(first: DataFrame, bundle: Bundle) -> DataFrame:
    return with_scores(first, bundle).select("request_id", "margin", "svm_prob")


def predictions(bundle: Bundle, prefix: str = "") -> list[Column]:
    """Threshold both probabilities: 1 when prob >= threshold; NULL stays NULL."""
    ann, svm = F.col(f"{prefix}ann_prob"), F.col(f"{prefix}svm_prob")
    return [(ann >= F.lit(bundle.ann_threshold)).cast("int").alias(f"{prefix}ann_pred"),
            (svm >= F.lit(bundle.svm_threshold)).cast("int").alias(f"{prefix}svm_pred")]


def vote(prefix: str = "") -> list[Column]:
    """Unweighted mean probability and prediction agreement; NULL if either is NULL."""
    mean = (F.col(f"{prefix}ann_prob") + F.col(f"{prefix}svm_prob")) / 2
    agree = F.col(f"{prefix}ann_pred") == F.col(f"{prefix}svm_pred")
    return [mean.alias(f"{prefix}mean_prob"), agree.alias(f"{prefix}agree")]


SCORE_COLUMNS = ("request_id", "site_id", "submitted_at", "warnings", "ann_prob", "svm_prob",
                 "ann_pred", "svm_pred", "mean_prob", "agree", "band", "risk_factors")


def score_records(first: DataFrame, bundle: Bundle) -> DataFrame:
    """Score every first delivery end to end (see the module docstring)."""
    warned = first.withColumn("warnings", warnings_expr())
    warned = warned.withColumn("risk_factors", risk_factors_expr(F.col("warnings")))
    scored = with_scores(warned, bundle)
    scored = scored.select("*", *predictions(bundle))
    scored = scored.select("*", *vote())
    scored = scored.withColumn("band", band_expr(F.col("mean_prob")))
    return scored.select(*SCORE_COLUMNS)


def apply_threshold(scored: DataFrame) -> DataFrame:
    return scored.select("request_id", "ann_pred", "svm_pred")


def ensemble_vote(scored: DataFrame) -> DataFrame:
    return scored.select("request_id", "mean_prob", "agree")


def risk_band(scored: DataFrame) -> DataFrame:
    return scored.select("request_id", "band")


def daily_risk_band_counts(scored: DataFrame) -> DataFrame:
    """Requests per submit day and band; NULL bands count as 'unscored'."""
    return (scored.select(F.to_date("submitted_at").alias("day"),
                          F.coalesce("band", F.lit("unscored")).alias("band"))
            .groupBy("day", "band").agg(F.count(F.lit(1)).cast("bigint").alias("requests")))


def model_agreement_by_site(scored: DataFrame) -> DataFrame:
    """Per site: requests, scored requests, agreements and agreement rate."""
    agg = scored.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("requests"),
        F.count("agree").cast("bigint").alias("scored"),
        F.count_if(F.col("agree")).cast("bigint").alias("agreements"))
    return agg.withColumn("agreement_rate", C.safe_ratio(F.col("agreements"), F.col("scored")))


def bundle_band_shift(first: DataFrame, bundle_a: Bundle, bundle_b: Bundle) -> DataFrame:
    """Counts of (band under A, band under B) over the same requests.

    Both bundles score in one projection over the deduplicated requests, so
    no join is needed to pair the bands.
    """
    base = first.withColumn("warnings", warnings_expr())
    out = base
    for tag, bundle in (("a_", bundle_a), ("b_", bundle_b)):
        out = with_scores(out, bundle, prefix=tag)
        out = out.select("*", *predictions(bundle, prefix=tag))
        out = out.select("*", *vote(prefix=tag))
        out = out.withColumn(f"band_{tag[0]}", F.coalesce(band_expr(F.col(f"{tag}mean_prob")),
                                                         F.lit("unscored")))
    counts = out.groupBy("band_a", "band_b").agg(F.count(F.lit(1)).alias("requests"))
    return counts.select("band_a", "band_b", F.col("requests").cast("bigint").alias("requests"),
                         (F.col("requests") / F.sum("requests").over(Window.partitionBy()))
                         .alias("share"))

"""Evaluation of scored models: ROC, AUC, thresholds, confusion and metrics.

Every operator takes a long table of ``(model, split, label, score)`` rows,
so it works for any classifier and any number of models. Exact duplicate
rows count once, and rows with a NULL label or a NULL or NaN score are left
out (:func:`usable_scores`).

Scores are first reduced to one row per (model, split, score) with positive
and negative counts; ties and hot score values collapse in the map-side
partial aggregation. Running sums over descending scores use the bucketed
offsets of :mod:`cardiokit.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiokit.functions import columns as C
from cardiokit.functions import presets as P
from cardiokit.operators import ranking

METRICS = ("accuracy", "precision", "recall", "f1", "auc")
INF = float("inf")


def usable_scores(df: DataFrame) -> DataFrame:
    """Exact duplicates once; NULL labels and NULL or NaN scores left out."""
    return (df.dropDuplicates()
            .filter(F.col("label").isNotNull() & F.col("score").isNotNull()
                    & ~F.isnan("score")))


def score_counts(scores: DataFrame, by=("model",)) -> DataFrame:
    """One row per group and distinct score with positive and negative counts."""
    return scores.groupBy(*by, "score").agg(
        F.count_if(F.col("label") == 1).alias("pos"),
        F.count_if(F.col("label") == 0).alias("neg"))


def class_totals(scores: DataFrame, by=("model",)) -> DataFrame:
    return scores.groupBy(*by).agg(
        F.count_if(F.col("label") == 1).alias("P"),
        F.count_if(F.col("label") == 0).alias("N"))


def roc_points(scores: DataFrame, by=("model",), buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Cumulative (tp, fp) at each distinct score, descending, unthinned.

    Adds P and N per group. Groups lacking a class are kept; callers filter.
    """
    by = list(by)
    counts = score_counts(scores, by)
    run = ranking.running_totals_desc(counts, by, "score", ["pos", "neg"], buckets)
    return (run.withColumnRenamed("total_pos", "P").withColumnRenamed("total_neg", "N")
            .withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
            .withColumnRenamed("prev_pos", "tp_prev").withColumnRenamed("prev_neg", "fp_prev")
            .withColumnRenamed("next_pos", "tp_next").withColumnRenamed("next_neg", "fp_next"))


def roc_curve(scores: DataFrame, by=("model",), buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """ROC points per group, collinear interior points dropped, origin first.

    An interior point is dropped when the second differences of both tp and
    fp are zero at it. Only groups with both classes are reported.
    """
    by = list(by)
    pts = roc_points(scores, by, buckets).filter((F.col("P") > 0) & (F.col("N") > 0))
    interior = F.col("tp_prev").isNotNull() & F.col("tp_next").isNotNull()
    flat = ((F.col("tp_next") - F.col("tp")) == (F.col("tp") - F.col("tp_prev"))) & (
        (F.col("fp_next") - F.col("fp")) == (F.col("fp") - F.col("fp_prev")))
    kept = pts.filter(~(interior & flat))
    numbered = ranking.ordinal_desc(kept, by, "score", start=1)
    body = numbered.select(*by, F.col("ordinal").alias("point"), F.col("score").alias("threshold"),
                           "tp", "fp", "P", "N")
    origin = (pts.select(*by, "P", "N").dropDuplicates(by)
              .select(*by, F.lit(0).alias("point"), F.lit(INF).alias("threshold"),
                      F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
                      "P", "N"))
    allpts = body.unionByName(origin)
    return allpts.select(*by, F.col("point").cast("int").alias("point"), "threshold",
                         F.col("tp").cast("bigint").alias("tp"), F.col("fp").cast("bigint").alias("fp"),
                         (F.col("fp") / F.col("N")).alias("fpr"), (F.col("tp") / F.col("P")).alias("tpr"))


def roc_auc(scores: DataFrame, by=("model", "split"), buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Area under the ROC curve: the share of (positive, negative) pairs the
    positive wins, a tie counting one half; 4 decimals; NULL with one class.

    Each distinct score contributes ``neg * (positives above + pos / 2)``,
    summed exactly in DECIMAL(38, 0).
    """
    by = list(by)
    pts = roc_points(scores, by, buckets)
    dec = "decimal(38,0)"
    above = F.col("tp") - F.col("pos")
    term = F.col("neg").cast(dec) * (2 * above + F.col("pos")).cast(dec)
    agg = pts.groupBy(*by).agg(F.sum(term).alias("twice"), F.first("P").alias("P"),
                               F.first("N").alias("N"))
    totals = class_totals(scores, by)
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.bround(F.col("twice").cast("double")
                          / (2.0 * F.col("P").cast("double") * F.col("N").cast("double")), 4))
    return (totals.join(agg.drop("P", "N"), by, "left")
            .select(*by, F.col("P").cast("bigint").alias("positives"),
                    F.col("N").cast("bigint").alias("negatives"), auc.alias("auc")))


def youden_threshold(scores: DataFrame, by=("model",), clip=P.THRESHOLD_CLIP,
                     buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """Threshold with the largest TPR - FPR, origin included, clipped.

    The first maximum in descending threshold order wins, so ties go to the
    higher threshold. J is compared exactly as ``tp * N - fp * P``.
    Groups with one class only get no row.
    """
    by = list(by)
    pts = roc_points(scores, by, buckets).filter((F.col("P") > 0) & (F.col("N") > 0))
    dec = "decimal(38,0)"
    key = F.col("tp").cast(dec) * F.col("N").cast(dec) - F.col("fp").cast(dec) * F.col("P").cast(dec)
    cand = pts.select(*by, key.alias("key"), F.col("score").alias("t"),
                      (F.col("tp") / F.col("P") - F.col("fp") / F.col("N")).alias("j"))
    origin = (pts.select(*by).dropDuplicates(by)
              .select(*by, F.lit(0).cast(dec).alias("key"), F.lit(INF).alias("t"), F.lit(0.0).alias("j")))
    best = (cand.unionByName(origin).groupBy(*by)
            .agg(F.max(F.struct("key", "t", "j")).alias("best")))
    lo, hi = clip
    t = F.col("best.t")
    return best.select(*by, F.col("best.j").alias("j"),
                       F.least(F.greatest(t, F.lit(lo)), F.lit(hi)).alias("threshold"))


def predict(scores: DataFrame, thresholds: DataFrame, by=("model",)) -> DataFrame:
    """Join each group's threshold (one row per group) and predict ``score >= t``."""
    return (scores.join(F.broadcast(thresholds.select(*by, "threshold")), list(by))
            .withColumn("predicted", (F.col("score") >= F.col("threshold")).cast("int")))


def confusion_cells(count: Column | int = 1) -> list[Column]:
    """Aggregates tn, fp, fn and tp of columns ``label`` and ``predicted``; each row stands for ``count`` rows."""
    y, p = F.col("label"), F.col("predicted")
    of = F.lit(count) if isinstance(count, int) else count
    cells = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
    return [F.sum(F.when((y == actual) & (p == guess), of).otherwise(0)).cast("bigint").alias(name)
            for name, (actual, guess) in cells.items()]


def confusion_counts(predicted: DataFrame, by=("model",)) -> DataFrame:
    """tn, fp, fn, tp per group (zero cells kept)."""
    return predicted.groupBy(*by).agg(F.first("threshold").alias("threshold"), *confusion_cells())


def confusion_matrix(counts: DataFrame, by=("model",)) -> DataFrame:
    """Long form: one row per (group, actual, predicted), zero counts kept."""
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")))
    return counts.select(*by, F.inline(cells))


def _ratio0(num, den):
    return F.coalesce(C.safe_ratio(num, den), F.lit(0.0))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Adds unrounded accuracy, precision, recall and f1 of class 1."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _ratio0(tp, tp + fp)
    recall = _ratio0(tp, tp + fn)
    f1 = _ratio0(2 * tp, 2 * tp + fp + fn)
    accuracy = _ratio0(tp + tn, tp + tn + fp + fn)
    return counts.select("*", accuracy.alias("accuracy"), precision.alias("precision"),
                         recall.alias("recall"), f1.alias("f1"))


def evaluate(scores: DataFrame, by=("model",), tune_split: str = "validation",
             test_split: str = "test", buckets: int = ranking.DEFAULT_BUCKETS) -> dict[str, DataFrame]:
    """Tune each group's threshold on ``tune_split`` rows, measure on ``test_split``.

    Returns ``thresholds``, ``counts`` (tn, fp, fn, tp and metrics, 4
    decimals, with AUC) and ``test`` (the usable test rows).
    """
    by = list(by)
    usable = usable_scores(scores)
    tune = usable.filter(F.col("split") == tune_split)
    test = usable.filter(F.col("split") == test_split)
    thresholds = youden_threshold(tune, by, buckets=buckets)
    counts = confusion_counts(predict(test, thresholds, by), by)
    auc = roc_auc(test, by, buckets=buckets).select(*by, "auc")
    metrics = metrics_from_counts(counts).join(auc, by, "left")
    rounded = metrics.select(
        *by, "threshold", "tn", "fp", "fn", "tp",
        *[F.bround(m, 4).alias(m) for m in ("accuracy", "precision", "recall", "f1")], "auc")
    return {"thresholds": thresholds, "counts": rounded, "test": test}


def binary_metrics(scores: DataFrame, **kw) -> DataFrame:
    """Threshold, accuracy, precision, recall, F1 and AUC per model on test rows."""
    return evaluate(scores, **kw)["counts"].select("model", "threshold", *METRICS)


def classification_report(counts: DataFrame, by=("model",)) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy and averages."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    total = tp + fp + fn + tn
    # Class 1 counts as positive; for class 0 the roles of the cells swap.
    p1, r1 = _ratio0(tp, tp + fp), _ratio0(tp, tp + fn)
    f1_1 = _ratio0(2 * tp, 2 * tp + fp + fn)
    p0, r0 = _ratio0(tn, tn + fn), _ratio0(tn, tn + fp)
    f1_0 = _ratio0(2 * tn, 2 * tn + fn + fp)
    s0, s1 = tn + fp, tp + fn
    acc = _ratio0(tp + tn, total)

    def row(label, p, r, f, s):
        return F.struct(F.lit(label).alias("row_label"), F.bround(p, 4).alias("precision"),
                        F.bround(r, 4).alias("recall"), F.bround(f, 4).alias("f1"),
                        s.cast("bigint").alias("support"))

    def weighted(a, b):
        return _ratio0(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total))
    return counts.select(*by, F.inline(rows))


def model_comparison(metrics: DataFrame) -> DataFrame:
    """Metrics side by side; ``best_<m>`` flags every model at the maximum."""
    everything = Window.partitionBy()
    flags = [F.coalesce(F.col(m) == F.max(m).over(everything), F.lit(False)).alias(f"best_{m}")
             for m in METRICS]
    return metrics.select("model", *METRICS, *flags)


def metric_winners(metrics: DataFrame, first: str = "ann", second: str = "svm") -> DataFrame:
    """One winner per metric: ``first`` only when strictly larger, else ``second``.

    NULL compares as lowest.
    """
    pivot = metrics.groupBy().agg(
        *[F.max(F.when(F.col("model") == first, F.col(m))).alias(f"{first}_{m}") for m in METRICS],
        *[F.max(F.when(F.col("model") == second, F.col(m))).alias(f"{second}_{m}") for m in METRICS])
    rows = []
    for k, m in enumerate(METRICS, start=1):
        a, b = F.col(f"{first}_{m}"), F.col(f"{second}_{m}")
        a_wins = a.isNotNull() & (b.isNull() | (a > b))
        rows.append(F.struct(F.lit(k).alias("position"), F.lit(m).alias("metric"),
                             a.alias(first), b.alias(second),
                             F.when(a_wins, F.lit(first.upper())).otherwise(F.lit(second.upper()))
                             .alias("winner")))
    return pivot.select(F.inline(F.array(*rows)))


def calibration_bins(scores: DataFrame, by=("model", "split"), bins: int = 10) -> DataFrame:
    """Reliability table: per group and probability bin, rows, mean score, observed rate.

    Bins are ``[k / bins, (k + 1) / bins)``, the last one closed; scores
    outside [0, 1] fall in the end bins. A well-calibrated model has
    ``observed_rate`` close to ``mean_score`` in every bin.
    """
    k = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (scores.withColumn("bin", k).groupBy(*by, "bin").agg(
                F.count(F.lit(1)).cast("bigint").alias("rows"),
                F.avg("score").alias("mean_score"),
                F.avg(F.col("label").cast("double")).alias("observed_rate"))
            .select(*by, "bin", (F.col("bin") / bins).alias("bin_start"),
                    ((F.col("bin") + 1) / bins).alias("bin_end"), "rows", "mean_score", "observed_rate"))

"""Evaluation jobs over stored hold-out scores (``holdout_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.operators import evaluate as ev, mcnemar
from cardiokit.sources import tables


def _usable(spark, folder):
    return ev.usable_scores(tables.holdout_scores(spark, folder))


def roc_curve(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Thinned ROC points per model on one split."""
    return ev.roc_curve(_usable(spark, folder).filter(F.col("split") == split))


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """AUC per model and split."""
    return ev.roc_auc(_usable(spark, folder), by=("model", "split"))


def youden_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Per model, the validation threshold maximising TPR - FPR."""
    return ev.youden_threshold(_usable(spark, folder).filter(F.col("split") == "validation"))


def _evaluation(spark, folder):
    return ev.evaluate(tables.holdout_scores(spark, folder))


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Actual vs predicted counts per model on test rows at the tuned threshold."""
    return ev.confusion_matrix(_evaluation(spark, folder)["counts"])


def binary_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics per model at the tuned threshold."""
    return _evaluation(spark, folder)["counts"].select("model", "threshold", *ev.METRICS)


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per-class report per model on test rows."""
    return ev.classification_report(_evaluation(spark, folder)["counts"])


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Test metrics side by side with best-value flags."""
    return ev.model_comparison(binary_metrics(spark, folder))


def metric_winners(spark: SparkSession, folder: str) -> DataFrame:
    """One winner per metric between the network and the SVM."""
    return ev.metric_winners(binary_metrics(spark, folder))


def evaluate_holdout_scores(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Tune on validation, measure on test; write metrics, confusion and ROC tables.

    The usable scores are materialised once in the shared folder, then the
    three tables are written under ``output``; the metrics table is returned.
    """
    out = output or session.new_output_dir(spark, "evaluate_holdout_scores")
    usable = session.cut_lineage(_usable(spark, folder))
    result = ev.evaluate(usable)
    result["counts"].write.mode("error").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    ev.confusion_matrix(metrics).write.mode("error").parquet(f"{out}/confusion")
    ev.roc_curve(result["test"]).write.mode("error").parquet(f"{out}/roc")
    return metrics.select("model", "threshold", "tn", "fp", "fn", "tp", *ev.METRICS)


def calibration_bins(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Predicted against observed positive rate per probability bin, model and split."""
    return ev.calibration_bins(_usable(spark, folder), bins=bins)


def model_difference_test(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the network and the SVM differ on the same test records by more than chance."""
    return mcnemar.difference_test(tables.holdout_scores(spark, folder))

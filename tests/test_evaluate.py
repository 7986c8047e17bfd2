"""ROC, AUC, thresholds and metrics: hand-computed cases and a brute force."""

import numpy as np
import pytest

from cardiokit.operators import evaluate as ev
from cardiokit.sources import tables
from conftest import folder

EIGHT = [(0.9, 1), (0.8, 1), (0.8, 0), (0.7, 1), (0.6, 0), (0.4, 1), (0.3, 0), (0.1, 0)]
SCHEMA = "record_id long, model string, split string, label int, score double"


def scores(spark, rows, model="m", split="test"):
    return spark.createDataFrame([(i, model, split, y, s) for i, (s, y) in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("buckets", [1, 2, 4096])
def test_roc_points_thinned(spark, buckets):
    pts = ev.roc_curve(scores(spark, EIGHT), buckets=buckets).orderBy("point").collect()
    assert [(p.tp, p.fp) for p in pts] == [(0, 0), (1, 0), (2, 1), (3, 1), (3, 2), (4, 2), (4, 4)]
    assert pts[0].threshold == float("inf") and [p.point for p in pts] == list(range(7))


def test_auc_and_youden(spark):
    df = scores(spark, EIGHT)
    assert ev.roc_auc(df).first().auc == 0.7812
    best = ev.youden_threshold(df).first()
    assert best.threshold == 0.7 and best.j == 0.5


def test_youden_origin_and_clip(spark):
    a = scores(spark, [(0.9, 0), (0.1, 1)], model="a")
    b = scores(spark, [(0.10, 1), (0.05, 0)], model="b")
    c = scores(spark, [(0.5, 1), (0.6, 1)], model="c")
    got = {r.model: r.threshold for r in ev.youden_threshold(a.union(b).union(c)).collect()}
    assert got == {"a": 0.75, "b": 0.15}


def test_metrics_at_tuned_threshold(spark):
    df = scores(spark, EIGHT, split="validation").union(scores(spark, EIGHT, split="test"))
    row = ev.evaluate(df)["counts"].first()
    assert (row.tp, row.fp, row.fn, row.tn) == (3, 1, 1, 3)
    assert (row.accuracy, row.precision, row.recall, row.f1, row.auc) == (0.75, 0.75, 0.75, 0.75, 0.7812)


def test_no_predicted_positives_gives_zero(spark):
    val = scores(spark, [(0.9, 1), (0.1, 0)], split="validation")
    test = scores(spark, [(0.1, 1), (0.2, 0)], split="test")
    row = ev.evaluate(val.union(test))["counts"].first()
    assert (row.precision, row.recall, row.f1) == (0.0, 0.0, 0.0)


def test_comparison_ties_flag_both_and_svm_wins(spark):
    m = spark.createDataFrame([("ann", 0.5, 0.8, 0.7, 0.6, 0.9, 0.8), ("svm", 0.5, 0.8, 0.6, 0.6, 0.8, None)],
                              "model string, threshold double, accuracy double, precision double, "
                              "recall double, f1 double, auc double")
    flags = {r.model: r for r in ev.model_comparison(m).collect()}
    assert flags["ann"].best_accuracy and flags["svm"].best_accuracy
    assert flags["ann"].best_auc and not flags["svm"].best_auc
    win = {r.metric: r.winner for r in ev.metric_winners(m).collect()}
    assert win == {"accuracy": "SVM", "precision": "ANN", "recall": "SVM", "f1": "ANN", "auc": "ANN"}


def test_auc_matches_pairwise_brute_force(spark):
    raw = tables.holdout_scores(spark, folder("odd"))
    usable = ev.usable_scores(raw)
    got = {(r.model, r.split): r.auc for r in ev.roc_auc(usable).collect()}
    pdf = usable.toPandas()
    for (model, split), auc in got.items():
        part = pdf[(pdf.model == model) & (pdf.split == split)]
        pos = part[part.label == 1].score.to_numpy()
        neg = part[part.label == 0].score.to_numpy()
        wins = (pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()
        assert auc == pytest.approx(round(wins / (len(pos) * len(neg)), 4), abs=1e-12)


def test_classification_report_rows(spark):
    df = scores(spark, EIGHT, split="validation").union(scores(spark, EIGHT, split="test"))
    rows = {r.row_label: r for r in ev.classification_report(ev.evaluate(df)["counts"]).collect()}
    assert list(rows) == ["0", "1", "accuracy", "macro avg", "weighted avg"] or set(rows) == {
        "0", "1", "accuracy", "macro avg", "weighted avg"}
    assert rows["accuracy"].support == 8 and rows["0"].support == 4
    assert np.isclose(rows["macro avg"].f1, 0.75)


def test_calibration_bins_against_pandas(spark):
    usable = ev.usable_scores(tables.holdout_scores(spark, folder("sf0.001")))
    got = {(r.model, r.split, r.bin): (r.rows, r.observed_rate) for r in ev.calibration_bins(usable).collect()}
    pdf = usable.toPandas()
    pdf["bin"] = np.clip(np.floor(pdf.score * 10), 0, 9).astype(int)
    exp = pdf.groupby(["model", "split", "bin"]).label.agg(["count", "mean"])
    assert len(got) == len(exp)
    for key, (n, rate) in got.items():
        assert n == exp.loc[key, "count"] and rate == pytest.approx(exp.loc[key, "mean"])

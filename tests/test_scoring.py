"""Row rules and bundle scoring on small requests built here."""

import datetime as dt
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiokit.functions import numeric
from cardiokit.operators import scoring
from cardiokit.plans import requests as jobs
from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables
from conftest import folder

DEFAULT = dict(age=50, sex="Male", cp=2, trestbps=120, chol=220, fbs=0, restecg=0, thalach=155,
               exang=0, oldpeak=0.0, slope=2, ca=0, thal=0)
T0 = dt.datetime(2025, 3, 1, 8, 0)


def requests(spark, rows):
    """Scoring requests in the stored layout; the values are made up for the tests."""
    out = []
    for k, r in enumerate(rows, start=1):
        v = {**DEFAULT, **r}
        out.append((v.get("request_id", k), 1, T0, v.get("received_at", T0), v["age"], v["sex"], v["cp"],
                    v["trestbps"], v["chol"], v["fbs"], v["restecg"], v["thalach"], v["exang"],
                    v["oldpeak"], v["slope"], v["ca"], v["thal"]))
    return spark.createDataFrame(out, tables.SCORE_REQUESTS)


def test_clamp_and_audit(spark):
    df = scoring.first_deliveries(requests(spark, [{"age": 20}, {"age": 50}, {"age": 80}, {"age": None},
                                                   {"oldpeak": float("nan")}, {"oldpeak": 7.0}]))
    got = {r.request_id: (r.age, r.oldpeak) for r in scoring.clamp_inputs(df).collect()}
    assert got == {1: (29, 0.0), 2: (50, 0.0), 3: (77, 0.0), 4: (None, 0.0), 5: (50, None), 6: (50, 6.2)}
    audit = sorted((r.request_id, r.feature, r.before, r.after) for r in scoring.clamp_audit(df).collect())
    assert audit == [(1, "age", 20.0, 29.0), (3, "age", 80.0, 77.0), (6, "oldpeak", 7.0, 6.2)]


def test_warnings_and_risk_factors(spark):
    df = scoring.first_deliveries(requests(spark, [{}, {"exang": 1}, {"exang": 1, "ca": 2},
                                                   {"cp": 3, "ca": None, "thalach": 90, "chol": 140, "trestbps": 94}]))
    w = {r.request_id: r.warnings for r in scoring.input_warnings(df).collect()}
    assert w == {1: [], 2: [], 3: ["ca"], 4: ["cp", "thalach", "chol", "trestbps"]}
    f = {r.request_id: (r.risk_factors, r.has_risk) for r in scoring.risk_factors(df).collect()}
    assert f[1] == (None, None) and f[2] == (None, None)
    assert f[3] == (["ca > 0", "exang"], True)
    assert f[4] == (["cp == 3", "thalach"], True)


def test_band_edges(spark):
    df = spark.createDataFrame([(0.4,), (0.41,), (0.65,), (0.66,), (None,)], "p double")
    got = [r.b for r in df.select(scoring.band_expr(F.col("p")).alias("b")).collect()]
    assert got == ["low", "medium", "medium", "high", None]


def test_first_delivery_wins(spark):
    df = requests(spark, [{"request_id": 7, "received_at": T0 + dt.timedelta(hours=5)},
                          {"request_id": 7, "received_at": T0}, {"request_id": 7, "received_at": T0}])
    d = scoring.dedupe_requests(df).first()
    assert d.deliveries == 3 and d.first_received_at == T0 and d.last_received_at == T0 + dt.timedelta(hours=5)


@pytest.fixture(scope="module")
def stored(spark):
    path = folder("sf0.001")
    return path, tables.bundles(spark, path), tables.bundle_weights(spark, path)


def test_bundle_checks_pass_and_fail(spark, stored):
    _, b, w = stored
    assert all(r.is_valid for r in bnd.bundle_checks(b, w).collect())
    broken = w.filter(~((F.col("tensor") == "ann_w2") & (F.col("i") == 3) & (F.col("j") == 4)))
    broken = broken.withColumn("value", F.when(F.col("tensor") == "scaler_scale", F.lit(0.0)).otherwise(F.col("value")))
    bad = bnd.bundle_checks(b.withColumn("ann_threshold", F.lit(1.5)), broken).collect()
    assert all(r.problems == ["ann_w2", "scaler_scale", "threshold"] for r in bad)


@pytest.mark.parametrize("rank", [1, 2, 3])
def test_scores_match_numpy_forward_pass(spark, stored, rank):
    _, b, w = stored
    bundle = bnd.load_bundle(b, w, bnd.latest_bundle_id(b, rank))
    df = requests(spark, [{}, {"age": 90, "sex": "female", "cp": 3, "chol": 100}, {"oldpeak": float("nan")},
                          {"thal": None}])
    got = {r.request_id: r for r in scoring.score_records(scoring.first_deliveries(df), bundle).collect()}
    x = np.array([[50, 1, 2, 120, 220, 0, 0, 155, 0, 0.0, 2, 0, 0],
                  [77, 0, 3, 120, 126, 0, 0, 155, 0, 0.0, 2, 0, 0]], dtype=float)
    xs = (x - bundle.mean) / bundle.scale
    ann = numeric.mlp_forward(xs, bundle.network())
    if bundle.svm_kernel == "linear":
        margin = xs @ bundle.tensors["svm_coef"][0] + bundle.tensors["svm_intercept"][0, 0]
    else:
        k = np.exp(-bundle.svm_gamma * ((xs[:, None, :] - bundle.tensors["svm_support"][None]) ** 2).sum(2))
        margin = k @ bundle.tensors["svm_dual"][:, 0] + bundle.tensors["svm_intercept"][0, 0]
    svm = 1 / (1 + np.exp(bundle.platt_a * margin + bundle.platt_b))
    for k, rid in enumerate((1, 2)):
        assert got[rid].ann_prob == pytest.approx(ann[k], rel=1e-9)
        assert got[rid].svm_prob == pytest.approx(svm[k], rel=1e-9)
        assert got[rid].ann_pred == int(ann[k] >= bundle.ann_threshold)
        assert got[rid].mean_prob == pytest.approx((ann[k] + svm[k]) / 2, rel=1e-9)
    for rid in (3, 4):
        r = got[rid]
        assert (r.ann_prob, r.svm_prob, r.ann_pred, r.mean_prob, r.agree, r.band) == (None,) * 6


def test_scoring_plan_has_one_shuffle(spark, stored):
    path, b, w = stored
    bundle = bnd.load_bundle(b, w)
    plan = scoring.score_records(scoring.first_deliveries(tables.score_requests(spark, path)), bundle)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("Exchange hashpartitioning") == 1


def test_band_shift_with_itself_is_diagonal(spark, stored):
    path, b, w = stored
    bundle = bnd.load_bundle(b, w)
    first = scoring.first_deliveries(tables.score_requests(spark, path))
    rows = scoring.bundle_band_shift(first, bundle, bundle).collect()
    assert all(r.band_a == r.band_b for r in rows)
    assert sum(r.requests for r in rows) == first.count()


def test_scores_with_bundles_of_another_folder(spark, stored, tmp_path):
    path, b, w = stored
    bundle = replace(bnd.load_bundle(b, w), bundle_id=7, platt_b=1.5)
    bnd.save_bundles(*bnd.bundle_frames(spark, bundle), str(tmp_path))
    got = {r.request_id: r.svm_prob for r in jobs.score_records(spark, path, models=str(tmp_path)).collect()}
    direct = scoring.score_records(scoring.first_deliveries(tables.score_requests(spark, path)), bundle)
    assert got == {r.request_id: r.svm_prob for r in direct.collect()}
    own = {r.request_id: r.svm_prob for r in jobs.score_records(spark, path).collect()}
    assert got != own and got.keys() == own.keys()

"""Bundles on labelled rows, in patient groups and on past requests, against plain NumPy."""

import datetime as dt
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from cardiokit.functions import presets as P
from cardiokit.operators import clean, review, scoring
from cardiokit.plans import requests as jobs
from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables
from conftest import folder


@pytest.fixture(scope="module")
def bundles(spark):
    path = folder("sf0.001")
    return bnd.valid_bundles(tables.bundles(spark, path), tables.bundle_weights(spark, path))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = clean.clean_rows(tables.heart_rows(spark, folder("odd"))).where("target in (0, 1)").limit(3000)
    rows = spark.createDataFrame(rows.toPandas(), rows.schema)
    return rows, rows.toPandas()


def outputs(frame, bundle):
    x = (frame[list(P.FEATURES)].to_numpy(float) - bundle.mean) / bundle.scale
    found = scoring.model_outputs(x, scoring.model_parameters(bundle))
    return {"ann": (found[:, 0], bundle.ann_threshold), "svm": (found[:, 2], bundle.svm_threshold)}


def cells(y, guess):
    return tuple(int(((y == a) & (guess == p)).sum()) for a, p in ((0, 0), (0, 1), (1, 0), (1, 1)))


def test_every_bundle_is_measured(spark, bundles, labelled):
    rows, frame = labelled
    y = frame["target"].to_numpy()
    got = {(r.bundle_id, r.model): r for r in review.evaluate_bundles(rows, [b for _, b in bundles]).collect()}
    assert len(got) == 2 * len(bundles) == 6
    for _, bundle in bundles:
        for model, (prob, threshold) in outputs(frame, bundle).items():
            r = got[bundle.bundle_id, model]
            tn, fp, fn, tp = cells(y, prob >= threshold)
            assert (r.tn, r.fp, r.fn, r.tp) == (tn, fp, fn, tp)
            gap = prob[y == 1][:, None] - prob[y == 0]
            assert r.auc == pytest.approx(((gap > 0) + (gap == 0) / 2).mean(), abs=6e-5)
            assert r.recall == pytest.approx(tp / (tp + fn), abs=6e-5) and r.f1 == pytest.approx(2 * tp / (2 * tp + fp + fn), abs=6e-5)


def test_no_rows_and_no_bundles(spark, bundles, labelled):
    empty = review.evaluate_bundles(labelled[0].limit(0), [bundles[0][1]]).collect()
    assert [(r.tn, r.tp, r.accuracy, r.auc) for r in empty] == [(0, 0, 0.0, None)] * 2
    assert review.evaluate_bundles(labelled[0], []).collect() == []


def test_errors_in_each_group(bundles, labelled):
    rows, frame = labelled
    bundle = bundles[-1][1]
    got = {(r.model, r.patient_group): r for r in review.errors_by_group(rows, bundle).collect()}
    wanted = {}
    for model, (prob, threshold) in outputs(frame, bundle).items():
        scored = frame.assign(guess=prob >= threshold)
        wanted[model, "all"] = scored
        for names in [(c,) for c in P.CODED] + list(combinations(P.CODED, 2)):
            for values, own in scored.groupby(list(names)):
                wanted[model, ",".join(f"{c}={v}" for c, v in zip(names, values))] = own
    assert got.keys() == wanted.keys()
    for key, own in wanted.items():
        tn, fp, fn, tp = cells(own["target"].to_numpy(), own["guess"].to_numpy())
        r = got[key]
        assert (r.tn, r.fp, r.fn, r.tp) == (tn, fp, fn, tp)
        assert r.miss_rate == (fn / (fn + tp) if fn + tp else None)
        assert r.false_alarm_rate == (fp / (fp + tn) if fp + tn else None)


def test_requests_whose_risk_rose(spark, bundles):
    path = folder("odd")
    scored = {b.bundle_id: {r.request_id: r for r in jobs.score_records(spark, path, b.bundle_id).collect()} for _, b in bundles}
    newest = bundles[-1][1].bundle_id
    wanted = {}
    for r in scoring.first_deliveries(tables.score_requests(spark, path)).collect():
        in_force = [b.bundle_id for created, b in bundles if created <= r.received_at]
        if in_force:
            old, new = scored[in_force[-1]][r.request_id], scored[newest][r.request_id]
            if new.band and review.BANDS.index(new.band) > review.BANDS.index(old.band):
                wanted[r.request_id] = (in_force[-1], old.band, new.band)
    got = jobs.raised_risk_requests(spark, path).collect()
    assert {r.request_id: (r.then_bundle_id, r.then_band, r.now_band) for r in got} == wanted and wanted
    assert all(r.now_prob > r.then_prob for r in got)


def test_one_bundle_or_bundles_of_one_time(spark, bundles):
    first = scoring.first_deliveries(tables.score_requests(spark, folder("sf0.001")))
    assert review.raised_risk(first, []).count() == review.raised_risk(first, bundles[:1]).count() == 0
    early = dt.datetime(2020, 1, 1)
    same = [(early, replace(b, bundle_id=k)) for k, (_, b) in enumerate(bundles)]
    assert review.raised_risk(first, same).count() == 0

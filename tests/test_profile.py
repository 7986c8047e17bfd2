"""Profile statistics on hand-computed cases and against NumPy."""

import math

import numpy as np
import pytest

from cardiokit.operators import profile
from cardiokit.sources import tables
from conftest import folder
from test_clean import frame


def test_describe_quartiles_linear(spark):
    df = frame(spark, [{"age": a} for a in (1, 2, 3, 4)])
    row = {r.feature: r for r in profile.describe_numeric(df).collect()}["age"]
    assert (row.q25, row.q50, row.q75) == (1.75, 2.5, 3.25)
    assert row["count"] == 4 and row.mean == 2.5 and row.std == round(np.std([1, 2, 3, 4], ddof=1), 3)


def test_box_quartiles_hazen_and_whiskers(spark):
    df = frame(spark, [{"age": a, "target": 0} for a in (1, 2, 3, 4)])
    row = [r for r in profile.box_stats(df).collect() if r.feature == "age"][0]
    assert (row.q1, row.median, row.q3) == (1.5, 2.5, 3.5)
    assert (row.lower_whisker, row.upper_whisker) == (1.0, 4.0)


def test_box_outliers_beyond_whiskers(spark):
    ages = [50, 51, 52, 53, 54, 55, 56, 90]
    df = frame(spark, [{"age": a, "target": 1} for a in ages])
    out = [(r.feature, r.value) for r in profile.box_outliers(df).collect() if r.feature == "age"]
    assert out == [("age", 90.0)]


def test_correlation_example_and_constant(spark):
    pairs = [(1, 1), (2, None), (3, 2), (4, 5), (None, 9)]
    df = frame(spark, [{"age": a, "cp": b, "fbs": 1} for a, b in pairs])
    r = {(x.a, x.b): x.r for x in profile.correlation_matrix(df).collect()}
    assert len(r) == 196
    assert r[("age", "cp")] == pytest.approx(0.891042, abs=1e-6)
    assert r[("cp", "age")] == r[("age", "cp")]
    assert r[("age", "age")] == 1.0
    assert r[("fbs", "age")] is None and r[("fbs", "fbs")] is None


def test_correlation_matches_pandas(spark):
    raw = tables.heart_rows(spark, folder("odd"))
    got = {(x.a, x.b): x.r for x in profile.correlation_matrix(raw).collect()}
    pdf = raw.toPandas()
    pdf["sex"] = pdf["sex"].map({"male": 1, "female": 0})
    cols = list(profile.P.CLEAN_COLUMNS)
    expected = pdf[cols].astype(float).corr()
    for (a, b), v in got.items():
        e = expected.loc[a, b]
        assert (v is None and math.isnan(e)) or v == pytest.approx(e, abs=1e-9)


def test_histogram_width_and_decimal_bins(spark):
    df = frame(spark, [{"oldpeak": v} for v in (0.0, 0.3, 2.9, 6.2)])
    rows = [r for r in profile.histogram(df).collect() if r.feature == "oldpeak"]
    starts = sorted((r.bin_start, r.bin_end, r["count"]) for r in rows)
    # width 0.5 gives 13 bins over 0.0-6.2; 0.2 would give 32
    assert starts == [(0.0, 0.5, 2), (2.5, 3.0, 1), (6.0, 6.5, 1)]


def test_histogram_by_class_shares_edges(spark):
    df = frame(spark, [{"age": 30, "target": 0}, {"age": 70, "target": 1}, {"age": 31, "target": 1}])
    rows = [r for r in profile.histogram_by_class(df).collect() if r.feature == "age"]
    assert sorted((r.target, r.bin_start, r["count"]) for r in rows) == [(0, 30.0, 1), (1, 30.0, 1), (1, 70.0, 1)]
    assert {r.bin_end - r.bin_start for r in rows} == {5.0}


def test_violin_density_matches_numpy(spark):
    values = [40, 41, 41, 45, 50, 52, 60, 61]
    df = frame(spark, [{"age": v, "target": 0} for v in values])
    rows = sorted((r.point, r.x, r.density) for r in profile.violin_density(df).collect()
                  if r.feature == "age" and r.target == 0)
    v = np.array(values, dtype=float)
    n = len(v)
    s = v.std(ddof=1)
    pos = lambda p: min(max(n * p + 0.5, 1), n)
    srt = np.sort(v)
    q = lambda p: srt[math.floor(pos(p)) - 1] + (pos(p) - math.floor(pos(p))) * (srt[math.ceil(pos(p)) - 1] - srt[math.floor(pos(p)) - 1])
    h = max(1.059 * min(s, (q(0.75) - q(0.25)) / 1.349) * n ** -0.2, 0.01 * (v.max() - v.min()))
    grid = np.linspace(v.min() - 2 * h, v.max() + 2 * h, 100)
    dens = np.exp(-0.5 * ((grid[:, None] - v[None, :]) / h) ** 2).sum(1) / (n * h * math.sqrt(2 * math.pi))
    assert len(rows) == 100
    assert np.allclose([r[1] for r in rows], grid) and np.allclose([r[2] for r in rows], dens)


def test_box_stats_approx_within_rank_error(spark):
    raw = tables.heart_rows(spark, folder("sf0.01"))
    exact = {(r.feature, r.target): r for r in profile.box_stats(raw).collect()}
    approx = {(r.feature, r.target): r for r in profile.box_stats_approx(raw).collect()}
    assert exact.keys() == approx.keys()
    for k, a in approx.items():
        assert a.n == exact[k].n
        for name in ("q1", "median", "q3"):
            assert abs(getattr(a, name) - getattr(exact[k], name)) <= 5


def test_target_correlation_order(spark):
    rows = profile.target_correlation(tables.heart_rows(spark, folder("sf0.001"))).collect()
    rs = [r.r for r in rows if r.r is not None]
    assert [r.rank for r in rows] == list(range(1, 14))
    assert rs == sorted(rs)

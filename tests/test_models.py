"""Model training properties: closed forms, kernels, calibration, gradients."""

import numpy as np
import pyarrow as pa
import pytest

from cardiokit.functions import numeric
from cardiokit.functions import presets as P
from cardiokit.operators import clean
from cardiokit.plans import training
from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables

from conftest import folder


def labelled(spark, points, weight=1.0):
    rows = [(i, [float(v) for v in x], int(y), weight, i % 5) for i, (x, y) in enumerate(points)]
    return spark.createDataFrame(rows, "record_id long, features array<double>, target int, weight double, fold int")


def _xor(n=30, seed=1):
    rng = np.random.default_rng(seed)
    pts = []
    for cx, cy, y in ((-2, -2, 0), (2, 2, 0), (-2, 2, 1), (2, -2, 1)):
        for p in rng.normal(0, 0.3, (n, 2)):
            pts.append(([cx + p[0], cy + p[1]], y))
    return pts


def test_fresh_network_beside_a_stored_one(spark, scratch):
    path = folder("sf0.001")
    rows = training.mlp_score_holdout(spark, path, max_epochs=25, output=f"{scratch}/net").toPandas()
    split = training.stratified_split(spark, path).where("split = 'test'").toPandas()
    assert sorted(rows["record_id"]) == sorted(split["record_id"])
    y, fresh = rows["target"].to_numpy(), rows["fresh_prob"].to_numpy()
    assert (fresh[y == 1][:, None] > fresh[y == 0]).mean() >= 0.75
    features = spark.read.parquet(f"{path}/heart_rows.parquet").where("record_id in (%s)" % ",".join(map(str, rows["record_id"])))
    stored = bnd.load_bundle(tables.bundles(spark, path), tables.bundle_weights(spark, path))
    x = clean.complete_rows(features).toPandas().set_index("record_id").loc[rows["record_id"], list(P.FEATURES)].to_numpy(float)
    assert np.allclose(rows["stored_prob"], numeric.mlp_forward((x - stored.mean) / stored.scale, stored.network()))

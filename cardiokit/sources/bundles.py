"""Fitted model bundles: validation, loading, saving.

A bundle is one row of ``bundles`` (kernel, SVM and Platt parameters,
thresholds) plus its tensors in ``bundle_weights``, one row per cell.
Scoring loads a bundle once on the driver, after checking its shape, and
ships the arrays to executors as a broadcast variable: 112 bytes for each
support vector, however many a bundle has.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit.functions import presets as P
from cardiokit.sources import tables

N_FEATURES = len(P.FEATURES)
H1, H2 = P.HIDDEN_UNITS

# Expected tensor shapes; None rows means "m", the number of support vectors.
COMMON_SHAPES = {
    "scaler_mean": (1, N_FEATURES),
    "scaler_scale": (1, N_FEATURES),
    "ann_w1": (N_FEATURES, H1),
    "ann_b1": (1, H1),
    "ann_w2": (H1, H2),
    "ann_b2": (1, H2),
    "ann_w3": (H2, 1),
    "ann_b3": (1, 1),
    "svm_intercept": (1, 1),
}
KERNEL_SHAPES = {
    "linear": {"svm_coef": (1, N_FEATURES)},
    "rbf": {"svm_support": (None, N_FEATURES), "svm_dual": (None, 1)},
}


def expected_shapes(spark: SparkSession) -> DataFrame:
    """(svm_kernel, tensor, rows, cols); rows NULL means one per support vector."""
    rows = []
    for kernel, extra in KERNEL_SHAPES.items():
        for tensor, (r, c) in {**COMMON_SHAPES, **extra}.items():
            rows.append((kernel, tensor, r, c))
    return spark.createDataFrame(rows, "svm_kernel string, tensor string, rows int, cols int")


def bundle_checks(bundles: DataFrame, weights: DataFrame) -> DataFrame:
    """One row per bundle: ``bundle_id, svm_kernel, is_valid, problems``.

    A tensor fails unless it has every cell of its shape exactly once with a
    finite value (and a positive ``scaler_scale``). RBF bundles need
    ``svm_support`` and ``svm_dual`` with the same m >= 1 and a positive
    ``svm_gamma``; both thresholds must lie in [0, 1].
    """
    spark = bundles.sparkSession
    stats = weights.groupBy("bundle_id", "tensor").agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_distinct("i", "j").alias("distinct_cells"),
        F.min("i").alias("min_i"), F.max("i").alias("max_i"),
        F.min("j").alias("min_j"), F.max("j").alias("max_j"),
        F.count_if(F.col("value").isNull() | F.isnan("value")
                   | (F.abs("value") == F.lit(float("inf")))).alias("bad_values"),
        F.count_if(F.col("value") <= 0).alias("non_positive"))
    support = (stats.filter(F.col("tensor") == "svm_support")
               .select("bundle_id", (F.col("max_i") + 1).alias("m")))
    wanted = bundles.select("bundle_id", "svm_kernel").join(expected_shapes(spark), "svm_kernel")
    wanted = wanted.join(support, "bundle_id", "left")
    rows = F.coalesce(F.col("rows"), F.col("m"))
    joined = wanted.join(stats, ["bundle_id", "tensor"], "left")
    ok = (F.col("cells").isNotNull() & rows.isNotNull() & (rows >= 1)
          & (F.col("cells") == rows * F.col("cols"))
          & (F.col("distinct_cells") == F.col("cells"))
          & (F.col("min_i") >= 0) & (F.col("max_i") < rows)
          & (F.col("min_j") >= 0) & (F.col("max_j") < F.col("cols"))
          & (F.col("bad_values") == 0)
          & ((F.col("tensor") != "scaler_scale") | (F.col("non_positive") == 0)))
    failing = joined.groupBy("bundle_id").agg(
        F.collect_list(F.when(~F.coalesce(ok, F.lit(False)), F.col("tensor"))).alias("bad_tensors"))
    gamma_bad = (F.col("svm_kernel") == "rbf") & ~F.coalesce(
        (F.col("svm_gamma") > 0) & (F.col("svm_gamma") < F.lit(float("inf"))), F.lit(False))
    thr_ok = F.coalesce(
        (F.col("ann_threshold") >= 0) & (F.col("ann_threshold") <= 1)
        & (F.col("svm_threshold") >= 0) & (F.col("svm_threshold") <= 1), F.lit(False))
    extra = F.filter(F.array(F.when(gamma_bad, F.lit("svm_gamma")),
                             F.when(~thr_ok, F.lit("threshold"))), lambda x: x.isNotNull())
    known_kernel = F.col("svm_kernel").isin(*KERNEL_SHAPES.keys())
    problems = F.array_sort(F.concat(
        F.coalesce(F.col("bad_tensors"), F.array().cast("array<string>")), extra,
        F.when(known_kernel, F.array().cast("array<string>")).otherwise(F.array(F.lit("svm_kernel")))))
    return (bundles.join(failing, "bundle_id", "left")
            .select("bundle_id", "svm_kernel", (F.size(problems) == 0).alias("is_valid"),
                    problems.alias("problems")))


def network_layers(t: dict[str, np.ndarray]) -> list[np.ndarray]:
    return [t["ann_w1"], t["ann_b1"][0], t["ann_w2"], t["ann_b2"][0], t["ann_w3"], t["ann_b3"][0]]


@dataclass(frozen=True)
class Bundle:
    """The arrays of one fitted bundle, ready to broadcast."""

    bundle_id: int
    svm_kernel: str
    svm_c: float
    svm_gamma: float | None
    platt_a: float
    platt_b: float
    ann_threshold: float
    svm_threshold: float
    cv_f1: float
    tensors: dict = field(repr=False)

    @property
    def mean(self) -> np.ndarray:
        return self.tensors["scaler_mean"][0]

    @property
    def scale(self) -> np.ndarray:
        return self.tensors["scaler_scale"][0]

    def network(self) -> list[np.ndarray]:
        return network_layers(self.tensors)


def latest_bundle_id(bundles: DataFrame, rank: int = 1) -> int:
    """The bundle with the ``rank``-th latest ``created_at`` (1 = latest)."""
    rows = (bundles.select("bundle_id", "created_at")
            .orderBy(F.desc("created_at"), F.desc("bundle_id")).limit(rank).collect())
    if len(rows) < rank:
        raise ValueError(f"fewer than {rank} bundles")
    return int(rows[rank - 1]["bundle_id"])


def arrays(cells: DataFrame) -> dict[str, np.ndarray]:
    """Tensors from their cells, which come to the driver as columns, 16 bytes a cell and its name's number."""
    table = cells.select("tensor", "i", "j", "value").toArrow().combine_chunks()
    names = table["tensor"].combine_chunks().dictionary_encode()
    i, j, value = (table[c].to_numpy() for c in ("i", "j", "value"))
    tensors = {}
    for k, name in enumerate(names.dictionary.to_pylist()):
        own = names.indices.to_numpy() == k
        tensors[name] = np.zeros((i[own].max() + 1, j[own].max() + 1))
        tensors[name][i[own], j[own]] = value[own]
    return tensors


def linear_planes(weights: DataFrame, bundle_ids: list[int]) -> dict[int, np.ndarray]:
    """Weights of the raw features, and the intercept, of valid linear bundles."""
    needed = weights.filter(F.col("bundle_id").isin(bundle_ids)
                            & F.col("tensor").isin("scaler_mean", "scaler_scale", "svm_coef", "svm_intercept"))
    cells = needed.select("bundle_id", "tensor", "j", "value").toPandas()
    planes = {}
    for bundle_id, own in cells.groupby("bundle_id"):
        mean, scale, coef, intercept = (own[own["tensor"] == name].sort_values("j")["value"].to_numpy() for name in (
            "scaler_mean", "scaler_scale", "svm_coef", "svm_intercept"))
        planes[int(bundle_id)] = np.append(coef / scale, intercept - mean @ (coef / scale))
    return planes


def load_bundle(bundles: DataFrame, weights: DataFrame, bundle_id: int | None = None,
                check: bool = True) -> Bundle:
    """Check and collect one bundle (default: the latest created)."""
    if bundle_id is None:
        bundle_id = latest_bundle_id(bundles)
    head = bundles.filter(F.col("bundle_id") == bundle_id).collect()
    if len(head) != 1:
        raise ValueError(f"bundle {bundle_id} not found once")
    if check:
        verdict = bundle_checks(bundles.filter(F.col("bundle_id") == bundle_id),
                                weights.filter(F.col("bundle_id") == bundle_id)).collect()[0]
        if not verdict["is_valid"]:
            raise ValueError(f"bundle {bundle_id} is not valid: {verdict['problems']}")
    cells = weights.filter(F.col("bundle_id") == bundle_id)
    tensors = arrays(cells)
    h = head[0]
    return Bundle(
        bundle_id=int(h["bundle_id"]), svm_kernel=h["svm_kernel"], svm_c=h["svm_c"],
        svm_gamma=h["svm_gamma"], platt_a=h["platt_a"], platt_b=h["platt_b"],
        ann_threshold=h["ann_threshold"], svm_threshold=h["svm_threshold"],
        cv_f1=h["cv_f1"], tensors=tensors)


def valid_bundles(bundles: DataFrame, weights: DataFrame) -> list[tuple[dt.datetime, Bundle]]:
    """Every valid bundle with the time it was created, oldest first; equal times in order of their ids."""
    heads = (bundles.join(bundle_checks(bundles, weights).where("is_valid").select("bundle_id"), "bundle_id")
             .select("created_at", "bundle_id").orderBy("created_at", "bundle_id").collect())
    return [(created, load_bundle(bundles, weights, bundle_id, check=False)) for created, bundle_id in heads]


def weight_cells(spark: SparkSession, bundle_id: int, tensors: dict[str, np.ndarray]) -> DataFrame:
    """Tensors as rows of ``bundle_weights``, one per cell."""
    cells = [(bundle_id, name, int(i), int(j), float(arr[i, j]))
             for name, arr in tensors.items()
             for i in range(arr.shape[0]) for j in range(arr.shape[1])]
    return spark.createDataFrame(cells, tables.BUNDLE_WEIGHTS)


def bundle_frames(spark: SparkSession, bundle: Bundle, created_at=None):
    """The bundle as (bundles row, bundle_weights rows) DataFrames."""
    created = created_at or dt.datetime.now().replace(microsecond=0)
    head = spark.createDataFrame(
        [(bundle.bundle_id, created, bundle.svm_kernel, float(bundle.svm_c),
          None if bundle.svm_gamma is None else float(bundle.svm_gamma),
          float(bundle.platt_a), float(bundle.platt_b), float(bundle.ann_threshold),
          float(bundle.svm_threshold), float(bundle.cv_f1))],
        tables.BUNDLES)
    return head, weight_cells(spark, bundle.bundle_id, bundle.tensors)


def save_bundles(bundles: DataFrame, weights: DataFrame, folder: str) -> None:
    """Write bundles in the stored form scoring reads (``bundles``, ``bundle_weights``)."""
    bundles.write.mode("error").parquet(tables.table_path(folder, "bundles"))
    weights.write.mode("error").parquet(tables.table_path(folder, "bundle_weights"))


def same_values(a: Bundle, b: Bundle) -> bool:
    """True when two bundles hold identical parameters and tensors."""
    scalars = ("bundle_id", "svm_kernel", "svm_c", "platt_a", "platt_b", "ann_threshold",
               "svm_threshold", "cv_f1")
    if any(getattr(a, s) != getattr(b, s) for s in scalars):
        return False
    ga, gb = a.svm_gamma, b.svm_gamma
    if (ga is None) != (gb is None) or (ga is not None and not math.isclose(ga, gb, rel_tol=0, abs_tol=0)):
        return False
    if a.tensors.keys() != b.tensors.keys():
        return False
    return all(np.array_equal(a.tensors[k], b.tensors[k]) for k in a.tensors)

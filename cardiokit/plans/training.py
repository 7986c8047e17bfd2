"""Training jobs: split, scale, fit both models, tune thresholds, compare.

All jobs start from the clean training table. The split table (clean rows
with split and fold) is written once to the shared checkpoint folder, which
cuts the lineage of the dedupe and the rank windows and lets every fit
reread stored rows after a lost executor; scaled features are a projection
over it.
"""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.functions import presets as P
from cardiokit.operators import clean, evaluate as ev, mlp, scoring, split as S, svm
from cardiokit.plans import requests
from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables


class Prepared:
    """Clean rows with split, fold and scaled ``features``, plus the fitted scaler."""

    def __init__(self, spark: SparkSession, folder: str, seed: int = P.SEED):
        self.spark = spark
        # Quotas, ranks and rows each read the clean rows; without this, each would clean them anew.
        rows = clean.clean_rows(tables.heart_rows(spark, folder)).persist()
        assigned = session.cut_lineage(S.stratified_split(rows, seed=seed))
        rows.unpersist()
        self.assigned = assigned
        self.scaler = S.Scaler.fit(assigned.filter(F.col("split") == "train"))
        # A narrow projection over the stored split: no second materialisation needed.
        self.scaled = assigned.select(
            "record_id", "split", "fold", P.LABEL, self.scaler.array().alias("features"))

    def part(self, name: str) -> DataFrame:
        return self.scaled.filter(F.col("split") == name)

    def train_weighted(self) -> DataFrame:
        return S.with_class_weights(self.part("train"))


def stratified_split(spark: SparkSession, folder: str, seed: int = P.SEED) -> DataFrame:
    """Every clean row with its split, exact stratified quotas, from a seed."""
    rows = clean.clean_rows(tables.heart_rows(spark, folder))
    return S.stratified_split(rows, seed=seed).select("record_id", P.LABEL, "split")


def stratified_folds(spark: SparkSession, folder: str, seed: int = P.SEED) -> DataFrame:
    """Train rows with their cross-validation fold."""
    rows = clean.clean_rows(tables.heart_rows(spark, folder))
    return (S.stratified_split(rows, seed=seed).filter(F.col("split") == "train")
            .select("record_id", P.LABEL, "fold"))


def class_weights(spark: SparkSession, folder: str, seed: int = P.SEED) -> DataFrame:
    """Balanced class weights of the train rows."""
    rows = clean.clean_rows(tables.heart_rows(spark, folder))
    return S.class_weights(S.stratified_split(rows, seed=seed).filter(F.col("split") == "train"))


def standardize(spark: SparkSession, folder: str, seed: int = P.SEED) -> DataFrame:
    """Every clean row scaled with train-only means and population stds."""
    rows = clean.clean_rows(tables.heart_rows(spark, folder))
    assigned = S.stratified_split(rows, seed=seed)
    scaler = S.Scaler.fit(assigned.filter(F.col("split") == "train"))
    return scaler.transform(assigned)


def rbf_features(spark: SparkSession, folder: str, gamma: str = "scale",
                 landmarks: int = P.N_LANDMARKS, seed: int = P.SEED) -> DataFrame:
    """Kernel values between every clean row and ``landmarks`` training rows."""
    prep = Prepared(spark, folder, seed)
    train = prep.part("train")
    g = svm.resolve_gamma(gamma, train)
    ids, z = svm.pick_landmarks(train, landmarks, seed)
    return svm.kernel_values(prep.scaled, ids, z, g)


def svm_linear_train(spark: SparkSession, folder: str, c: float = 1.0, seed: int = P.SEED) -> DataFrame:
    """Coefficients per feature and the intercept of the class-weighted linear SVM."""
    prep = Prepared(spark, folder, seed)
    model = svm.fit_linear_svm(prep.train_weighted(), c)
    rows = [(name, float(v)) for name, v in zip(P.FEATURES, model.coef)]
    rows.append(("intercept", model.intercept))
    return spark.createDataFrame(rows, "feature string, value double")


def svm_rbf_train(spark: SparkSession, folder: str, c: float = 1.0, gamma: str = "scale",
                  landmarks: int = P.N_LANDMARKS, seed: int = P.SEED) -> DataFrame:
    """A class-weighted RBF SVM, as landmark rows with dual coefficients.

    The decision value is ``sum_k dual_k exp(-gamma |x - z_k|^2) + intercept``;
    each row also carries the train and validation AUC of the fitted model.
    """
    prep = Prepared(spark, folder, seed)
    model = svm.fit_svm(prep.train_weighted(), c, "rbf", gamma, landmarks, seed)
    z, dual = model.support()
    scored = model.margins(prep.scaled.filter(F.col("split").isin("train", "validation")))
    auc = ev.roc_auc(scored.select("split", F.col(P.LABEL).alias("label"),
                                   F.col("margin").alias("score")), by=("split",)).collect()
    aucs = {r["split"]: r["auc"] for r in auc}
    rows = [(int(i), float(a), float(model.gamma), float(model.linear.intercept),
             aucs.get("train"), aucs.get("validation"))
            for i, a in zip(model.nystrom.landmark_ids, dual)]
    return spark.createDataFrame(
        rows, "landmark_id bigint, dual double, gamma double, intercept double, "
              "train_auc double, validation_auc double")


def _grid(prep: Prepared, grid=None, landmarks: int = P.N_LANDMARKS, seed: int = P.SEED):
    train = prep.part("train").select("record_id", P.LABEL, "fold", "features")
    return train, *svm.grid_search(train, grid=grid, n_landmarks=landmarks, seed=seed)


def _svm_tensors(prep: Prepared, model: svm.KernelModel) -> dict[str, np.ndarray]:
    """The scaler and everything the fitted SVM needs to score a row, as bundle tensors."""
    tensors = {"scaler_mean": np.array([prep.scaler.mean]), "scaler_scale": np.array([prep.scaler.scale]),
               "svm_intercept": np.array([[model.linear.intercept]])}
    if model.kernel == "linear":
        return tensors | {"svm_coef": model.linear.coef.reshape(1, -1)}
    z, dual = model.support()
    return tensors | {"svm_support": z, "svm_dual": dual.reshape(-1, 1)}


def svm_grid_search(spark: SparkSession, folder: str, landmarks: int = P.N_LANDMARKS,
                    seed: int = P.SEED, output: str | None = None) -> DataFrame:
    """Five-fold F1 of every candidate; refit the best on all train rows and save it.

    The refitted model's parameters and cross-validated score are written
    as JSON to ``best`` under ``output`` (default: the shared checkpoint
    folder), its scaler and SVM tensors to ``weights``, one row per cell as
    in a bundle.
    """
    prep = Prepared(spark, folder, seed)
    train, rows, _models = _grid(prep, landmarks=landmarks, seed=seed)
    best = next(r for r in rows if r[4])
    c, kernel, gamma, score, _ = best
    model = svm.fit_svm(prep.train_weighted(), c, kernel, gamma, landmarks, seed)
    out = output or session.new_output_dir(spark, "svm_grid_search")
    info = {"c": c, "kernel": kernel, "gamma": gamma, "gamma_value": model.gamma,
            "cv_f1": score, "intercept": model.linear.intercept}
    spark.createDataFrame([(json.dumps(info),)], "value string").write.mode("error").text(f"{out}/best")
    bnd.weight_cells(spark, 0, _svm_tensors(prep, model)).drop("bundle_id").write.mode("error").parquet(f"{out}/weights")
    return spark.createDataFrame(rows, "c double, kernel string, gamma string, mean_f1 double, is_best boolean")


def platt_calibration(spark: SparkSession, folder: str, landmarks: int = P.N_LANDMARKS,
                      seed: int = P.SEED) -> DataFrame:
    """Platt's sigmoid on out-of-fold margins of the chosen SVM."""
    prep = Prepared(spark, folder, seed)
    train, rows, models = _grid(prep, landmarks=landmarks, seed=seed)
    c, kernel, gamma, _score, _ = next(r for r in rows if r[4])
    margins = svm.out_of_fold_margins(train, models, c, kernel, gamma)
    a, b = svm.platt_scaling(margins)
    return spark.createDataFrame([(a, b)], "platt_a double, platt_b double")


def _network(prep: Prepared, max_epochs: int = P.MAX_EPOCHS, seed: int = P.SEED):
    train = prep.train_weighted().select("record_id", "features", F.col(P.LABEL).alias("label"), "weight")
    val = prep.part("validation").select("features", F.col(P.LABEL).alias("label"))
    return mlp.train_network(train, val, seed=seed, max_epochs=max_epochs)


def mlp_train(spark: SparkSession, folder: str, max_epochs: int = P.MAX_EPOCHS, seed: int = P.SEED,
              output: str | None = None) -> DataFrame:
    """Train the network; save its weights with the scaler; return the weight cells."""
    return _save_network(Prepared(spark, folder, seed), max_epochs, seed, output).filter(F.col("tensor").startswith("ann_"))


def _save_network(prep: Prepared, max_epochs: int, seed: int, output: str | None) -> DataFrame:
    """Train the network and write its weights and scaler, one row per cell."""
    net = _network(prep, max_epochs, seed)
    weights = mlp.weights_frame(prep.spark, net)
    scaler_rows = ([("scaler_mean", 0, j, m) for j, m in enumerate(prep.scaler.mean)]
                   + [("scaler_scale", 0, j, s) for j, s in enumerate(prep.scaler.scale)])
    out = output or session.new_output_dir(prep.spark, "mlp_train")
    weights.unionByName(prep.spark.createDataFrame(scaler_rows, weights.schema)).write.mode("error").parquet(out)
    return prep.spark.read.parquet(out)


def mlp_score_holdout(spark: SparkSession, folder: str, bundle_id: int | None = None, max_epochs: int = P.MAX_EPOCHS,
                      seed: int = P.SEED, output: str | None = None) -> DataFrame:
    """Test rows under a network trained now and under a stored bundle's, to see what retraining would change.

    The new network learns from train rows, stops on validation rows, is
    saved to ``output`` and scores from there; no value is clamped.
    """
    prep = Prepared(spark, folder, seed)
    fresh = bnd.arrays(_save_network(prep, max_epochs, seed, output))
    stored = bnd.load_bundle(tables.bundles(spark, folder), tables.bundle_weights(spark, folder), bundle_id).tensors
    values = [F.col(c).cast("double") for c in P.FEATURES]
    return prep.assigned.where("split = 'test'").select(
        "record_id", P.LABEL, scoring.network_scorer(spark, fresh)(*values).alias("fresh_prob"),
        scoring.network_scorer(spark, stored)(*values).alias("stored_prob"))


def mlp_history(spark: SparkSession, folder: str, max_epochs: int = P.MAX_EPOCHS,
                seed: int = P.SEED) -> DataFrame:
    """Per-epoch losses, accuracies and learning rate of the network's training run."""
    prep = Prepared(spark, folder, seed)
    return mlp.history_frame(spark, _network(prep, max_epochs, seed))


def train_and_compare(spark: SparkSession, folder: str, max_epochs: int = P.MAX_EPOCHS,
                      landmarks: int = P.N_LANDMARKS, seed: int = P.SEED,
                      output: str | None = None) -> DataFrame:
    """Clean, split, scale, train both models, tune thresholds, save, compare.

    Validation rows alone drive early stopping, the learning-rate schedule
    and both thresholds; test rows are touched only for the final metrics.
    Writes the bundle (scaler, weights, thresholds, Platt parameters,
    training history) and the metrics, confusion and ROC tables under
    ``output``; returns one row per model.
    """
    out = output or session.new_output_dir(spark, "train_and_compare")
    prep = Prepared(spark, folder, seed)
    sizes = {r["split"]: r["n"] for r in prep.scaled.groupBy("split")
             .agg(F.count(F.lit(1)).alias("n")).collect()}

    net = _network(prep, max_epochs, seed)
    train, rows, models = _grid(prep, landmarks=landmarks, seed=seed)
    c, kernel, gamma, cv_f1, _ = next(r for r in rows if r[4])
    final = svm.fit_svm(prep.train_weighted(), c, kernel, gamma, landmarks, seed)
    platt_a, platt_b = svm.platt_scaling(svm.out_of_fold_margins(train, models, c, kernel, gamma))

    tensors = net.tensors() | _svm_tensors(prep, final)
    draft = bnd.Bundle(bundle_id=0, svm_kernel=final.kernel, svm_c=c,
                       svm_gamma=final.gamma, platt_a=platt_a, platt_b=platt_b,
                       ann_threshold=0.5, svm_threshold=0.5, cv_f1=cv_f1, tensors=tensors)

    scores = _holdout_scores(prep, draft)
    usable = session.cut_lineage(scores)
    result = ev.evaluate(usable)
    thresholds = {r["model"]: r["threshold"] for r in result["thresholds"].collect()}
    bundle_id = int(dt.datetime.now().strftime("%Y%m%d%H%M%S"))
    final_bundle = bnd.Bundle(bundle_id=bundle_id, svm_kernel=final.kernel, svm_c=c,
                              svm_gamma=final.gamma, platt_a=platt_a, platt_b=platt_b,
                              ann_threshold=thresholds["ann"], svm_threshold=thresholds["svm"],
                              cv_f1=cv_f1, tensors=tensors)
    head, cells = bnd.bundle_frames(spark, final_bundle)
    bnd.save_bundles(head, cells, f"{out}/bundle")
    mlp.history_frame(spark, net).write.mode("error").parquet(f"{out}/bundle/history")
    result["counts"].write.mode("error").parquet(f"{out}/metrics")
    metrics = spark.read.parquet(f"{out}/metrics")
    ev.confusion_matrix(metrics).write.mode("error").parquet(f"{out}/confusion")
    ev.roc_curve(result["test"]).write.mode("error").parquet(f"{out}/roc")
    return metrics.select(
        "model", "threshold", *ev.METRICS,
        F.lit(sizes.get("train", 0)).cast("bigint").alias("train_rows"),
        F.lit(sizes.get("validation", 0)).cast("bigint").alias("validation_rows"),
        F.lit(sizes.get("test", 0)).cast("bigint").alias("test_rows"))


def train_and_score(spark: SparkSession, folder: str, max_epochs: int = P.MAX_EPOCHS,
                    landmarks: int = P.N_LANDMARKS, seed: int = P.SEED, output: str | None = None) -> DataFrame:
    """Train both models on the labelled rows and score every request with the saved bundle.

    ``output`` (default: a fresh folder below the shared one) gets all that
    ``train_and_compare`` writes; its ``bundle`` folder is what the scoring
    jobs take as ``models``. Requests are read after the bundle is saved.
    """
    out = output or session.new_output_dir(spark, "train_and_score")
    train_and_compare(spark, folder, max_epochs, landmarks, seed, out)
    saved = tables.bundles(spark, f"{out}/bundle").select("ann_threshold", "svm_threshold").first()
    scored = requests.score_records(spark, folder, models=f"{out}/bundle")
    first = scored.columns[:scored.columns.index("ann_pred")]
    return scored.select(*first, *[F.lit(saved[name]).alias(name) for name in saved.asDict()],
                         *scored.columns[len(first):])


def _holdout_scores(prep: Prepared, bundle: bnd.Bundle) -> DataFrame:
    """Both models' probabilities on validation and test rows, in long form."""
    rows = prep.scaled.filter(F.col("split").isin("validation", "test"))
    score = scoring.scorer(prep.spark, bundle)
    scored = rows.withColumn("_s", score(*[F.col("features")[k] for k in range(len(P.FEATURES))]))
    long = scored.select("record_id", "split", F.col(P.LABEL).alias("label"), F.inline(F.array(
        F.struct(F.lit("ann").alias("model"), F.col("_s.ann_prob").alias("score")),
        F.struct(F.lit("svm").alias("model"), F.col("_s.svm_prob").alias("score")))))
    return long.select("record_id", "model", "split", "label", "score")

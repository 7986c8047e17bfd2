"""Scoring and monitoring jobs over the request feed (``score_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.operators import clean, explain, requests as req, review, scoring, svm
from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables


def _first(spark, folder):
    return scoring.first_deliveries(tables.score_requests(spark, folder))


def _bundle(spark, folder, bundle_id=None, models=None):
    """A bundle of the folder ``models``, such as a training job writes; by default of the requests' own."""
    folder = models or folder
    return bnd.load_bundle(tables.bundles(spark, folder), tables.bundle_weights(spark, folder), bundle_id)


def _valid_bundles(spark, folder):
    return bnd.valid_bundles(tables.bundles(spark, folder), tables.bundle_weights(spark, folder))


def dedupe_requests(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.dedupe_requests(tables.score_requests(spark, folder))


def clamp_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.clamp_inputs(_first(spark, folder))


def clamp_audit(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.clamp_audit(_first(spark, folder))


def input_warnings(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.input_warnings(_first(spark, folder))


def risk_factors(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.risk_factors(_first(spark, folder))


def mlp_score(spark: SparkSession, folder: str, bundle_id: int | None = None,
              models: str | None = None) -> DataFrame:
    return scoring.mlp_score(_first(spark, folder), _bundle(spark, folder, bundle_id, models))


def svm_score(spark: SparkSession, folder: str, bundle_id: int | None = None,
              models: str | None = None) -> DataFrame:
    return scoring.svm_score(_first(spark, folder), _bundle(spark, folder, bundle_id, models))


def score_records(spark: SparkSession, folder: str, bundle_id: int | None = None,
                  models: str | None = None) -> DataFrame:
    """Score every request's first delivery with a stored bundle (default: latest).

    ``models`` names the folder of the bundles where they lie apart from the requests.
    """
    return scoring.score_records(_first(spark, folder), _bundle(spark, folder, bundle_id, models))


def apply_threshold(spark: SparkSession, folder: str, bundle_id: int | None = None,
                    models: str | None = None) -> DataFrame:
    return scoring.apply_threshold(score_records(spark, folder, bundle_id, models))


def ensemble_vote(spark: SparkSession, folder: str, bundle_id: int | None = None,
                  models: str | None = None) -> DataFrame:
    return scoring.ensemble_vote(score_records(spark, folder, bundle_id, models))


def risk_band(spark: SparkSession, folder: str, bundle_id: int | None = None,
              models: str | None = None) -> DataFrame:
    return scoring.risk_band(score_records(spark, folder, bundle_id, models))


def daily_risk_band_counts(spark: SparkSession, folder: str, bundle_id: int | None = None,
                           models: str | None = None) -> DataFrame:
    return scoring.daily_risk_band_counts(score_records(spark, folder, bundle_id, models))


def model_agreement_by_site(spark: SparkSession, folder: str, bundle_id: int | None = None,
                            models: str | None = None) -> DataFrame:
    return scoring.model_agreement_by_site(score_records(spark, folder, bundle_id, models))


def bundle_band_shift(spark: SparkSession, folder: str, bundle_a: int | None = None,
                      bundle_b: int | None = None) -> DataFrame:
    """Band pairs under two bundles (default: second latest vs latest)."""
    b = tables.bundles(spark, folder)
    a_id = bundle_a if bundle_a is not None else bnd.latest_bundle_id(b, 2)
    b_id = bundle_b if bundle_b is not None else bnd.latest_bundle_id(b, 1)
    return scoring.bundle_band_shift(_first(spark, folder), _bundle(spark, folder, a_id),
                                     _bundle(spark, folder, b_id))


def explain_scores(spark: SparkSession, folder: str, bundle_id: int | None = None,
                   models: str | None = None) -> DataFrame:
    """What each input adds to a request's mean probability of disease."""
    return explain.explain_scores(_first(spark, folder), _bundle(spark, folder, bundle_id, models))


def raised_risk_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests in a higher risk band today than under the bundle in force when they arrived."""
    return review.raised_risk(_first(spark, folder), _valid_bundles(spark, folder))


def evaluate_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Both models of every valid bundle, measured on the clean labelled rows."""
    found = [bundle for _, bundle in _valid_bundles(spark, folder)]
    return review.evaluate_bundles(clean.clean_rows(tables.heart_rows(spark, folder)), found)


def errors_by_patient_group(spark: SparkSession, folder: str, bundle_id: int | None = None) -> DataFrame:
    """Missed disease and false alarms of a bundle's models per group of patients."""
    return review.errors_by_group(clean.clean_rows(tables.heart_rows(spark, folder)), _bundle(spark, folder, bundle_id))


def site_request_quality(spark: SparkSession, folder: str, lateness: str = "1 hour") -> DataFrame:
    return req.site_request_quality(tables.score_requests(spark, folder), lateness)


def request_feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    clean_rows = clean.clean_rows(tables.heart_rows(spark, folder))
    return req.request_feature_drift(clean_rows, tables.score_requests(spark, folder))


def load_model_bundle(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Check every stored bundle; store the valid ones and confirm a reload is identical.

    Valid bundles are written in the stored form scoring reads, under
    ``output`` (default: a fresh folder in the shared checkpoint folder);
    each is then reloaded and compared value by value.
    """
    b, w = tables.bundles(spark, folder), tables.bundle_weights(spark, folder)
    checks = bnd.bundle_checks(b, w)
    valid = [r["bundle_id"] for r in checks.filter("is_valid").select("bundle_id").collect()]
    if valid:
        out = output or session.new_output_dir(spark, "load_model_bundle")
        keep = F.col("bundle_id").isin(valid)
        bnd.save_bundles(b.filter(keep), w.filter(keep).dropDuplicates(["bundle_id", "tensor", "i", "j"]), out)
        sb, sw = tables.bundles(spark, out), tables.bundle_weights(spark, out)
        for bundle_id in valid:
            if not bnd.same_values(bnd.load_bundle(b, w, bundle_id), bnd.load_bundle(sb, sw, bundle_id)):
                raise RuntimeError(f"bundle {bundle_id} changed on its round trip")
    return checks


def support_vector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Support vectors per class of each stored SVM.

    RBF bundles store their support vectors; for a linear bundle they are
    the clean rows on or inside the margin, ``y (w . x + b) <= 1``, counted
    for all linear bundles in one scan. An invalid linear bundle has nulls.
    """
    b, w = tables.bundles(spark, folder), tables.bundle_weights(spark, folder)
    dual = (w.filter(F.col("tensor") == "svm_dual")
            .join(b.filter(F.col("svm_kernel") == "rbf").select("bundle_id"), "bundle_id"))
    rbf = dual.groupBy("bundle_id").agg(
        F.count_if(F.col("value") < 0).alias("sv0"), F.count_if(F.col("value") > 0).alias("sv1"),
        F.count(F.lit(1)).alias("total")).withColumn("ratio", F.lit(None).cast("double"))
    is_linear = bnd.bundle_checks(b, w).where("svm_kernel = 'linear'").select("bundle_id", "is_valid").collect()
    planes = bnd.linear_planes(w, [r["bundle_id"] for r in is_linear if r["is_valid"]])
    allparts = rbf.unionByName(svm.margin_counts(clean.clean_rows(tables.heart_rows(spark, folder)), planes)
                               .withColumn("ratio", F.try_divide(F.col("total").cast("double"), F.col("rows"))).drop("rows"))
    invalid = [(r["bundle_id"],) for r in is_linear if not r["is_valid"]]
    if invalid:
        allparts = allparts.unionByName(spark.createDataFrame(invalid, "bundle_id bigint"), allowMissingColumns=True)
    rows = F.array(F.struct(F.lit(0).alias("target"), F.col("sv0").alias("support_vectors")),
                   F.struct(F.lit(1).alias("target"), F.col("sv1").alias("support_vectors")))
    return allparts.select("bundle_id", F.inline(rows), "total", "ratio").select(
        "bundle_id", "target", F.col("support_vectors").cast("bigint"), F.col("total").cast("bigint"), "ratio")

"""Readers for the stored tables, with declared schemas.

Each table lives in a folder as ``<folder>/<name>.parquet``. Reading with an
explicit schema keeps types fixed whatever the writer inferred, and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_CLINICAL = [
    T.StructField("age", T.IntegerType()),
    T.StructField("sex", T.StringType()),
    T.StructField("cp", T.IntegerType()),
    T.StructField("trestbps", T.IntegerType()),
    T.StructField("chol", T.IntegerType()),
    T.StructField("fbs", T.IntegerType()),
    T.StructField("restecg", T.IntegerType()),
    T.StructField("thalach", T.IntegerType()),
    T.StructField("exang", T.IntegerType()),
    T.StructField("oldpeak", T.DoubleType()),
    T.StructField("slope", T.IntegerType()),
    T.StructField("ca", T.IntegerType()),
    T.StructField("thal", T.IntegerType()),
]

HEART_ROWS = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("row_number", T.IntegerType(), False),
        T.StructField("loaded_at", T.TimestampNTZType(), False),
    ]
    + _CLINICAL
    + [
        T.StructField("target", T.IntegerType()),
        T.StructField("unnamed_14", T.StringType()),
        T.StructField("attributes", T.StringType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("submitted_at", T.TimestampNTZType(), False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
    + _CLINICAL
)

WORKBOOKS = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("modification_time", T.TimestampNTZType(), False),
        T.StructField("length", T.LongType(), False),
        T.StructField("content", T.BinaryType(), False),
    ]
)

BUNDLES = T.StructType(
    [
        T.StructField("bundle_id", T.LongType(), False),
        T.StructField("created_at", T.TimestampNTZType(), False),
        T.StructField("svm_kernel", T.StringType(), False),
        T.StructField("svm_c", T.DoubleType(), False),
        T.StructField("svm_gamma", T.DoubleType()),
        T.StructField("platt_a", T.DoubleType(), False),
        T.StructField("platt_b", T.DoubleType(), False),
        T.StructField("ann_threshold", T.DoubleType(), False),
        T.StructField("svm_threshold", T.DoubleType(), False),
        T.StructField("cv_f1", T.DoubleType(), False),
    ]
)

BUNDLE_WEIGHTS = T.StructType(
    [
        T.StructField("bundle_id", T.LongType(), False),
        T.StructField("tensor", T.StringType(), False),
        T.StructField("i", T.IntegerType(), False),
        T.StructField("j", T.IntegerType(), False),
        T.StructField("value", T.DoubleType(), False),
    ]
)

HOLDOUT_SCORES = T.StructType(
    [
        T.StructField("record_id", T.LongType(), False),
        T.StructField("model", T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("label", T.IntegerType()),
        T.StructField("score", T.DoubleType()),
    ]
)

SCHEMAS = {
    "heart_rows": HEART_ROWS,
    "score_requests": SCORE_REQUESTS,
    "workbooks": WORKBOOKS,
    "bundles": BUNDLES,
    "bundle_weights": BUNDLE_WEIGHTS,
    "holdout_scores": HOLDOUT_SCORES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def heart_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "heart_rows")


def score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "score_requests")


def holdout_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "holdout_scores")


def workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "workbooks")


def bundles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bundles")


def bundle_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "bundle_weights")

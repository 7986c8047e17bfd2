"""Exploratory profile jobs over the raw labelled rows (``heart_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.operators import profile as prof
from cardiokit.sources import tables


def _rows(spark, folder):
    return tables.heart_rows(spark, folder)


def target_summary(spark: SparkSession, folder: str) -> DataFrame:
    return prof.target_summary(_rows(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return prof.class_distribution(_rows(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return prof.describe_numeric(_rows(spark, folder))


def describe_numeric_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.describe_numeric_approx(_rows(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return prof.histogram(_rows(spark, folder))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return prof.category_counts(_rows(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return prof.correlation_matrix(_rows(spark, folder))


def histogram_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return prof.histogram_by_class(_rows(spark, folder))


def counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return prof.counts_by_class(_rows(spark, folder))


def density_2d(spark: SparkSession, folder: str) -> DataFrame:
    return prof.density_2d(_rows(spark, folder))


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return prof.box_stats(_rows(spark, folder))


def box_stats_approx(spark: SparkSession, folder: str) -> DataFrame:
    return prof.box_stats_approx(_rows(spark, folder))


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return prof.box_outliers(_rows(spark, folder))


def violin_density(spark: SparkSession, folder: str) -> DataFrame:
    return prof.violin_density(_rows(spark, folder))


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return prof.target_correlation(_rows(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return prof.preview(_rows(spark, folder))


SECTIONS = {
    "target_summary": prof.target_summary,
    "class_distribution": prof.class_distribution,
    "describe_numeric": prof.describe_numeric,
    "histogram": prof.histogram,
    "category_counts": prof.category_counts,
    "correlation_matrix": prof.correlation_matrix,
    "target_correlation": prof.target_correlation,
    "histogram_by_class": prof.histogram_by_class,
    "counts_by_class": prof.counts_by_class,
    "density_2d": prof.density_2d,
    "box_stats": prof.box_stats,
    "violin_density": prof.violin_density,
    "preview": prof.preview,
}


def profile_heart_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Run every profile section and write each result table.

    Each section scans only the columns it needs straight from the stored
    Parquet table; that costs less than writing a copy of the raw rows to
    share between sections. Returns one row per section: its name, row
    count and where it was written.
    """
    out = output or session.new_output_dir(spark, "profile_heart_table")
    raw = _rows(spark, folder)
    index = []
    for name, fn in SECTIONS.items():
        path = f"{out}/{name}"
        fn(raw).write.mode("error").parquet(path)
        index.append((name, path))
    frames = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("section"), F.col("rows").cast("bigint"), F.lit(path).alias("path"))
              for name, path in index]
    result = frames[0]
    for f in frames[1:]:
        result = result.unionByName(f)
    return result

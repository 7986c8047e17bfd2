"""Cleaning jobs over the raw labelled rows (``heart_rows``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardiokit import session
from cardiokit.operators import clean
from cardiokit.sources import tables


def drop_metadata_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows without the spreadsheet metadata columns."""
    return clean.drop_metadata_columns(tables.heart_rows(spark, folder))


def encode_sex(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric sex code per raw row (exact text only)."""
    return clean.encode_sex(tables.heart_rows(spark, folder))


def decode_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Readable status and sex label per raw row."""
    return clean.decode_labels(tables.heart_rows(spark, folder))


def drop_incomplete(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows with all 13 features and the label present, duplicates kept."""
    return clean.drop_incomplete(tables.heart_rows(spark, folder))


def validate_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw row: whether all values are in their domains, and which are not."""
    return clean.validate_domain(tables.heart_rows(spark, folder))


def dedupe_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct complete rows with their copy counts."""
    return clean.dedupe_rows(tables.heart_rows(spark, folder))


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clean rows as a feature array in model input order plus the label."""
    return clean.assemble_features(clean.clean_rows(tables.heart_rows(spark, folder)))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Feature profiles seen with both labels."""
    return clean.conflicting_labels(tables.heart_rows(spark, folder))


def duplicate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Raw, complete and distinct row counts."""
    return clean.duplicate_summary(tables.heart_rows(spark, folder))


def source_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts per source spreadsheet."""
    return clean.source_file_quality(tables.heart_rows(spark, folder))


def distinct_profiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct complete rows per source spreadsheet."""
    return clean.distinct_profiles_approx(tables.heart_rows(spark, folder))


def clean_training_table(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Build the clean training table, write it, and return the written table.

    The raw rows are read with their declared schema. The table is written
    as Parquet to ``output`` (default: a fresh folder under the shared
    checkpoint folder), so later jobs start from stored rows rather than
    recomputing the dedupe.
    """
    out = output or session.new_output_dir(spark, "clean_training_table")
    clean.clean_rows(tables.heart_rows(spark, folder)).write.mode("error").parquet(out)
    return spark.read.parquet(out)

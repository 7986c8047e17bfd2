"""Cleaning operators for the raw labelled rows.

Raw rows keep duplicates, free-text sex values, NaN and out-of-domain values.
The models start from the *clean* table: sex encoded, incomplete rows
dropped, and one row per distinct tuple of the 13 features and the label.
Deduplication happens before splitting so copies of a test row cannot sit
in the training rows.

All operators here are narrow projections or a single hash aggregation with
map-side partial aggregation, so a profile repeated thousands of times
collapses inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.functions import columns as C
from cardiokit.functions import presets as P

METADATA_MARKERS = ("Unnamed", "Attributes")
METADATA_COLUMNS = ("unnamed_14", "attributes")


def is_metadata_column(name: str) -> bool:
    """A spreadsheet metadata column: blank-headed or an ``Attributes`` note."""
    return (not name.strip()) or any(m in name for m in METADATA_MARKERS)


def drop_metadata_columns(df: DataFrame, extra: tuple[str, ...] = METADATA_COLUMNS) -> DataFrame:
    """Drop spreadsheet metadata columns; every row and other column is kept."""
    drop = [c for c in df.columns if is_metadata_column(c) or c in extra]
    return df.drop(*drop)


def encode_sex(df: DataFrame) -> DataFrame:
    """``record_id`` with the numeric sex code (exact ``male`` 1, ``female`` 0)."""
    return df.select("record_id", C.encode_sex("sex").alias("sex_code"))


def decode_labels(df: DataFrame) -> DataFrame:
    """Readable class status and sex label for each raw row."""
    return df.select(
        "record_id",
        C.literal_lookup("target", P.STATUS_LABELS).alias("status"),
        C.literal_lookup("sex", P.SEX_LABELS).alias("sex_label"),
    )


def encoded(df: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Raw rows with sex encoded and NaN as NULL, duplicates kept."""
    return df.select(*keep, *C.encoded_features())


def complete_rows(df: DataFrame, keep: tuple[str, ...] = ("record_id",)) -> DataFrame:
    """Encoded rows where all 13 features and the label are present."""
    return encoded(df, keep).dropna("any", subset=list(P.CLEAN_COLUMNS))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Rows whose 13 features and label are all present after encoding."""
    return complete_rows(df)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct complete 14-value tuple, with its copy count.

    The row keeps the smallest ``record_id`` of its copies, so the result
    does not depend on partitioning. Rows that differ only in the label are
    different tuples and both stay.
    """
    return (
        complete_rows(df)
        .groupBy(*P.CLEAN_COLUMNS)
        .agg(F.min("record_id").alias("record_id"), F.count(F.lit(1)).alias("copies"))
        .select("record_id", *P.CLEAN_COLUMNS, "copies")
    )


def clean_rows(df: DataFrame) -> DataFrame:
    """The clean training table: ``record_id`` and the 14 encoded columns."""
    return dedupe_rows(df).drop("copies")


def assemble_features(clean: DataFrame) -> DataFrame:
    """Features as ``ARRAY<DOUBLE>`` in model input order, and the label."""
    return clean.select(
        "record_id",
        F.array(*[F.col(c).cast("double") for c in P.FEATURES]).alias("features"),
        F.col(P.LABEL).alias("label"),
    )


def domain_checks(domains=P.DOMAINS) -> list[tuple[str, F.Column]]:
    """(column, out-of-domain condition) in column order; NULL and NaN are out."""
    checks = []
    for name in P.CLEAN_COLUMNS:
        if name == "sex":
            cond = ~F.coalesce(F.col("sex").isin(*P.SEX_CODES.keys()), F.lit(False))
        else:
            lo, hi = domains[name]
            value = C.nan_to_null(name) if name == "oldpeak" else F.col(name)
            cond = ~F.coalesce(C.between(value, lo, hi), F.lit(False))
        checks.append((name, cond))
    return checks


def validate_domain(df: DataFrame, domains=P.DOMAINS) -> DataFrame:
    """Flag rows with values outside the admitted domains; nothing is dropped."""
    bad = C.named_flags(domain_checks(domains))
    return (df.select("record_id", bad.alias("bad_columns"))
            .select("record_id", (F.size("bad_columns") == 0).alias("is_valid"), "bad_columns"))


def conflicting_labels(df: DataFrame) -> DataFrame:
    """Feature profiles seen with both labels among complete rows."""
    return (
        complete_rows(df)
        .groupBy(*P.FEATURES)
        .agg(
            F.count_if(F.col(P.LABEL) == 1).alias("positives"),
            F.count_if(F.col(P.LABEL) == 0).alias("negatives"),
        )
        .filter((F.col("positives") > 0) & (F.col("negatives") > 0))
    )


def duplicate_summary(df: DataFrame) -> DataFrame:
    """Raw, complete and distinct row counts, and the share of duplicates."""
    enc = encoded(df, keep=())
    complete = C.all_present(P.CLEAN_COLUMNS)
    per_tuple = (
        enc.withColumn("complete", complete)
        .groupBy("complete", *P.CLEAN_COLUMNS)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = per_tuple.agg(
        F.sum("n").alias("raw_rows"),
        F.coalesce(F.sum(F.when(F.col("complete"), F.col("n"))), F.lit(0)).alias("complete_rows"),
        F.count_if(F.col("complete")).alias("distinct_rows"),
    )
    return totals.select(
        F.coalesce(F.col("raw_rows"), F.lit(0)).cast("bigint").alias("raw_rows"),
        F.col("complete_rows").cast("bigint").alias("complete_rows"),
        F.col("distinct_rows").cast("bigint").alias("distinct_rows"),
        (F.col("complete_rows") - F.col("distinct_rows")).cast("bigint").alias("duplicate_rows"),
        C.safe_ratio(F.col("complete_rows") - F.col("distinct_rows"),
                     F.col("complete_rows")).alias("duplicate_share"),
    )


def _out_of_domain(domains=P.DOMAINS) -> F.Column:
    """True when some non-NULL, non-NaN value lies outside its domain."""
    cond = F.lit(False)
    for name in P.NUMERIC_COLUMNS:
        lo, hi = domains[name]
        value = C.nan_to_null(name) if name == "oldpeak" else F.col(name)
        cond = cond | F.coalesce(~C.between(value, lo, hi), F.lit(False))
    return cond


def source_file_quality(df: DataFrame, domains=P.DOMAINS) -> DataFrame:
    """Per source spreadsheet: rows, bad sex text, incomplete, out-of-domain, distinct.

    A first aggregation by (file, tuple) collapses repeated profiles map-side,
    so the distinct count needs no second shuffle of raw rows. A task holds
    all its tuples at once, so each is one short text instead of 14 columns,
    and incomplete rows, whose tuples aren't counted, share one entry per file.
    """
    enc = df.select(
        "source_file",
        *C.encoded_features(),
        (~F.coalesce(F.col("sex").isin(*P.SEX_CODES.keys()), F.lit(False))).alias("bad_sex"),
        _out_of_domain(domains).alias("ood"),
    )
    # Adding 0.0 turns -0.0 into 0.0, which are equal values with different texts.
    values = [F.col(c) + 0.0 if c == "oldpeak" else F.col(c) for c in P.CLEAN_COLUMNS]
    profile = F.when(C.all_present(P.CLEAN_COLUMNS), F.concat_ws(",", *[v.cast("string") for v in values]))
    per_tuple = (
        enc.select("source_file", profile.alias("profile"), "bad_sex", "ood")
        .groupBy("source_file", "profile")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if("bad_sex").alias("bad_sex"),
            F.count_if("ood").alias("ood"),
        )
    )
    complete = F.col("profile").isNotNull()
    return per_tuple.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.sum("bad_sex").cast("bigint").alias("bad_sex_rows"),
        F.coalesce(F.sum(F.when(~complete, F.col("n"))), F.lit(0)).cast("bigint")
        .alias("incomplete_rows"),
        F.sum("ood").cast("bigint").alias("out_of_domain_rows"),
        F.count_if(complete).cast("bigint").alias("distinct_rows"),
    )


def distinct_profiles_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source file: complete rows and an estimate of distinct 14-value tuples.

    HyperLogLog++ keeps a fixed-size sketch per file, so the estimate costs
    one pass with no shuffle of raw rows; ``rsd`` 0.01 keeps the error well
    inside a few percent.
    """
    rows = complete_rows(df, keep=("source_file",))
    tuple_hash = F.xxhash64(*P.CLEAN_COLUMNS)
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.approx_count_distinct(tuple_hash, rsd).cast("bigint").alias("distinct_estimate"),
    )

"""Exploratory profile of the raw labelled table.

These operators produce the tables behind the exploratory charts: summary
counts, class balance, descriptive statistics, histograms, category counts,
correlations and per-class box and violin statistics. They run on the raw
table, duplicates included.

Scale notes. Every operator is one scan of the pruned columns followed by a
hash aggregation with map-side partial aggregation. Statistics that need
ordered values (quartiles, whiskers, densities) are taken from a table of
value counts per (feature, class, value), which is bounded by the number of
distinct values rather than the number of rows; a profile repeated by a
third of the table is a single row there.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardiokit.functions import columns as C
from cardiokit.functions import presets as P
from cardiokit.operators import ranking


# --------------------------------------------------------------------------
# Headline counts
# --------------------------------------------------------------------------

def target_summary(df: DataFrame, n_features: int = len(P.FEATURES)) -> DataFrame:
    """Rows, feature count, positives, negatives and positive rate."""
    y = F.col(P.LABEL)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(n_features).cast("int").alias("features"),
        F.coalesce(F.sum(y), F.lit(0)).cast("bigint").alias("positives"),
        F.count_if(y == 0).cast("bigint").alias("negatives"),
        F.avg(y.cast("double")).alias("positive_rate"),
    )


def class_distribution(df: DataFrame) -> DataFrame:
    """Count and share per label value, largest class first."""
    counts = (df.filter(F.col(P.LABEL).isNotNull())
              .groupBy(P.LABEL).agg(F.count(F.lit(1)).alias("count")))
    # The window runs over one row per label value, not over rows.
    everything = Window.partitionBy()
    order = Window.orderBy(F.desc("count"), F.asc(P.LABEL))
    return counts.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col(P.LABEL).alias("target"),
        C.literal_lookup(P.LABEL, P.CLASS_LABELS).alias("label"),
        F.col("count").cast("bigint").alias("count"),
        (F.col("count") / F.sum("count").over(everything)).alias("share"),
    )


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` raw rows in load order, values as stored."""
    cols = ["record_id", *P.CLEAN_COLUMNS]
    head = df.select(*cols).orderBy("record_id").limit(n)
    return head.select(
        F.row_number().over(Window.orderBy("record_id")).cast("int").alias("rank"), *cols)


# --------------------------------------------------------------------------
# Descriptive statistics
# --------------------------------------------------------------------------

def _describe(df: DataFrame, quantiles) -> DataFrame:
    numeric = [F.col(c) if c != "oldpeak" else C.nan_to_null(c) for c in P.NUMERIC_COLUMNS]
    aggs = []
    for name, col in zip(P.NUMERIC_COLUMNS, numeric):
        x = col.cast("double")
        aggs += [
            F.count(x).alias(f"{name}__count"),
            F.avg(x).alias(f"{name}__mean"),
            F.stddev_samp(x).alias(f"{name}__std"),
            F.min(x).alias(f"{name}__min"),
            quantiles(x).alias(f"{name}__q"),
            F.max(x).alias(f"{name}__max"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"{name}__count").cast("bigint").alias("count"),
            F.bround(f"{name}__mean", 3).alias("mean"),
            F.bround(f"{name}__std", 3).alias("std"),
            F.bround(f"{name}__min", 3).alias("min"),
            F.bround(F.col(f"{name}__q")[0], 3).alias("q25"),
            F.bround(F.col(f"{name}__q")[1], 3).alias("q50"),
            F.bround(F.col(f"{name}__q")[2], 3).alias("q75"),
            F.bround(f"{name}__max", 3).alias("max"),
        )
        for name in P.NUMERIC_COLUMNS
    ]
    return wide.select(F.inline(F.array(*rows)))


def describe_numeric(df: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of each numeric column.

    Quartiles interpolate linearly at 0-based position ``(count - 1) p``.
    Everything comes from one table of value counts per (column, value):
    moments by a two-pass sum over it, quartiles through bucketed ranks
    (:func:`values_at_ranks`), so no task holds all values of a column.
    """
    vc = value_counts(df, P.NUMERIC_COLUMNS)
    base = vc.groupBy("feature").agg(
        F.sum("count").alias("n"), (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    ss = (vc.join(F.broadcast(base.select("feature", "mean")), "feature")
          .groupBy("feature").agg(F.sum(F.col("count") * (F.col("value") - F.col("mean")) ** 2).alias("ss")))
    pos = {tag: 1 + (F.col("n") - 1) * p for tag, p in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))}
    ranks = F.array(*[F.floor(c).cast("bigint") for c in pos.values()],
                    *[F.ceil(c).cast("bigint") for c in pos.values()])
    wanted = base.select("feature", F.explode(F.array_distinct(ranks)).alias("k"))
    at = (values_at_ranks(vc, ["feature"], wanted).groupBy("feature")
          .agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("at")))
    cols = [F.col("feature"), F.coalesce("n", F.lit(0)).cast("bigint").alias("count"), F.bround("mean", 3).alias("mean"),
            F.bround(F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1))), 3).alias("std"),
            F.bround("min", 3).alias("min")]
    for tag, c in pos.items():
        lo = F.element_at("at", F.floor(c).cast("bigint"))
        hi = F.element_at("at", F.ceil(c).cast("bigint"))
        cols.append(F.bround(lo + (c - F.floor(c)) * (hi - lo), 3).alias(tag))
    cols.append(F.bround("max", 3).alias("max"))
    every = df.sparkSession.createDataFrame([(name,) for name in P.NUMERIC_COLUMNS], "feature string")
    return (every.join(base, "feature", "left").join(ss, "feature", "left").join(at, "feature", "left")
            .select(*cols))


def describe_numeric_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`describe_numeric`, with quartiles from a fixed-size sketch.

    The rank error of each quartile is at most ``count / accuracy``.
    """
    return _describe(df, lambda x: F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy))


# --------------------------------------------------------------------------
# Long (feature, value) layouts
# --------------------------------------------------------------------------

def melt(df: DataFrame, features, keep=(), value_type: str = "double") -> DataFrame:
    """One row per input row and feature: ``(*keep, feature, value)``.

    NaN becomes NULL. This is a narrow ``Expand`` fused into the scan stage.
    """
    items = []
    for name in features:
        v = C.nan_to_null(name) if name == "oldpeak" else F.col(name)
        items.append(F.struct(F.lit(name).alias("feature"), v.cast(value_type).alias("value")))
    return df.select(*keep, F.inline(F.array(*items)))


def value_counts(df: DataFrame, features, by=()) -> DataFrame:
    """``(feature, *by, value, count)`` over non-NULL values."""
    long = melt(df, features, keep=by).filter(F.col("value").isNotNull())
    return long.groupBy("feature", *by, "value").agg(F.count(F.lit(1)).alias("count"))


def category_counts(df: DataFrame) -> DataFrame:
    """Frequency of each value of the eight coded columns (sex encoded)."""
    enc = df.select(C.encode_sex("sex").alias("sex"), *[c for c in P.CODED if c != "sex"])
    return (value_counts(enc, P.CODED)
            .select("feature", F.col("value").cast("int").alias("value"),
                    F.col("count").cast("bigint").alias("count")))


def counts_by_class(df: DataFrame) -> DataFrame:
    """Counts of sex by status and chest-pain type by status; observed pairs only."""
    status = C.literal_lookup(P.LABEL, P.STATUS_LABELS)
    items = F.array(
        F.struct(F.lit("sex").alias("feature"),
                 C.literal_lookup("sex", P.SEX_LABELS).alias("value")),
        F.struct(F.lit("cp").alias("feature"), F.col("cp").cast("string").alias("value")),
    )
    long = df.select(status.alias("status"), F.inline(items))
    return (long.filter(F.col("status").isNotNull() & F.col("value").isNotNull())
            .groupBy("feature", "value", "status")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def density_2d(df: DataFrame, age_width: int = 5, thalach_width: int = 10) -> DataFrame:
    """Counts of (age bin, max heart rate bin, label) on a regular grid."""
    rows = df.filter(F.col("age").isNotNull() & F.col("thalach").isNotNull()
                     & F.col(P.LABEL).isNotNull())
    return (rows.select(
                (F.floor(F.col("age") / age_width) * age_width).cast("int").alias("age_bin"),
                (F.floor(F.col("thalach") / thalach_width) * thalach_width).cast("int")
                .alias("thalach_bin"),
                F.col(P.LABEL).alias("target"))
            .groupBy("age_bin", "thalach_bin", "target")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


# --------------------------------------------------------------------------
# Histograms
# --------------------------------------------------------------------------

def _nice_widths(lowest_exponent: int = -6, highest_exponent: int = 15) -> list[Decimal]:
    """1, 2 and 5 times powers of ten, ascending."""
    return [Decimal(m).scaleb(k) for k in range(lowest_exponent, highest_exponent + 1)
            for m in (1, 2, 5)]


def _width_expr(lo: Column, hi: Column, max_bins: int) -> Column:
    """The smallest nice width giving at most ``max_bins`` bins over [lo, hi]."""
    expr = None
    for w in _nice_widths():
        wl = F.lit(w)
        fits = (F.floor(hi / wl) - F.floor(lo / wl) + 1) <= max_bins
        expr = F.when(fits, wl) if expr is None else expr.when(fits, wl)
    return expr


_DEC = "decimal(24,6)"


def binned_counts(df: DataFrame, features, max_bins: int, by=()) -> DataFrame:
    """Counts per nice-width bin, edges shared across the ``by`` groups.

    Values are binned on their decimal value, so 0.3 with width 0.1 falls in
    the bin starting at 0.3. Bins are left-closed, starting at multiples of
    the width.
    """
    vc = value_counts(df, features, by=by)
    vc = vc.withColumn("dec", F.col("value").cast(_DEC))
    # One row per feature: the range that fixes its bin width.
    span = vc.groupBy("feature").agg(F.min("dec").alias("lo"), F.max("dec").alias("hi"))
    widths = span.select("feature", _width_expr(F.col("lo"), F.col("hi"), max_bins).alias("w"))
    binned = vc.join(F.broadcast(widths), "feature")
    binned = binned.withColumn("start", F.floor(F.col("dec") / F.col("w")) * F.col("w"))
    return (binned.groupBy("feature", *by, "start", "w")
            .agg(F.sum("count").cast("bigint").alias("count"))
            .select("feature", *by,
                    F.col("start").cast("double").alias("bin_start"),
                    (F.col("start") + F.col("w")).cast("double").alias("bin_end"),
                    "count"))


def histogram(df: DataFrame, max_bins: int = 22) -> DataFrame:
    """Bin counts of the five continuous measurements, at most ``max_bins`` bins."""
    return binned_counts(df, P.CONTINUOUS, max_bins)


def histogram_by_class(df: DataFrame, features=("age", "thalach"), max_bins: int = 20) -> DataFrame:
    """Per-class bin counts on bins shared by both classes."""
    rows = df.filter(F.col(P.LABEL).isin(0, 1))
    return binned_counts(rows, features, max_bins, by=(P.LABEL,))


# --------------------------------------------------------------------------
# Correlations
# --------------------------------------------------------------------------

def _correlation_inputs(df: DataFrame, names) -> DataFrame:
    cols = []
    for name in names:
        if name == "sex":
            cols.append(C.encode_sex("sex").cast("double").alias("sex"))
        elif name == "oldpeak":
            cols.append(C.nan_to_null("oldpeak").alias("oldpeak"))
        else:
            cols.append(F.col(name).cast("double").alias(name))
    return df.select(*cols)


_MOMENTS = T.StructType([
    T.StructField("a", T.StringType()), T.StructField("b", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("mean_a", T.DoubleType()), T.StructField("mean_b", T.DoubleType()),
    T.StructField("m2_a", T.DoubleType()), T.StructField("m2_b", T.DoubleType()),
    T.StructField("c_ab", T.DoubleType()),
    T.StructField("min_a", T.DoubleType()), T.StructField("max_a", T.DoubleType()),
    T.StructField("min_b", T.DoubleType()), T.StructField("max_b", T.DoubleType()),
])


#: Rows that a task turns into moments at once.
MOMENT_ROWS = 200_000


def _stretches(batches, n_rows):
    """Tables of successive batches with about ``n_rows`` rows each."""
    import pyarrow as pa

    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= n_rows:
            yield pa.Table.from_batches(held)
            held = []
    if sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def _partition_moments(pairs, names):
    """Centred moments of each pair over rows where both are present, per stretch of a partition.

    Columns are shifted by their mean first, so the sums of squares below
    lose no precision to cancellation; all pairs then come from four matrix
    products.
    """
    index = {n: k for k, n in enumerate(names)}
    ia = [index[a] for a, _ in pairs]
    ib = [index[b] for _, b in pairs]

    def run(batches):
        for table in _stretches(batches, MOMENT_ROWS):
            yield moments(table)

    def moments(table):
        import numpy as np
        import pyarrow as pa

        x = np.column_stack([table.column(n).to_numpy(zero_copy_only=False).astype("float64")
                             for n in names])
        m = ~np.isnan(x)
        mf = m.astype("float64")
        with np.errstate(invalid="ignore"):
            shift = np.where(m.any(0), np.nanmean(np.where(m, x, np.nan), axis=0), 0.0)
        xs = np.where(m, x - shift, 0.0)
        n = mf.T @ mf
        s = xs.T @ mf
        q = (xs * xs).T @ mf
        c = xs.T @ xs
        lo = np.stack([np.where(m & m[:, [k]], x, np.inf).min(0) for k in range(len(names))], 1)
        hi = np.stack([np.where(m & m[:, [k]], x, -np.inf).max(0) for k in range(len(names))], 1)
        n_ab = n[ia, ib]
        keep = n_ab > 0
        safe = np.where(keep, n_ab, 1.0)
        mean_a = s[ia, ib] / safe
        mean_b = s[ib, ia] / safe
        m2_a = np.maximum(q[ia, ib] - safe * mean_a ** 2, 0.0)
        m2_b = np.maximum(q[ib, ia] - safe * mean_b ** 2, 0.0)
        c_ab = c[ia, ib] - safe * mean_a * mean_b
        out = {
            "a": [a for (a, _), k in zip(pairs, keep) if k],
            "b": [b for (_, b), k in zip(pairs, keep) if k],
            "n": n_ab[keep].astype("int64"),
            "mean_a": (mean_a + shift[ia])[keep], "mean_b": (mean_b + shift[ib])[keep],
            "m2_a": m2_a[keep], "m2_b": m2_b[keep], "c_ab": c_ab[keep],
            "min_a": lo[ia, ib][keep], "max_a": hi[ia, ib][keep],
            "min_b": lo[ib, ia][keep], "max_b": hi[ib, ia][keep],
        }
        schema = pa.schema([(f.name, pa.string() if f.name in ("a", "b")
                             else pa.int64() if f.name == "n" else pa.float64())
                            for f in _MOMENTS.fields])
        return pa.RecordBatch.from_pydict(out, schema=schema)

    return run


def pairwise_correlations(df: DataFrame, pairs, names) -> DataFrame:
    """Pearson r of each (a, b) pair over rows where both are non-NULL.

    Each task reduces stretches of its rows to centred moments per pair with
    NumPy; the small tables are merged with the parallel update of Chan et
    al., so the plan is one scan plus a shuffle of a few rows per task.
    r is NULL with fewer than two rows or a constant column, 1 on the
    diagonal, and the same for (a, b) and (b, a).
    """
    names = list(names)
    inputs = _correlation_inputs(df, names)
    parts = inputs.mapInArrow(_partition_moments(list(pairs), names), _MOMENTS)
    pair = Window.partitionBy("a", "b")
    total = F.sum("n").over(pair)
    merged = (parts
              .withColumn("ga", F.sum(F.col("n") * F.col("mean_a")).over(pair) / total)
              .withColumn("gb", F.sum(F.col("n") * F.col("mean_b")).over(pair) / total)
              .groupBy("a", "b").agg(
                  F.sum("n").alias("n"),
                  F.sum(F.col("m2_a") + F.col("n") * (F.col("mean_a") - F.col("ga")) ** 2).alias("sxx"),
                  F.sum(F.col("m2_b") + F.col("n") * (F.col("mean_b") - F.col("gb")) ** 2).alias("syy"),
                  F.sum(F.col("c_ab") + F.col("n") * (F.col("mean_a") - F.col("ga"))
                        * (F.col("mean_b") - F.col("gb"))).alias("sxy"),
                  (F.min("min_a") < F.max("max_a")).alias("varies_a"),
                  (F.min("min_b") < F.max("max_b")).alias("varies_b")))
    ok = (F.col("n") >= 2) & F.col("varies_a") & F.col("varies_b")
    r = F.when(ok & (F.col("a") == F.col("b")), F.lit(1.0)).when(
        ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy")))))
    found = merged.select("a", "b", r.alias("r"))
    wanted = inputs.sparkSession.createDataFrame(list(pairs), "a string, b string")
    return wanted.join(found, ["a", "b"], "left")


def correlation_matrix(df: DataFrame, names=P.CLEAN_COLUMNS) -> DataFrame:
    """Pearson r for every ordered pair of the 14 columns, diagonal included."""
    names = list(names)
    upper = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    half = pairwise_correlations(df, upper, names)
    both_ways = F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b"), F.col("r").alias("r")),
        F.struct(F.col("b").alias("a"), F.col("a").alias("b"), F.col("r").alias("r")))
    return (half.select(F.inline(both_ways))
            .dropDuplicates(["a", "b"]))


def target_correlation(df: DataFrame) -> DataFrame:
    """Each feature's r with the label, most negative first; 3 decimals."""
    pairs = [(f, P.LABEL) for f in P.FEATURES]
    r = pairwise_correlations(df, pairs, P.CLEAN_COLUMNS).select(
        F.col("a").alias("feature"), F.bround("r", 3).alias("r"))
    order = Window.orderBy(F.asc_nulls_last("r"), F.asc("feature"))
    return r.select(F.row_number().over(order).cast("int").alias("rank"), "feature", "r",
                    (F.col("r") > 0).alias("positive"))


# --------------------------------------------------------------------------
# Box and violin statistics
# --------------------------------------------------------------------------

def class_value_counts(df: DataFrame, features=P.CONTINUOUS) -> DataFrame:
    """``(feature, target, value, count)`` for rows with label 0 or 1."""
    rows = df.filter(F.col(P.LABEL).isin(0, 1))
    return value_counts(rows, features, by=(P.LABEL,))


def values_at_ranks(vc: DataFrame, keys, wanted: DataFrame, buckets: int = ranking.DEFAULT_BUCKETS) -> DataFrame:
    """The value at each wanted 1-based rank ``k`` of a group's sorted values.

    ``vc`` holds ``(*keys, value, count)``; ``wanted`` holds ``(*keys, k)``.
    Distinct values are cut into buckets of about equal size per group; bucket
    totals (a small table) locate the bucket holding each rank, and only the
    values of those buckets are ranked exactly. No window spans a whole group.
    """
    keys = list(keys)
    vcb = (vc.join(F.broadcast(ranking.cut_points(vc, keys, "value", buckets)), keys)
           .withColumn("_b", ranking.range_of(F.col("value"), F.col("_cuts"), buckets)).drop("_cuts"))
    totals = vcb.groupBy(*keys, "_b").agg(F.sum("count").alias("_c"))
    upto = Window.partitionBy(*keys).orderBy("_b")
    totals = totals.withColumn("_upto", F.sum("_c").over(upto)).withColumn(
        "_before", F.col("_upto") - F.col("_c"))
    located = (wanted.join(totals, keys)
               .filter((F.col("_before") < F.col("k")) & (F.col("k") <= F.col("_upto")))
               .select(*keys, "k", "_b", "_before"))
    inside = vcb.join(located, [*keys, "_b"])
    within = (Window.partitionBy(*keys, "k").orderBy("value")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = inside.withColumn("_cum", F.col("_before") + F.sum("count").over(within))
    return (ranked.filter((F.col("_cum") - F.col("count") < F.col("k")) & (F.col("k") <= F.col("_cum")))
            .select(*keys, "k", "value"))


QUARTILES = (("q1", 0.25), ("median", 0.5), ("q3", 0.75))


def _hazen_quartiles(vc: DataFrame) -> DataFrame:
    """Quartiles at 1-based position ``n p + 0.5`` (clamped to 1..n), linear between neighbours."""
    keys = ["feature", P.LABEL]
    n = vc.groupBy(*keys).agg(F.sum("count").alias("n"))
    pos = {tag: F.least(F.greatest(F.col("n") * p + 0.5, F.lit(1.0)), F.col("n").cast("double"))
           for tag, p in QUARTILES}
    ranks = F.array(*[F.floor(c).cast("bigint") for c in pos.values()],
                    *[F.ceil(c).cast("bigint") for c in pos.values()])
    wanted = n.select(*keys, F.explode(F.array_distinct(ranks)).alias("k"))
    vals = values_at_ranks(vc, keys, wanted)
    at = vals.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("k", "value"))).alias("at"))
    out = [F.col("feature"), F.col(P.LABEL), F.col("n").cast("bigint").alias("n")]
    for tag, c in pos.items():
        lo = F.element_at("at", F.floor(c).cast("bigint"))
        hi = F.element_at("at", F.ceil(c).cast("bigint"))
        out.append((lo + (c - F.floor(c)) * (hi - lo)).alias(tag))
    return n.join(at, keys).select(*out)


def _with_whiskers(quartiles: DataFrame, vc: DataFrame) -> DataFrame:
    """Whiskers at the furthest observed values within 1.5 IQR of the box."""
    keyed = vc.join(F.broadcast(quartiles), ["feature", P.LABEL])
    iqr = F.col("q3") - F.col("q1")
    low_fence = F.col("q1") - 1.5 * iqr
    high_fence = F.col("q3") + 1.5 * iqr
    whiskers = keyed.groupBy("feature", P.LABEL).agg(
        F.min(F.when(F.col("value") >= low_fence, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(F.col("value") <= high_fence, F.col("value"))).alias("upper_whisker"),
    )
    return quartiles.join(whiskers, ["feature", P.LABEL]).select(
        "feature", P.LABEL, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker")


def box_stats(df: DataFrame) -> DataFrame:
    """Per feature and class: n, Hazen quartiles and 1.5 IQR whiskers.

    The broadcast side is one row per (feature, class): bounded by the
    feature list, not by the data.
    """
    vc = class_value_counts(df)
    return _with_whiskers(_hazen_quartiles(vc), vc)


def box_stats_approx(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """As :func:`box_stats`, with quartiles from a fixed-size quantile sketch.

    For value sets too large for exact counts: quartiles come from
    ``percentile_approx`` and the whiskers from a second pass that keeps
    only the extreme in-fence values per (feature, class).
    """
    rows = df.filter(F.col(P.LABEL).isin(0, 1))
    long = melt(rows, P.CONTINUOUS, keep=(P.LABEL,)).filter(F.col("value").isNotNull())
    q = long.groupBy("feature", P.LABEL).agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("q"))
    quartiles = q.select("feature", P.LABEL, "n", F.col("q")[0].alias("q1"),
                         F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    vals = long.groupBy("feature", P.LABEL, "value").agg(F.count(F.lit(1)).alias("count"))
    return _with_whiskers(quartiles, vals)


def box_outliers(df: DataFrame) -> DataFrame:
    """Raw rows whose measurement lies beyond its class's whiskers."""
    stats = box_stats(df).select("feature", P.LABEL, "lower_whisker", "upper_whisker")
    rows = df.filter(F.col(P.LABEL).isin(0, 1))
    long = melt(rows, P.CONTINUOUS, keep=("record_id", P.LABEL)).filter(F.col("value").isNotNull())
    return (long.join(F.broadcast(stats), ["feature", P.LABEL])
            .filter((F.col("value") < F.col("lower_whisker"))
                    | (F.col("value") > F.col("upper_whisker")))
            .select("record_id", "feature", F.col(P.LABEL).alias("target"), "value"))


def violin_density(df: DataFrame, points: int = 100) -> DataFrame:
    """Gaussian kernel density per feature and class on a regular grid.

    Bandwidth ``max(1.059 min(s, IQR / 1.349) n^-0.2, 0.01 (max - min))``;
    the grid spans two bandwidths beyond the data. Each distinct value meets
    each grid point once, weighted by its count.
    """
    vc = class_value_counts(df)
    means = vc.groupBy("feature", P.LABEL).agg(
        (F.sum(F.col("value") * F.col("count")) / F.sum("count")).alias("mean"))
    with_mean = vc.join(F.broadcast(means), ["feature", P.LABEL])
    moments = with_mean.groupBy("feature", P.LABEL).agg(
        F.sum("count").alias("n"),
        F.sum(F.col("count") * (F.col("value") - F.col("mean")) ** 2).alias("ss"),
        F.min("value").alias("vmin"), F.max("value").alias("vmax"))
    q = _hazen_quartiles(vc).select("feature", P.LABEL, (F.col("q3") - F.col("q1")).alias("iqr"))
    s = F.when(F.col("n") >= 2, F.sqrt(F.col("ss") / (F.col("n") - 1)))
    h = F.greatest(1.059 * F.least(s, F.col("iqr") / 1.349) * F.pow(F.col("n"), -0.2),
                   0.01 * (F.col("vmax") - F.col("vmin")))
    stats = (moments.join(q, ["feature", P.LABEL])
             .withColumn("h", F.when(F.col("n") >= 2, h))
             .withColumn("usable", F.coalesce((F.col("h") > 0) & (F.col("n") >= 2), F.lit(False)))
             .withColumn("g0", F.col("vmin") - 2 * F.col("h"))
             .withColumn("step", (F.col("vmax") - F.col("vmin") + 4 * F.col("h")) / (points - 1)))
    grid = stats.select("feature", P.LABEL, "n", "h", "usable", "g0", "step",
                        F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.when(F.col("usable"), F.col("g0") + F.col("point") * F.col("step")))
    norm = F.col("n") * F.col("h") * math.sqrt(2 * math.pi)
    terms = (vc.join(F.broadcast(grid.filter("usable")), ["feature", P.LABEL])
             .withColumn("t", F.col("count")
                         * F.exp(-0.5 * ((F.col("x") - F.col("value")) / F.col("h")) ** 2)))
    dens = terms.groupBy("feature", P.LABEL, "point").agg((F.sum("t") / F.first(norm)).alias("density"))
    return (grid.join(dens, ["feature", P.LABEL, "point"], "left")
            .select("feature", F.col(P.LABEL).alias("target"), F.col("point").cast("int").alias("point"),
                    "x", F.when(F.col("usable"), F.col("density")).alias("density")))

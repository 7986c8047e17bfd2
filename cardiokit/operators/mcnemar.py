"""Whether two models differ on the same records by more than chance (McNemar's test)."""

from __future__ import annotations

from math import erfc, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiokit.operators import evaluate as ev


def difference_test(scores: DataFrame, first: str = "ann", second: str = "svm") -> DataFrame:
    """One row of counts over test records that both models scored, z and its two-sided p-value.

    Each model predicts at its validation threshold. A record counts if it
    has one usable test row of each model with equal label. z compares the
    records that only one model gets right; it is null when there are none.
    """
    usable = ev.usable_scores(scores).filter(F.col("model").isin(first, second))
    thresholds = ev.youden_threshold(usable.filter(F.col("split") == "validation"))
    predicted = ev.predict(usable.filter(F.col("split") == "test"), thresholds)
    right = F.col("predicted") == F.col("label")

    def told_by(model: str, what: Column) -> Column:
        return F.max(F.when(F.col("model") == model, what))

    records = predicted.groupBy("record_id").agg(
        F.count("*").alias("rows"), F.count_distinct("model").alias("models"), F.count_distinct("label").alias("labels"),
        told_by(first, right).alias("a"), told_by(second, right).alias("b")).where("rows = 2 and models = 2 and labels = 1")
    counts = records.agg(
        F.count("*").alias("records"), F.count_if(F.col("a") & F.col("b")).alias("both_right"),
        F.count_if(F.col("a") & ~F.col("b")).alias(f"only_{first}_right"),
        F.count_if(~F.col("a") & F.col("b")).alias(f"only_{second}_right"),
        F.count_if(~F.col("a") & ~F.col("b")).alias("both_wrong")).first()
    one, other = counts[f"only_{first}_right"], counts[f"only_{second}_right"]
    z = (one - other) / sqrt(one + other) if one + other else None
    p_value = None if z is None else round(erfc(abs(z) / sqrt(2)), 4)
    columns = ", ".join(f"{name} bigint" for name in counts.asDict())
    return scores.sparkSession.createDataFrame([(*counts, z, p_value)], f"{columns}, z double, p_value double")

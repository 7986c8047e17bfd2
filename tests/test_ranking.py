"""Ranges of scores hold about equally many rows, however crowded the scores are."""

from pyspark.sql import functions as F

from cardiokit.operators import profile, ranking


def crowded(spark):
    """Scores within 0.001 of 0, and one far off."""
    return spark.range(20_000).select(F.lit("m").alias("model"), F.when(F.col("id") == 7, 1e6).otherwise(
        F.col("id") / 2e7).alias("score"), F.lit(1).alias("n"))


def test_crowded_scores_spread_over_buckets(spark):
    found = ranking.with_desc_buckets(crowded(spark), ["model"], "score").groupBy("_bucket").agg(
        F.count("*").alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("_bucket").collect()
    assert len(found) > 900 and max(r.n for r in found) < 100
    assert all(a.low > b.high for a, b in zip(found, found[1:]))


def test_running_totals_of_crowded_scores(spark):
    found = ranking.running_totals_desc(crowded(spark), ["model"], "score", ["n"]).orderBy(F.desc("score")).collect()
    assert [r.cum_n for r in found] == list(range(1, 20_001))
    assert [r.prev_n for r in found] == [None, *range(1, 20_000)] and [r.next_n for r in found] == [*range(2, 20_001), None]


def test_ranks_of_crowded_values(spark):
    counts = crowded(spark).selectExpr("model", "score as value", "3L as count")
    wanted = spark.createDataFrame([("m", k) for k in (1, 3, 4, 30_000, 60_000)], "model string, k long")
    found = {r.k: r.value for r in profile.values_at_ranks(counts, ["model"], wanted).collect()}
    assert found == {1: 0.0, 3: 0.0, 4: 1 / 2e7, 30_000: 10_000 / 2e7, 60_000: 1e6}


def test_rows_of_a_group_are_not_brought_to_one_task_for_their_cut_points(spark):
    rows = spark.range(1000).selectExpr("id % 2 as model", "cast(id as double) as score")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = ranking.with_desc_buckets(rows, ["model"], "score", 16)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert found.count() == 1000
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")

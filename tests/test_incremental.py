"""Incremental merge and streaming jobs: stop, resume, and equal the batch result."""

import math

import pyarrow as pa
import pyarrow.parquet as pq

from cardiokit.operators import clean
from cardiokit.plans import merge
from cardiokit.sources import tables
from conftest import folder


def test_merge_resumes_to_the_clean_table(spark, scratch):
    path = folder("sf0.001")
    store = f"{scratch}/store"
    partial = merge.incremental_clean_merge(spark, path, step="20 days", store=store, max_increments=4)
    assert partial.count() > 0
    final = merge.incremental_clean_merge(spark, path, step="20 days", store=store)
    again = merge.incremental_clean_merge(spark, path, step="20 days", store=store)
    expected = clean.clean_rows(tables.heart_rows(spark, path))
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0
    assert again.count() == final.count()


def _feed(scratch, path, parts=4):
    """Copy the request table into arrival-ordered files, to stream them."""
    t = pq.read_table(f"{path}/score_requests.parquet").sort_by("received_at")
    src = f"{scratch}/feed"
    import os

    os.makedirs(src)
    n = t.num_rows
    for k in range(parts):
        pq.write_table(t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts), f"{src}/part-{k}.parquet")
    return src


def _rounded(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else
                         (tuple(v) if isinstance(v, list) else v) for v in r))
    return sorted(out, key=repr)


def test_an_increment_is_shuffled_once(spark):
    rows = tables.heart_rows(spark, folder("sf0.001"))
    first = merge.merge_increment(None, rows.where("record_id % 2 = 0"))
    stored = spark.createDataFrame(first.collect(), first.schema)
    merged = merge.merge_increment(stored, rows.where("record_id % 2 = 1"))
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert sorted(merged.collect()) == sorted(clean.clean_rows(rows).select(merged.columns).collect())

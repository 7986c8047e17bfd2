"""Keep the clean training table current while rows keep loading.

Rows arrive in loads ordered by ``loaded_at``. Each increment is cleaned
and merged into the stored table: a new 14-value tuple is inserted, a known
one keeps the smaller ``record_id``. The merge is a union followed by the
same aggregation as the clean table, so merging an increment twice changes
nothing: a job stopped anywhere can simply be run again.

Storage: every merge writes a new, uniquely named version folder, then a
commit record (version number, folder and last merged ``loaded_at``). A
commit counts only when Spark's ``_SUCCESS`` marker is present, so a stop
between the two writes leaves the previous commit in force; nothing stored
is ever overwritten or removed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiokit import session
from cardiokit.functions import presets as P
from cardiokit.operators import clean
from cardiokit.sources import tables

CLEAN = ("record_id", *P.CLEAN_COLUMNS)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether the session's file systems hold a path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none where it doesn't exist."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(hpath)]


def last_commit(spark: SparkSession, store: str):
    """(version, table folder, last loaded_at) of the latest complete commit, or None."""
    done = [n for n in list_names(spark, f"{store}/commits")
            if exists(spark, f"{store}/commits/{n}/_SUCCESS")]
    if not done:
        return None
    rows = spark.read.json([f"{store}/commits/{n}" for n in done])
    row = rows.orderBy(F.desc("version")).first()
    return int(row["version"]), row["table"], dt.datetime.fromisoformat(row["loaded_upto"])


def merge_increment(stored: DataFrame | None, increment: DataFrame) -> DataFrame:
    """Upsert the clean tuples of ``increment`` into ``stored``; one aggregation, and shuffle, serves both."""
    new = clean.complete_rows(increment).select(*CLEAN)
    both = new if stored is None else stored.select(*CLEAN).unionByName(new)
    return (both.groupBy(*P.CLEAN_COLUMNS).agg(F.min("record_id").alias("record_id"))
            .select(*CLEAN))


def incremental_clean_merge(spark: SparkSession, folder: str, step: str = "30 days",
                            store: str | None = None, max_increments: int | None = None) -> DataFrame:
    """Merge ``heart_rows`` into a stored clean table, one ``step`` of loads at a time.

    ``store`` (default: a fresh folder under the shared checkpoint folder)
    holds versions and commits; calling again with the same ``store``
    resumes after the last commit. ``max_increments`` stops early, as a
    stopped job would. Returns the stored table of the latest commit.
    """
    store = store or session.new_output_dir(spark, "incremental_clean_merge")
    rows = tables.heart_rows(spark, folder)
    span = rows.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
    days = int(step.split()[0]) if step.endswith("days") or step.endswith("day") else int(step)
    width = dt.timedelta(days=days)
    commit = last_commit(spark, store)
    version, table, upto = (commit if commit else (0, None, None))
    done = 0
    if span["lo"] is not None:
        start = span["lo"] - dt.timedelta(microseconds=1) if upto is None else upto
        while start < span["hi"] and (max_increments is None or done < max_increments):
            end = min(start + width, span["hi"])
            inc = rows.filter((F.col("loaded_at") > F.lit(start)) & (F.col("loaded_at") <= F.lit(end)))
            stored = spark.read.parquet(table) if table else None
            merged = merge_increment(stored, inc)
            tag = f"{version + 1:08d}-{uuid.uuid4().hex[:12]}"
            new_table = f"{store}/versions/{tag}"
            merged.write.mode("error").parquet(new_table)
            record = spark.createDataFrame([(version + 1, new_table, end.isoformat())],
                                           "version int, table string, loaded_upto string")
            record.coalesce(1).write.mode("error").json(f"{store}/commits/{tag}")
            version, table, start = version + 1, new_table, end
            done += 1
    if not table:
        return spark.createDataFrame([], clean.clean_rows(rows).schema)
    return spark.read.parquet(table)

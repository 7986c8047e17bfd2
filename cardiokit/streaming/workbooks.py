"""Keep one clean training table from a folder that spreadsheets are uploaded to.

A file stream reads every workbook once; its checkpoint remembers which, also
after a stop. Each micro-batch is parsed and stored, and its distinct complete
rows become a part of the table. Parts are named by the batches they cover. A
part counts once it is complete, and only one for each batch does, so a batch
that runs again after a stop changes nothing. Every ``MERGE_EVERY`` batches all
parts are merged into one. The table is the sum of its parts, whatever the order
of files and batches.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardiokit.functions import presets as P
from cardiokit.operators import clean
from cardiokit.plans.merge import exists, list_names
from cardiokit.sources import workbooks as wb

MERGE_EVERY = 16
TABLE_COLUMNS = ("source_file", "row_number", *P.CLEAN_COLUMNS, "copies")
PART_NAME = re.compile(r"([0-9]{9})-([0-9]{9})-[0-9a-f]+")


def workbook_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The workbooks of a folder and those below it: path within the folder, and content."""
    reader = (spark.readStream.format("binaryFile").option("pathGlobFilter", "*.xlsx").option("recursiveFileLookup", "true")
              .schema("path string, modificationTime timestamp, length bigint, content binary"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    root = re.sub("^[A-Za-z0-9+.-]+:/*", "/", source).rstrip("/") + "/"
    inside = F.element_at(F.split("path", re.escape(root), 2), 2)
    return reader.load(source).select(inside.alias("path"), "content")


def distinct_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct tuple of features and label: its first place, and how many sheet rows hold it."""
    first = F.min(F.struct("source_file", "row_number")).alias("first")
    return rows.groupBy(*P.CLEAN_COLUMNS).agg(first, F.sum("copies").alias("copies")).select(
        "first.*", *P.CLEAN_COLUMNS, "copies")


def parts(spark: SparkSession, store: str) -> list[tuple[int, int, str]]:
    """Complete parts that cover every stored batch once: first and last batch, and folder."""
    found = {}
    for name in sorted(list_names(spark, f"{store}/parts")):
        match = PART_NAME.fullmatch(name)
        if match and exists(spark, f"{store}/parts/{name}/_SUCCESS"):
            first, last = map(int, match.groups())
            if first not in found or found[first][0] < last:
                found[first] = last, f"{store}/parts/{name}"
    chosen, batch = [], 0
    while batch in found:
        last, path = found[batch]
        chosen.append((batch, last, path))
        batch = last + 1
    return chosen


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The clean table as of the last complete batch."""
    paths = [path for _, _, path in parts(spark, store)]
    if not paths:
        empty = spark.createDataFrame([], wb.ROWS_SCHEMA)
        return distinct_rows(clean.complete_rows(empty, ("source_file", "row_number")).withColumn(
            "copies", F.lit(1).cast("bigint")))
    return distinct_rows(spark.read.parquet(*paths))


def unreadable_files(spark: SparkSession, store: str) -> DataFrame:
    """Path and reason of every file that is no workbook."""
    names = [f"{store}/parsed/{n}" for n in list_names(spark, f"{store}/parsed") if exists(spark, f"{store}/parsed/{n}/_SUCCESS")]
    parsed = spark.read.schema(wb.ROWS_SCHEMA).parquet(*names) if names else spark.createDataFrame([], wb.ROWS_SCHEMA)
    return parsed.where("reject_reason is not null").select(
        F.col("source_file").alias("path"), F.col("reject_reason").alias("reason")).distinct()


def add_batch(files: DataFrame, batch: int, store: str) -> None:
    """Parse the files of a batch and add their rows to the table, unless an earlier run did."""
    spark = files.sparkSession
    done = parts(spark, store)
    if done and done[-1][1] >= batch:
        return
    parsed = f"{store}/parsed/{batch:09d}-{uuid.uuid4().hex}"
    wb.parsed_rows(files).write.parquet(parsed)
    rows = spark.read.parquet(parsed).where("reject_reason is null")
    complete = clean.complete_rows(rows, ("source_file", "row_number")).withColumn("copies", F.lit(1).cast("bigint"))
    distinct_rows(complete).write.parquet(f"{store}/parts/{batch:09d}-{batch:09d}-{uuid.uuid4().hex}")
    if (batch + 1) % MERGE_EVERY == 0:
        current_table(spark, store).write.parquet(f"{store}/parts/{0:09d}-{batch:09d}-{uuid.uuid4().hex}")


def start_cleaning(spark: SparkSession, source: str, store: str, files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Start the job that keeps the table below ``store`` current; with ``available_now`` it ends with the last file."""
    writer = (workbook_stream(spark, source, files_per_trigger).writeStream
              .foreachBatch(lambda files, batch: add_batch(files, batch, store))
              .option("checkpointLocation", f"{store}/checkpoint"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def clean_folder(spark: SparkSession, source: str, store: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read the workbooks that are new in ``source`` and return the clean table of all so far.

    One row per distinct complete tuple: its smallest path and sheet row
    there, sex as 1 or 0, and ``copies``. Calling again with the same
    ``store`` goes on where the last run ended, wherever that was.
    """
    query = start_cleaning(spark, source, store, files_per_trigger)
    query.awaitTermination()
    return current_table(spark, store).select(*TABLE_COLUMNS)

"""Count the tokens of every document in flat files of token identifiers.

Such files hold fixed-width identifiers, one document after the other, each
ended by a separator, without an index. Tasks read ranges of bytes and search
them for the separator block by block. Where a document goes on in the next
range or file, its pieces are put together by a prefix scan: the number of
separators before a piece is the number of its document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiokit.llm.links import stored

BLOCK_TOKENS = 1 << 20
RANGE_BYTES = 1 << 26
MOST_TASKS = 20_000

PIECES = "path string, at bigint, place bigint, start bigint, n_tokens bigint, closed boolean"


def pieces(tokens: np.ndarray, separator: int, block: int = BLOCK_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of the pieces between separators; the last piece has none after it."""
    ends = [np.flatnonzero(tokens[low: low + block] == separator) + low for low in range(0, len(tokens), block)]
    ends = np.concatenate([*ends, [len(tokens)]]).astype(np.int64)
    starts = np.concatenate(([0], ends[:-1] + 1))
    return starts, ends - starts


def opened(path: str) -> pa.NativeFile:
    """A file by the name that Spark lists it under; of a local one, any character may be in it."""
    if path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem().open_input_file(path.removeprefix("file:"))
    system, name = pyarrow.fs.FileSystem.from_uri(path)
    return system.open_input_file(name)


def byte_ranges(spark: SparkSession, folder: str, size: int) -> DataFrame:
    """All files of a folder in ranges of ``size`` bytes (path, at, n_bytes), spread over tasks; only lengths are read."""
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    at = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(size).cast("bigint")))
    ranges = files.select("path", "length", at.alias("at")).select(
        "path", "at", F.least(F.lit(size), F.col("length") - F.col("at")).alias("n_bytes"))
    return ranges.repartition(max(1, min(ranges.count(), MOST_TASKS)))


def count_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row per document in the token files of a folder, in the order of their names.

    Columns: path (file where it starts), document (its number among all,
    from 0), start (place of its first token in that file), n_tokens (without
    the separator). Tokens are little-endian and ``width`` bytes wide. Two
    separators in a row enclose a document of no tokens. What follows the
    last separator of all is a document only if it has tokens. Empty files
    and folders have none; a file that ends within a token is an error.
    Files may be of any size: a task holds ``range_bytes`` of one at a time,
    a multiple of ``width``. Arrow must be able to open the folder.
    """
    if range_bytes % width:
        raise ValueError("a range must hold whole tokens")
    kind = np.dtype(f"<u{width}")

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, at, n_bytes in zip(*(column.to_pylist() for column in batch.columns)):
                with opened(path) as file:
                    tokens = np.frombuffer(file.read_at(n_bytes, at), kind)
                starts, sizes = pieces(tokens, separator)
                n = len(starts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * n, pa.string()), pa.array(np.full(n, at)), pa.array(np.arange(n)),
                     pa.array(starts + at // width), pa.array(sizes), pa.array(np.arange(n) < n - 1)],
                    ["path", "at", "place", "start", "n_tokens", "closed"])

    found = stored(byte_ranges(spark, folder, range_bytes).mapInArrow(split, PIECES), "pieces")
    # Separators before a range: those of earlier ranges of its file, and of all files before.
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    ranges = found.groupBy("path", "at").agg(F.sum(F.col("closed").cast("bigint")).alias("separators"))
    files = ranges.groupBy("path").agg(F.sum("separators").alias("separators")).select(
        "path", F.coalesce(F.sum("separators").over(earlier.orderBy("path")), F.lit(0)).alias("in_files"))
    inside = F.coalesce(F.sum("separators").over(earlier.partitionBy("path").orderBy("at")), F.lit(0))
    offsets = ranges.withColumn("inside", inside).join(files, "path").select(
        "path", "at", (F.col("in_files") + F.col("inside")).alias("offset"))
    # A piece of no tokens at the end of a range says nothing about where the next document starts.
    first = F.min(F.when(F.col("closed") | (F.col("n_tokens") > 0), F.struct("path", "start")))
    return (found.join(offsets, ["path", "at"]).withColumn("document", F.col("offset") + F.col("place"))
            .groupBy("document").agg(first.alias("first"), F.sum("n_tokens").alias("n_tokens"), F.max("closed").alias("closed"))
            .where("closed or n_tokens > 0").select("first.path", "document", "first.start", "n_tokens"))

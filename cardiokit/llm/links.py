"""Shared steps of the operators that link similar rows.

Both find candidates by keys that similar rows share, gather the candidates
that hang together into groups, compare every pair inside a group exactly,
and join the links into components. No step needs all members of a group in
one task: large groups are cut into tiles, and each pair of tiles is a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiokit.session import new_output_dir

FILTER_BITS = 27  # 16 MB


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write a step's rows to the session's shared folder and read them back."""
    path = new_output_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def among(rows: DataFrame, key: str, nodes: DataFrame) -> DataFrame:
    """Rows whose key is among ``nodes`` (column node), and few others.

    The nodes set bits of a filter of a fixed size, so rows drop out where they
    are read, before any shuffle. Others that share a bit pass: one in a
    hundred at a million nodes, ever more beyond. A join settles them.
    """
    slot = F.shiftrightunsigned(F.xxhash64("node"), 64 - FILTER_BITS)
    words = (nodes.select(slot.alias("slot")).groupBy(F.shiftrightunsigned("slot", 6).alias("place"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 as int))")).alias("bits"))).toArrow()
    held = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    held[words["place"].to_numpy()] = words["bits"].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(held)

    def passes(slots: pa.Array) -> pa.Array:
        slot = slots.fill_null(0).to_numpy(zero_copy_only=False)
        return pa.array((shared.value[slot >> 6] >> (slot & 63)) & 1 > 0)

    own = F.shiftrightunsigned(F.xxhash64(F.col(key).cast("bigint")), 64 - FILTER_BITS)
    return rows.where(F.arrow_udf(passes, "boolean")(own))


def hubs(keyed: DataFrame) -> DataFrame:
    """Link every node to the smallest node it shares a key with.

    ``keyed`` has columns key and node; the result has a and b. A key that n
    nodes share gives n - 1 links, so common keys stay cheap. The table of
    hubs grows with the corpus, so it is merged and never broadcast.
    """
    hub = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).where("b < last")
    return (keyed.join(hub.select("key", "b").hint("merge"), "key").where("node > b")
            .select(F.col("node").alias("a"), "b").distinct())


def components(links: DataFrame, name: str = "components") -> DataFrame:
    """The smallest node reachable from each node: columns node, component.

    Links are turned towards ever smaller nodes, in turn among the larger and
    among the smaller neighbours of each node, until all point to the smallest
    node of their component. Nodes without links are not in the result.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), name)
    checksum = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before = edges.agg(checksum).first()
    while before[0][0]:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        small = edges.join(least, "a")
        edges = stored(small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least.select("a", "m")).distinct(), name)
        after = edges.agg(checksum).first()
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))


def with_roots(component: DataFrame) -> DataFrame:
    """Add the smallest nodes themselves to the result of ``components``."""
    return component.union(component.select("component", "component").distinct())


def in_tile_pairs(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """Send the members of each group to the tasks that compare them.

    ``members`` has columns node and component. A group whose weights sum to
    more than ``limit`` is cut into tiles; columns ``left`` and ``right`` name
    a pair of tiles, ``tile`` the one that a member is in. Every two members
    of a group meet in exactly one task, in which at least one of them is of
    the left tile and one of the right.
    """
    sizes = members.groupBy("component").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("tiles"))
    tile = F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (members.join(sizes, "component").withColumn("tile", tile).withColumn("other", other)
            .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")})
            .drop("other", "tiles"))


def forest(linked: np.ndarray) -> np.ndarray:
    """First member reachable from each, given a symmetric matrix of links."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        if root[first] >= 0:
            continue
        root[first] = first
        front = np.array([first])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & (root < 0))
            root[front] = first
    return root

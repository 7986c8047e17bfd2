"""Find near-duplicate vectors by hashing them to points of the E8 lattice.

Each table projects the unit vectors at random onto a few blocks of eight
dimensions and rounds every block to the nearest point of the E8 lattice,
the densest packing there. Vectors also go to the cells next to their own
that they lie closest to. Vectors that share a cell in any table hang
together; inside such a group every pair is compared by its true cosine.
"""

from __future__ import annotations

from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.links import components, forest, hubs, in_tile_pairs, stored, with_roots
from cardiokit.llm.textbytes import mixed

COSINE = 0.95
TABLES = 12
BLOCKS = 5
PROBES = 16
CELL = 2.2
TILE_VECTORS = 1500


def neighbours() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of one, or all of a half with an even number negative."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1, -1), repeat=2):
            v = np.zeros(8)
            v[i], v[j] = a, b
            found.append(v)
    found += [np.array(s) / 2 for s in product((1, -1), repeat=8) if np.prod(s) > 0]
    return np.array(found)


def nearest_point(x: np.ndarray) -> np.ndarray:
    """The E8 point closest to each row of eight numbers."""
    best, distance = None, None
    for shift in (0.0, 0.5):
        y = x - shift
        point = np.rint(y)
        off = y - point
        worst = np.abs(off).argmax(axis=1)
        rows = np.flatnonzero(point.sum(axis=1) % 2 != 0)
        point[rows, worst[rows]] += np.where(off[rows, worst[rows]] >= 0, 1.0, -1.0)
        point += shift
        d = ((x - point) ** 2).sum(axis=1)
        if best is None:
            best, distance = point, d
        else:
            best = np.where((d < distance)[:, None], point, best)
    return best


def cells(unit: np.ndarray, tables: int = TABLES, blocks: int = BLOCKS, probes: int = PROBES, cell: float = CELL,
          seed: int = 11) -> np.ndarray:
    """Hashes of the cells of each unit vector: its own and ``probes`` next to it, for every table."""
    draw = np.random.default_rng(seed)
    around = neighbours()
    found = []
    for table in range(tables):
        # A block of unit vectors a distance d apart ends up about d * sqrt(8) / cell apart.
        planes = draw.normal(size=(unit.shape[1], 8 * blocks)) / cell
        x = unit @ planes
        own = np.full(len(unit), table + 1, dtype=np.uint64)
        moves = []
        codes = []
        for block in range(blocks):
            part = x[:, 8 * block: 8 * block + 8]
            point = nearest_point(part)
            salt = mixed(np.arange(1, 9, dtype=np.uint64) * np.uint64(2 * (table * blocks + block) + 1))
            code = ((2 * point).astype(np.int64).astype(np.uint64) * salt).sum(axis=1, dtype=np.uint64)
            gain = (part - point) @ around.T
            step = (2 * around).astype(np.int64).astype(np.uint64) @ salt
            moves.append((gain, step))
            codes.append(code)
        total = own + sum(codes)
        found.append(mixed(total)[:, None])
        if probes:
            gain = np.hstack([g for g, _ in moves])
            step = np.concatenate([s for _, s in moves])
            top = np.argpartition(-gain, probes, axis=1)[:, :probes]
            found.append(mixed(total[:, None] + step[top]))
    return np.hstack(found)


def _unit(vectors: pa.Array) -> pa.Array:
    """Vectors of length 1; null where one has no direction."""
    found = []
    for v in vectors.to_pylist():
        x = np.array([np.nan] if v is None else v, dtype=np.float64)
        top = np.abs(x).max(initial=0.0)
        ok = np.isfinite(top) and top > 0
        found.append((x / top) / np.linalg.norm(x / top) if ok else None)
    return pa.array(found, pa.list_(pa.float64()))


def _keys(units: pa.Array) -> pa.Array:
    rows = [np.asarray(u) for u in units.to_pylist()]
    lengths = np.array([len(r) for r in rows], dtype=np.uint64)
    found = np.zeros((len(rows), TABLES * (PROBES + 1)), dtype=np.uint64)
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        found[own] = mixed(cells(np.vstack([rows[i] for i in own])) + length)
    return pa.array(list(found.view(np.int64)), pa.list_(pa.int64()))


def _compare(cosine: float):
    def compare(task: pa.Table) -> pa.Table:
        """Links of each member within this pair of tiles, and a member it hangs together with."""
        node, copies, tile = (task[c].to_numpy() for c in ("node", "copies", "tile"))
        unit = np.vstack(task["unit"].to_pylist())
        left, right = task["left"][0].as_py(), task["right"][0].as_py()
        linked = unit @ unit.T >= cosine
        if left != right:
            linked &= tile[:, None] != tile[None, :]
        np.fill_diagonal(linked, False)
        return pa.table({"node": node, "links": (linked @ copies).astype(np.int64), "root": node[forest(linked)]})

    return compare


def link_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Link vectors whose cosine is at least ``cosine``.

    One row per input row: the key, n_links (other rows linked directly) and
    component_id (the smallest key reachable by links, its own included).
    A vector that is null, empty or zero, or holds a null or non-finite
    component, links with nothing, as does one without a key. Equal vectors
    are compared once. Keys should be unique; rows that share one are one
    vertex. ``BLOCKS`` sets how selective cells are: add one for every
    thousandfold growth of the table.
    """
    unit = F.arrow_udf(_unit, "array<double>").asNondeterministic()
    rows = stored(vectors.select(F.col(key).cast("bigint").alias("id"), unit(F.col(vector).cast("array<double>")).alias("unit")), "unit")
    classes = stored(rows.dropna().groupBy("unit").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "classes")
    keys = F.arrow_udf(_keys, "array<bigint>").asNondeterministic()
    keyed = stored(classes.select("node", F.explode(keys("unit")).alias("key")), "cells")
    groups = with_roots(components(hubs(keyed)))
    tasks = in_tile_pairs(groups.join(classes, "node"), F.lit(1), TILE_VECTORS)
    compared = stored(tasks.groupBy("component", "left", "right").applyInArrow(
        _compare(cosine), "node bigint, links bigint, root bigint"), "compared")
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    joined = with_roots(components(compared.select(F.col("node").alias("a"), F.col("root").alias("b"))))
    known = (classes.join(links, "node", "left").join(joined.distinct(), "node", "left")
             .select("unit", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    return (rows.join(known, (rows["unit"] == known["unit"]) & rows["id"].isNotNull(), "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id")))


def drop_near_copies(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """Keep the vector with the smallest key of every component; vectors without a key stay."""
    linked = link_vectors(vectors, key, vector, cosine)
    gone = linked.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return vectors.join(gone, key, "left_anti")

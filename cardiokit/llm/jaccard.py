"""Link texts whose sets of five-word shingles are alike, and drop copies.

Texts with equal sets are one from the start. Min-hash keys bring similar
texts together, and signatures of one byte for each min-hash part those that
only share a passage. Each set of texts that still hang together is compared
with a token-group matrix: its texts are dealt to small groups of similar
ones, the shingles of each group are merged, and a text's overlap with that
union bounds its overlap with every member. Only groups that could hold a
link are opened, and only to members not yet known to be connected.

Two texts at exactly the least similarity of 0.8 share none of the 40 keys
of four hashes with a probability of 7e-10, and agree in fewer than 96 of 160
signature bytes with one of about 1e-9; more similar ones even less.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.links import among, components, forest, hubs, in_tile_pairs, stored, with_roots
from cardiokit.llm.textbytes import NOT_SPACE, mixed, run_hashes, whole_runs, word_hashes, words_of

SHINGLE_WORDS = 5
PERCENT = 80
KEYS = 40
HASHES_PER_KEY = 4
GROUP_TEXTS = 24
LEAST_AGREEING = 96
TILE_SIGNATURES = 4096
TILE_WEIGHT = 1_000_000
TEXT_WEIGHT = 300

_draw = np.random.default_rng(5)
_FACTORS = _draw.integers(0, 1 << 31, KEYS * HASHES_PER_KEY, dtype=np.uint32) * 2 + 1
_SHIFTS = _draw.integers(0, 1 << 32, KEYS * HASHES_PER_KEY, dtype=np.uint32)

SKETCH = "struct<n:bigint,low:bigint,high:bigint,keys:array<bigint>,signature:binary>"


def shingle_sets(texts: pa.Array):
    """Sorted distinct shingle hashes of every text, as one array and bounds for each slice of texts."""
    for part in words_of(texts, NOT_SPACE):
        words = word_hashes(part)
        first = whole_runs(part.bounds, SHINGLE_WORDS)
        shingles = run_hashes(words, SHINGLE_WORDS)[first] if len(first) else np.zeros(0, np.uint64)
        bounds = np.concatenate(([0], np.cumsum(np.maximum(part.counts - SHINGLE_WORDS + 1, 0))))
        sets = []
        for k, n in enumerate(part.counts):
            if n >= SHINGLE_WORDS:
                sets.append(np.unique(shingles[bounds[k]: bounds[k + 1]]))
            else:
                sets.append(run_hashes(words[part.bounds[k]: part.bounds[k + 1]], int(n)) if n else shingles[:0])
        yield np.concatenate(sets), np.concatenate(([0], np.cumsum([len(s) for s in sets])))


def _sketch(texts: pa.Array) -> pa.Array:
    """Size, digest and min-hash keys of every text's set."""
    hashes = KEYS * HASHES_PER_KEY
    counts, digests, keys = [np.zeros(0, np.int64)], [np.zeros((0, 2), np.uint64)], [np.zeros((0, KEYS), np.uint64)]
    signatures = []
    for shingles, bounds in shingle_sets(texts):
        n = np.diff(bounds)
        some = np.flatnonzero(n)
        starts = bounds[some]
        own = np.zeros((len(n), KEYS), np.uint64)
        digest = np.zeros((len(n), 2), np.uint64)
        signature = np.zeros((len(n), hashes), np.uint8)
        if len(some):
            digest[some, 0] = np.add.reduceat(shingles, starts)
            digest[some, 1] = np.add.reduceat(mixed(shingles), starts)
            low = (shingles >> np.uint64(32)).astype(np.uint32)
            for k in range(KEYS):
                code = np.full(len(some), k + 1, np.uint64)
                for j in range(k * HASHES_PER_KEY, (k + 1) * HASHES_PER_KEY):
                    least = np.minimum.reduceat(low * _FACTORS[j] + _SHIFTS[j], starts)
                    signature[some, j] = mixed(least.astype(np.uint64)).astype(np.uint8)
                    code = mixed(code + least)
                own[some, k] = code
        counts.append(n)
        digests.append(digest)
        keys.append(own)
        signatures += [row.tobytes() for row in signature]
    digest = np.concatenate(digests).view(np.int64)
    flat = np.concatenate(keys).view(np.int64)
    offsets = np.arange(len(flat) + 1, dtype=np.int32) * KEYS
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts)), pa.array(digest[:, 0].copy()), pa.array(digest[:, 1].copy()),
         pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.ravel())),
         pa.array(signatures, pa.binary())], ["n", "low", "high", "keys", "signature"])


def _shingles(texts: pa.Array) -> pa.Array:
    values, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for shingles, bounds in shingle_sets(texts):
        values.append(shingles)
        sizes.append(np.diff(bounds))
    return pa.ListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes)).astype(np.int32)),
                                    pa.array(np.concatenate(values).view(np.int64)))


def _alike(task: pa.Table) -> pa.Table:
    """Connect texts whose signatures agree often enough and whose sizes allow a link."""
    node, tile, size = (task[c].to_numpy() for c in ("node", "tile", "n"))
    signature = np.frombuffer(b"".join(task["signature"].to_pylist()), np.uint8).reshape(len(node), -1)
    by_hash = np.ascontiguousarray(signature.T)
    across = task["left"][0].as_py() != task["right"][0].as_py()
    linked = np.zeros((len(node), len(node)), dtype=bool)
    for low in range(0, len(node), 512):
        rows = slice(low, low + 512)
        agree = np.zeros((len(node[rows]), len(node)), np.uint8)
        for values in by_hash:
            agree += values[rows, None] == values[None, :]
        linked[rows] = agree >= LEAST_AGREEING
        linked[rows] &= 100 * np.minimum(size[rows, None], size) >= PERCENT * np.maximum(size[rows, None], size)
        if across:
            linked[rows] &= tile[rows, None] != tile[None, :]
    return pa.table({"a": node, "b": node[forest(linked)]})


def connect(tokens: np.ndarray, bounds: np.ndarray, tile: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """First text that each text is connected to by links between (or, for one tile, within) tiles.

    ``tokens`` holds the distinct shingles of all texts, each text's from its
    bound on.
    """
    sizes = np.diff(bounds)
    names, token = np.unique(tokens, return_inverse=True)
    across = tile.min() != tile.max()
    root = np.arange(len(sizes))
    # Similar texts have a smallest shingle in common more often than not.
    order = np.lexsort((sizes, np.minimum.reduceat(token, bounds[:-1])))
    for group in np.array_split(order, max(1, len(order) // GROUP_TEXTS)):
        union = np.zeros(len(names), dtype=bool)
        for member in group:
            union[token[bounds[member]: bounds[member + 1]]] = True
        bound = np.add.reduceat(union[token], bounds[:-1], dtype=np.int64)
        could = np.flatnonzero(100 * bound >= percent * sizes)
        for member in group:
            other = could[(root[could] != root[member]) & (could != member)
                          & (100 * np.minimum(sizes[could], sizes[member]) >= percent * np.maximum(
                              sizes[could], sizes[member]))]
            if across:
                other = other[tile[other] != tile[member]]
            if not len(other):
                continue
            inside = np.zeros(len(names), dtype=bool)
            inside[token[bounds[member]: bounds[member + 1]]] = True
            for some in np.array_split(other, len(other) // 512 + 1):
                n = sizes[some]
                ends = np.cumsum(n)
                flat = np.arange(ends[-1]) + np.repeat(bounds[some] - ends + n, n)
                shared = np.add.reduceat(inside[token[flat]], ends - n, dtype=np.int64)
                linked = some[100 * shared >= percent * (n + sizes[member] - shared)]
                if len(linked):
                    joined = np.unique(np.append(root[linked], root[member]))
                    root[np.isin(root, joined)] = joined[0]
    return root


def _compare(task: pa.Table) -> pa.Table:
    task = task.combine_chunks()
    sets = task["shingles"].combine_chunks() if isinstance(task["shingles"], pa.ChunkedArray) else task["shingles"]
    node = task["node"].to_numpy()
    bounds = np.concatenate(([0], np.cumsum(sets.value_lengths().to_numpy())))
    root = connect(sets.flatten().to_numpy(), bounds, task["tile"].to_numpy())
    return pa.table({"a": node, "b": node[root]})


def link_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least 0.8.

    One row per input row: the key, n_shingles (size of its set) and
    component_id (the smallest key reachable by links, its own included).
    Words are split at ASCII white space and A-Z count as a-z; a text of
    fewer than five words has one shingle, all of them. Null texts and texts
    without words link with nothing, as do rows without a key. Keys should be
    unique; rows that share one are one vertex.
    """
    spark = docs.sparkSession
    sketch = F.arrow_udf(_sketch, SKETCH).asNondeterministic()
    rows = stored(docs.select(F.col(key).cast("bigint").alias("id"), sketch(F.col(text)).alias("s")).select("id", "s.*"), "sketches")
    usable = rows.where("n > 0 and id is not null")
    classes = stored(usable.groupBy("low", "high", "n").agg(F.min("id").alias("node")), "sets")
    first = usable.join(classes.select(F.col("node").alias("id")).distinct(), "id", "left_semi")
    keyed = first.select(F.col("id").alias("node"), F.explode("keys").alias("key"))
    nearby = with_roots(components(hubs(keyed))).join(first.select(F.col("id").alias("node"), "n", "signature"), "node")
    alike = in_tile_pairs(nearby, F.lit(1), TILE_SIGNATURES).groupBy("component", "left", "right").applyInArrow(
        _alike, "a bigint, b bigint")
    groups = stored(with_roots(components(alike)), "candidates")
    shingles = F.arrow_udf(_shingles, "array<bigint>").asNondeterministic()
    texts = among(docs, key, groups).select(F.col(key).cast("bigint").alias("node"), F.col(text).alias("text"))
    members = (groups.join(texts, "node")
               .select("node", "component", shingles("text").alias("shingles")))
    tasks = in_tile_pairs(members.where(F.size("shingles") > 0), F.size("shingles") + TEXT_WEIGHT, TILE_WEIGHT)
    links = tasks.groupBy("component", "left", "right").applyInArrow(_compare, "a bigint, b bigint")
    joined = components(links)
    known = (classes.join(joined.withColumnRenamed("component", "least"), "node", "left")
             .select("low", "high", "n", F.coalesce("least", "node").alias("component_id")))
    return (rows.select("id", "low", "high", "n").join(known, ["low", "high", "n"], "left")
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"),
                    F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")))


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of every component, with its own columns.

    Rows without a key stay. Rows that share a key are one document and stay or go together.
    """
    linked = link_texts(docs, key, text)
    gone = linked.where(F.col(key) != F.col("component_id")).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)

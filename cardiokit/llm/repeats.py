"""Remove long passages that occur earlier in the corpus, byte by byte.

Every window of 100 bytes is tied to one anchor inside it, the 32 bytes with
the smallest hash. Equal windows have equal anchors, so only the stretches
around anchors that occur more than once have to be compared. A first scan
finds those anchors, and tells which of them lie in the same stretch each time
and which in stretches that differ; it leaves three filters of fixed size. A
second scan sends the places of the former, and the text around the latter,
each repeated stretch once for each batch of documents, to the task that holds
its anchor. There every window but the first is marked. Where an anchor has too
many differing stretches for one task, such as a licence line in most
documents, each window goes by its own hash instead, on which equal ones agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.links import stored
from cardiokit.llm.textbytes import buffer_of, range_hashes, slices

LENGTH = 100
ANCHOR = 32
FILTER_BITS = 27  # three filters of 16 MB; add a bit for every doubling beyond about a terabyte of text
COMPARED_WINDOWS = 1 << 18
CROWDED = 1 << 16  # differing stretches of one anchor, from which on they are spread over tasks

FOUND = "doc bigint, start bigint, stop bigint, anchor bigint, around binary"


def _runs(column: pa.Array, length: int) -> Iterator[tuple]:
    """Slice by slice, the runs of window starts that share an anchor.

    Yields the bytes, the slice's first text and text bounds, and for each
    run its first and last window start and the hashes of its anchor and of all
    its text.
    """
    data, offsets = buffer_of(column)
    for low, high in slices(offsets):
        bounds = offsets[low: high + 1] - offsets[low]
        part = data[offsets[low]: offsets[high]]
        windows = len(part) - length + 1
        if windows <= 0:
            continue
        at = np.arange(len(part) - ANCHOR + 1)
        hashes = range_hashes(part, at, at + ANCHOR)
        # The smallest hash and, among equals, the leftmost place, over ever wider stretches.
        least = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
        width, wanted = 1, length - ANCHOR + 1
        while width < wanted:
            step = min(width, wanted - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        whole = np.zeros(len(part) + 1, dtype=np.int64)
        sizes = np.diff(bounds)
        np.add.at(whole, bounds[:-1][sizes >= length], 1)
        np.add.at(whole, bounds[1:][sizes >= length] - length + 1, -1)
        inside = np.cumsum(whole)[:windows] > 0
        opens = inside.copy()
        opens[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
        opens[bounds[:-1][sizes >= length]] = True
        closes = inside.copy()
        closes[:-1] &= ~inside[1:] | opens[1:]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        yield part, low, bounds, first, last, hashes[anchor[first]], range_hashes(part, first, last + length)


def _later(order: np.ndarray, start: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which windows have an equal one in an earlier document, or further up in the same."""
    place = np.lexsort((start, order, hashes))
    same = hashes[place][1:] == hashes[place][:-1]
    # Equal places are rows that repeat a document; none of them is earlier than the other.
    moved = (order[place][1:] != order[place][:-1]) | (start[place][1:] != start[place][:-1])
    group = np.concatenate(([0], np.cumsum(~same)))
    steps = np.concatenate(([0], np.cumsum(same & moved)))
    opens = np.concatenate(([True], ~same))
    later = np.zeros(len(place), dtype=bool)
    later[place] = steps > steps[opens][group]
    return later


def _marked(doc: np.ndarray, start: np.ndarray, count: np.ndarray, data: np.ndarray, at: np.ndarray,
            length: int) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """Compare the windows of some runs: which runs keep some, from which to which, and the stretches that are repeats.

    A run has ``count`` windows; the first begins at ``start`` in its document and at ``at`` in ``data``.
    """
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = at[owner] + step
    later = _later(doc[owner], start[owner] + step, range_hashes(data, place, place + length))
    stay = np.flatnonzero(~later)
    runs, first, n = np.unique(owner[stay], return_index=True, return_counts=True)
    kept = runs, step[stay[first]], step[stay[first + n - 1]] + 1
    begins = later.copy()
    begins[1:] &= ~later[:-1] | (owner[1:] != owner[:-1])
    ends = later.copy()
    ends[:-1] &= ~later[1:] | (owner[1:] != owner[:-1])
    first, last = np.flatnonzero(begins), np.flatnonzero(ends)
    return kept, (doc[owner[first]], start[owner[first]] + step[first], start[owner[last]] + step[last] + length)


def _merged(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches in the order of a scan, with those that go on from the one before as one."""
    opens = np.ones(len(doc), dtype=bool)
    opens[1:] = (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1]) | (start[1:] < start[:-1])
    closes = np.append(opens[1:], True)[: len(doc)]
    return doc[opens], start[opens], stop[closes]


def _batch(doc, start, stop, anchor=None, around=None) -> pa.RecordBatch:
    n = len(doc)
    return pa.RecordBatch.from_arrays(
        [pa.array(doc, pa.int64()), pa.array(start, pa.int64()), pa.array(stop, pa.int64()),
         pa.nulls(n, pa.int64()) if anchor is None else pa.array(anchor, pa.int64()),
         pa.nulls(n, pa.binary()) if around is None else pa.array(around, pa.binary())],
        ["doc", "start", "stop", "anchor", "around"])


def _anchors(length: int):
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Anchors of each batch, how often they occur there, and the least and greatest hash of their stretches."""
        for batch in batches:
            runs = [run[-2:] for run in _runs(batch["text"], length)]
            if not sum(len(anchor) for anchor, _ in runs):
                continue
            anchor, content = (np.concatenate([run[i] for run in runs]).view(np.int64) for i in (0, 1))
            order = np.argsort(anchor)
            values, first, counts = np.unique(anchor[order], return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(values), pa.array(counts), pa.array(np.minimum.reduceat(content[order], first)),
                 pa.array(np.maximum.reduceat(content[order], first))], ["anchor", "n", "least", "greatest"])

    return anchors


def _holds(bits: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    slot = anchor >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) > 0


def _stretches(length: int, filters):
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats within a batch, and the stretches that others must be compared with."""
        repeated, differing, crowded = filters.value
        for batch in batches:
            ids = batch["doc"].to_numpy()
            alike, kept, size = [], [], 0
            for part, low, bounds, first, last, anchor, _ in _runs(batch["text"], length):
                text = np.searchsorted(bounds, first, "right") - 1
                doc, start, count = ids[low + text], first - bounds[text], last - first + 1
                differs = _holds(differing, anchor)
                same = _holds(repeated, anchor) & ~differs
                spread = _holds(crowded, anchor)
                if spread.any():
                    yield from _single_windows(part, doc[spread], start[spread], count[spread], first[spread], length)
                    differs &= ~spread
                alike.append((doc[same], start[same], count[same], anchor[same]))
                kept.append((part, doc[differs], start[differs], count[differs], first[differs], anchor[differs]))
                size += int(count[differs].sum())
                if size > COMPARED_WINDOWS:
                    yield from _reduced(kept, length)
                    kept, size = [], 0
            yield from _reduced(kept, length)
            if alike:
                doc, start, count, anchor = (np.concatenate([a[i] for a in alike]) for i in range(4))
                yield from _places(doc, start, count, anchor, length)

    return stretches


def _places(doc: np.ndarray, start: np.ndarray, count: np.ndarray, hashes: np.ndarray,
            length: int) -> Iterator[pa.RecordBatch]:
    """Repeats among stretches that are equal if their hashes are, and the first of each, without its text."""
    later = _later(doc, start, hashes)
    yield _batch(*_merged(doc[later], start[later], (start + count + length - 1)[later]))
    yield _batch(doc[~later], start[~later], (start + count)[~later], hashes[~later].view(np.int64))


def _single_windows(part: np.ndarray, doc: np.ndarray, start: np.ndarray, count: np.ndarray, at: np.ndarray,
                    length: int) -> Iterator[pa.RecordBatch]:
    """Every window of some runs as a stretch of its own, which its own hash takes to a task."""
    owner = np.repeat(np.arange(len(count)), count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = at[owner] + step
    yield from _places(doc[owner], start[owner] + step, np.ones(len(owner), np.int64),
                       range_hashes(part, place, place + length), length)


def _reduced(kept: list[tuple], length: int) -> Iterator[pa.RecordBatch]:
    if not sum(len(k[1]) for k in kept):
        return
    doc, start, count, anchor = (np.concatenate([k[i] for k in kept]) for i in (1, 2, 3, 5))
    around = [part[a: a + n + length - 1].tobytes() for part, _, _, n_windows, at, _ in kept
              for a, n in zip(at.tolist(), n_windows.tolist())]
    sizes = count + length - 1
    data = np.frombuffer(b"".join(around), np.uint8)
    (rest, low, high), found = _marked(doc, start, count, data, np.cumsum(sizes) - sizes, length)
    yield _batch(*_merged(*found))
    yield _batch(doc[rest], start[rest] + low, start[rest] + high, anchor[rest].view(np.int64),
                 [around[i][a: b + length - 1] for i, a, b in zip(rest.tolist(), low.tolist(), high.tolist())])


def _compare(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of their anchors; those of one anchor are compared together, known repeats pass."""
        held: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch["anchor"].is_null()
            yield batch.filter(known).select(["doc", "start", "stop"])
            batch = batch.filter(pc.invert(known))
            anchors = batch["anchor"].to_numpy()
            if not len(anchors):
                continue
            cut = int(np.searchsorted(anchors, anchors[-1]))
            if cut:
                yield from _resolved([*held, batch.slice(0, cut)], length)
                held = []
            elif held and held[-1]["anchor"][-1].as_py() != anchors[0]:
                yield from _resolved(held, length)
                held = []
            held.append(batch.slice(cut))
        yield from _resolved(held, length)

    return compare


def _resolved(batches: list[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    if not batches:
        return
    table = pa.Table.from_batches(batches).combine_chunks()
    for rows, compare in ((table.filter(table["around"].is_null()), _later_places),
                          (table.filter(table["around"].is_valid()), _later_windows)):
        if len(rows):
            doc, start, stop = compare(rows, length)
            yield pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(stop)], ["doc", "start", "stop"])


def _later_places(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All but the first of the stretches that are the same for each anchor."""
    doc, start, stop, anchor = (rows[c].to_numpy() for c in ("doc", "start", "stop", "anchor"))
    later = _later(doc, start, anchor)
    return doc[later], start[later], stop[later] + length - 1


def _later_windows(rows: pa.Table, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    doc, start, stop = (rows[c].to_numpy() for c in ("doc", "start", "stop"))
    around = rows["around"].to_pylist()
    sizes = np.array([len(a) for a in around])
    return _marked(doc, start, stop - start, np.frombuffer(b"".join(around), np.uint8), np.cumsum(sizes) - sizes,
                   length)[1]


def _cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = buffer_of(texts)
    rows = []
    for k, found in enumerate(spans.to_pylist()):
        text = data[offsets[k]: offsets[k + 1]]
        if not found:
            rows.append({"kept": text.tobytes(), "n_bytes": len(text), "n_removed": 0, "n_spans": 0})
            continue
        edges = np.zeros(len(text) + 1, dtype=np.int64)
        np.add.at(edges, [s["start"] for s in found], 1)
        np.add.at(edges, [s["stop"] for s in found], -1)
        gone = np.cumsum(edges)[:-1] > 0
        rows.append({"kept": text[~gone].tobytes(), "n_bytes": len(text), "n_removed": int(gone.sum()),
                     "n_spans": int((gone & ~np.concatenate(([False], gone[:-1]))).sum())})
    return pa.array(rows, pa.struct([("kept", pa.binary()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()),
                                     ("n_spans", pa.int64())]))


def to_compare(usable: DataFrame, length: int = LENGTH) -> DataFrame:
    """Repeats found inside a task, with a null anchor, and the stretches to compare with those of the same anchor.

    ``usable`` has columns doc and text.
    """
    place = F.shiftrightunsigned("anchor", 64 - FILTER_BITS + 6)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(anchor, {64 - FILTER_BITS}) & 63 as int))")
    known = (usable.mapInArrow(_anchors(length), "anchor bigint, n bigint, least bigint, greatest bigint").groupBy("anchor")
             .agg(F.sum("n").alias("n"), (F.min("least") != F.max("greatest")).alias("differs")).where("n > 1")
             .groupBy(place.alias("place"))
             .agg(F.bit_or(bit).alias("repeated"), F.bit_or(F.when(F.col("differs"), bit).otherwise(0)).alias("differing"),
                  F.bit_or(F.when(F.col("differs") & (F.col("n") > CROWDED), bit).otherwise(0)).alias("crowded"))
             ).toPandas()
    filters = np.zeros((3, 1 << (FILTER_BITS - 6)), np.uint64)
    for bits, name in zip(filters, ("repeated", "differing", "crowded")):
        bits[known["place"].to_numpy().astype(np.int64)] = known[name].to_numpy().astype(np.int64).view(np.uint64)
    return usable.mapInArrow(_stretches(length, usable.sparkSession.sparkContext.broadcast(filters)), FOUND)


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = LENGTH) -> DataFrame:
    """Cut every byte that a string of ``length`` bytes covers which also starts earlier.

    Earlier is in a document with a smaller key, or further up in the same.
    One row per input row: the key, kept (the bytes left, in order; a cut may
    split a character), n_bytes, n_removed and n_spans (runs removed). Null
    texts are empty. Rows without a key lose nothing and count as no one's
    earlier text. Keys should be unique; rows that share one share their cuts.
    """
    texts = docs.select(F.col(key).cast("bigint").alias("doc"), F.col(text).alias("text"))
    spans = (to_compare(texts.where("doc is not null"), length)
             .repartition(F.coalesce("anchor", F.xxhash64("doc", "start"))).sortWithinPartitions("anchor")
             .mapInArrow(_compare(length), "doc bigint, start bigint, stop bigint")
             .groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))
    cut = F.arrow_udf(_cut, "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>").asNondeterministic()
    return (texts.join(stored(spans, "repeats"), "doc", "left").select(F.col("doc").alias(key), cut("text", "spans").alias("c"))
            .select(key, "c.*"))

"""Find passages of test items in training texts, and cut them or their texts.

Every window of ten consecutive words of a test item goes into a set that
each executor holds. Training texts are scanned window by window: a bitmap
of window hashes rejects nearly all of them, and the words of the rest are
looked up in the set itself, so a hash collision never marks a text.

The set is broadcast in blocks of bounded size. A larger benchmark takes
more blocks, each one more scan over the same rows, without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.textbytes import ALPHANUMERIC, run_hashes, whole_runs, word_hashes, words_of

WINDOW_WORDS = 10
BLOCK_BYTES = 2 << 20
FILTER_BITS = 22

FOUND = "struct<n_words:bigint,hits:array<struct<word:int,words:int,start:int,stop:int>>,items:array<string>>"


def item_windows(ids: list[str], texts: list[str], window: int = WINDOW_WORDS) -> dict:
    """Windows of some test items: word count, then words, then the items.

    An item of fewer words is one window of them all; one without words has none.
    """
    found: dict[int, dict[bytes, set[str]]] = {}
    hashes: dict[int, list[np.ndarray]] = {}
    for part in words_of(pa.array(texts, pa.large_string()), ALPHANUMERIC):
        each = word_hashes(part)
        for k, n in enumerate(part.counts):
            length, first = min(int(n), window), int(part.bounds[k])
            if not length:
                continue
            own = slice(first, first + int(n))
            hashes.setdefault(length, []).append(run_hashes(each[own], length))
            words = [part.lowered[a:b].tobytes() for a, b in zip(part.starts[own], part.ends[own])]
            for i in range(len(words) - length + 1):
                found.setdefault(length, {}).setdefault(b" ".join(words[i:i + length]), set()).add(
                    ids[part.first_text + k])
    maps = {}
    for length, parts in hashes.items():
        maps[length] = np.zeros(1 << FILTER_BITS, dtype=bool)
        maps[length][np.concatenate(parts) >> np.uint64(64 - FILTER_BITS)] = True
    return {"windows": found, "maps": maps}


def _scan(texts: pa.Array, earlier: pa.Array | None, known: dict) -> pa.Array:
    """Mark the words inside known windows, beside those marked earlier."""
    n_words, per_text, rows, items = [], [], [], []
    before = earlier.to_pylist() if earlier is not None else None
    for part in words_of(texts, ALPHANUMERIC):
        hit = np.zeros(len(part.starts) + 1, dtype=bool)
        named: dict[int, set[str]] = {}
        if before is not None:
            for k in range(len(part.counts)):
                old = before[part.first_text + k]
                named[k] = set(old["items"])
                for span in old["hits"]:
                    at = part.bounds[k] + span["word"]
                    hit[at: at + span["words"]] = True
        each = word_hashes(part)
        for length, bitmap in known["maps"].items():
            first = whole_runs(part.bounds, length)
            if not len(first):
                continue
            first = first[bitmap[run_hashes(each, length)[first] >> np.uint64(64 - FILTER_BITS)]]
            texts_of = np.searchsorted(part.bounds, first, "right") - 1
            for i, k in zip(first.tolist(), texts_of.tolist()):
                words = b" ".join(part.lowered[a:b].tobytes() for a, b in zip(
                    part.starts[i:i + length], part.ends[i:i + length]))
                owners = known["windows"][length].get(words)
                if owners:
                    hit[i:i + length] = True
                    named.setdefault(k, set()).update(owners)
        inner = part.bounds[1:-1]
        opens = hit[:-1] & ~np.concatenate(([False], hit[:-1]))[:-1]
        starts_text = inner[inner < len(part.starts)]
        opens[starts_text] = hit[starts_text]
        at = np.flatnonzero(opens)
        closes = hit[:-1] & ~hit[1:]
        closes[starts_text[starts_text > 0] - 1] = hit[starts_text[starts_text > 0] - 1]
        until = np.flatnonzero(closes)
        owner = np.searchsorted(part.bounds, at, "right") - 1
        per_text.append(np.bincount(owner, minlength=len(part.counts)))
        rows.append((at - part.bounds[owner], until - at + 1,
                     part.starts[at] - part.text_bounds[owner], part.ends[until] - part.text_bounds[owner]))
        n_words.append(part.counts)
        items.extend(sorted(named.get(k, ())) for k in range(len(part.counts)))
    if not n_words:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct(
            [(c, pa.int32()) for c in ("word", "words", "start", "stop")]))), ("items", pa.list_(pa.string()))]))
    spans = pa.StructArray.from_arrays(
        [pa.array(np.concatenate(c).astype(np.int32)) for c in zip(*rows)], ["word", "words", "start", "stop"])
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(per_text)))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(n_words).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), spans),
         pa.array(items, pa.list_(pa.string()))], ["n_words", "hits", "items"])


def _scanner(known: Broadcast, first: bool) -> Callable[..., Column]:
    def scan(texts: pa.Array) -> pa.Array:
        return _scan(texts, None, known.value)

    def scan_again(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        return _scan(texts, earlier, known.value)

    return F.arrow_udf(scan if first else scan_again, FOUND).asNondeterministic()


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text", window: int = WINDOW_WORDS, into: str = "passages") -> DataFrame:
    """Add a struct column that says which words of each text come from test items.

    Its fields: ``n_words``; ``hits``, the maximal runs of marked words, as
    first word, number of words and byte bounds; ``items``, the ids found, as
    sorted strings. Rows and other columns stay; a column named ``into`` is
    replaced. A null text has no words. Test items that share an id count as
    one; an item without an id marks words and is named "". Items without
    words, and an empty benchmark, mark nothing.
    """
    usable = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("id"),
                              F.col(item_text).alias("words")).where("words is not null").distinct()
    total = usable.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    context = docs.sparkSession.sparkContext
    for block in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64("id", "words"), F.lit(blocks)) == block).collect()
        known = context.broadcast(item_windows([r.id for r in rows], [r.words for r in rows], window))
        seen = [F.col(text)] if block == 0 else [F.col(text), F.col(into)]
        docs = docs.withColumn(into, _scanner(known, block == 0)(*seen))
    return docs


def n_hit(passages: str = "passages") -> Column:
    """Number of marked words."""
    return F.aggregate(F.col(f"{passages}.hits"), F.lit(0).cast("bigint"), lambda total, run: total + run["words"])


def remove_documents(docs: DataFrame, benchmark: DataFrame, **names) -> DataFrame:
    """The rows without any passage of a test item, with their own columns."""
    found = find_passages(docs, benchmark, into="__passages", **names)
    return found.where(F.size("__passages.hits") == 0).drop("__passages")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **names) -> DataFrame:
    """All rows, with the marked runs of words cut out of their texts."""
    found = find_passages(docs, benchmark, text=text, into="__passages", **names)
    raw, hits = F.col(text).cast("binary"), F.col("__passages.hits")
    start = F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).alias("at"))
    kept = F.aggregate(hits, start, lambda done, run: F.struct(
        F.concat(done["kept"], F.substring(raw, done["at"] + 1, run["start"] - done["at"])).alias("kept"),
        run["stop"].alias("at")), lambda done: F.concat(
            done["kept"], F.substring(raw, done["at"] + 1, F.octet_length(raw))))
    return found.withColumn(text, F.when(F.size(hits) == 0, F.col(text)).otherwise(
        F.decode(kept, "UTF-8"))).drop("__passages")

"""Find exact copies of texts with tries of whole byte strings.

Texts count as equal when they are the same after A-Z became a-z. Each task
that reads documents puts their texts into a compressed radix trie, so a text
that fills a third of the table leaves every task once, with its count. What
is left is dealt by length and content hash to owners, whose own tries compare
the full byte strings: two texts with the same hash stay apart. A trie above
its limit passes on subtrees; nothing is held that the next task or a later
row could not complete.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.session import new_output_dir

#: Bytes that a task's trie holds before it passes on subtrees.
TRIE_BYTES = 64 << 20
NODE_BYTES = 300

SEEN = pa.schema([("id", pa.int64()), ("part", pa.int64()), ("copies", pa.int64()), ("content", pa.binary())])
OWNED = pa.schema([("part", pa.int64()), ("keep_id", pa.int64()), ("group_size", pa.int64()),
                   ("fingerprint", pa.binary())])


class Node:
    """A stretch of bytes, what follows it, and what is known of the text that ends here."""

    __slots__ = ("label", "below", "copies", "keep", "parts")

    def __init__(self, label: bytes):
        self.label, self.below, self.copies, self.keep, self.parts = label, {}, 0, None, []


def shared_prefix(one: bytes, other: bytes) -> int:
    """Length of the common start of two strings, by halving."""
    low, high = 0, min(len(one), len(other))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if one[low:middle] == other[low:middle] else (low, middle - 1)
    return low


class Trie:
    """Byte strings by shared prefixes; a node with copies is the end of one."""

    def __init__(self):
        self.root = Node(b"")
        self.held = Counter()

    def end_of(self, text: bytes) -> Node:
        """The node where a text ends, made where it is new."""
        node, at = self.root, 0
        while at < len(text):
            child = node.below.get(text[at])
            if child is None:
                child = node.below[text[at]] = Node(text[at:])
                self.held[text[0]] += len(text) - at + NODE_BYTES
                return child
            if not text.startswith(child.label, at):
                same = shared_prefix(child.label, text[at:at + len(child.label)])
                fork = node.below[text[at]] = Node(child.label[:same])
                child.label = child.label[same:]
                fork.below[child.label[0]] = child
                self.held[text[0]] += NODE_BYTES
                child = fork
            node, at = child, at + len(child.label)
        return node

    def cut(self, first: int) -> Iterator[tuple[bytes, Node]]:
        """Take out the subtree of all texts that start with a byte, and list its texts."""
        del self.held[first]
        open_nodes = [(b"", self.root.below.pop(first))]
        while open_nodes:
            before, node = open_nodes.pop()
            text = before + node.label
            if node.copies:
                yield text, node
            open_nodes += [(text, child) for child in node.below.values()]

    def cut_all(self) -> Iterator[tuple[bytes, Node]]:
        if self.root.copies:
            yield b"", self.root
        for first in list(self.root.below):
            yield from self.cut(first)
        self.root = Node(b"")


def _better(keep: Callable, one: int | None, other: int | None) -> int | None:
    return other if one is None else one if other is None else keep(one, other)


def _in_batches(rows: Iterator[tuple], schema: pa.Schema, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of a few megabytes of rows, whatever the length of their texts."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 32 + (len(row[-1]) if row[-1] else 0)
        if size > limit:
            yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)
            held, size = [], 0
    if held:
        yield pa.record_batch(list(map(pa.array, zip(*held), schema.types)), schema=schema)


def _gather(batches: Iterator[pa.RecordBatch], keep: Callable) -> Iterator[pa.RecordBatch]:
    """A row for every document with its part, and one for every part with its text."""
    trie, parts = Trie(), TaskContext.get().partitionId() << 36

    def rows():
        nonlocal parts
        for batch in batches:
            for id_, text in zip(batch["id"].to_pylist(), batch["content"]):
                end = trie.end_of((text.as_py() or b"").lower())
                if not end.copies:
                    end.parts, parts = [parts], parts + 1
                end.copies += 1
                end.keep = _better(keep, end.keep, id_)
                yield id_, end.parts[0], None, None
                while trie.held.total() > TRIE_BYTES:
                    yield from passed_on(trie.cut(trie.held.most_common(1)[0][0]))
        yield from passed_on(trie.cut_all())

    def passed_on(texts):
        return ((node.keep, node.parts[0], node.copies, text) for text, node in texts)

    return _in_batches(rows(), SEEN)


def _own(batches: Iterator[pa.RecordBatch], keep: Callable) -> Iterator[pa.RecordBatch]:
    """For every part, the copy that stays, the number of copies and the fingerprint of the text.

    Rows come in the order of their hashes, so all texts held are complete
    whenever the hash changes.
    """
    trie = Trie()

    def rows():
        last = None
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("hash", "id", "part", "copies"))
            for hash_, id_, part, copies, text in zip(*columns, batch["content"]):
                if hash_ != last and trie.held.total() > TRIE_BYTES:
                    yield from owned(trie.cut_all())
                last, end = hash_, trie.end_of(text.as_py())
                end.copies += copies
                end.keep = _better(keep, end.keep, id_)
                end.parts.append(part)
        yield from owned(trie.cut_all())

    def owned(texts):
        for text, node in texts:
            fingerprint = hashlib.sha256(text).digest()
            for part in node.parts:
                yield part, node.keep, node.copies, fingerprint

    return _in_batches(rows(), OWNED)


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Which rows have equal texts, and which of them stays.

    One row per input row: the key, keep_id (the ``smallest`` or ``largest``
    key among rows with an equal text), group_size (how many rows those are)
    and fingerprint (SHA-256 of the text with A-Z as a-z). Null texts equal
    empty ones. A row without a key counts in its group, but another one
    stays; keep_id is null if none has a key. Rows that share key and text
    stay together. Other columns are not read.
    """
    spark, better = docs.sparkSession, {"smallest": min, "largest": max}[keep]
    path = new_output_dir(spark, "copies")
    rows = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).cast("binary").alias("content"))
    rows.mapInArrow(partial(_gather, keep=better), "id bigint, part bigint, copies bigint, content binary").write.option(
        "compression", "zstd").parquet(path)
    seen = spark.read.parquet(path)
    texts = (seen.where("copies is not null").withColumns({"length": F.octet_length("content"), "hash": F.xxhash64("content")})
             .repartition("length", "hash").sortWithinPartitions("hash"))
    owners = texts.mapInArrow(partial(_own, keep=better), "part bigint, keep_id bigint, group_size bigint, fingerprint binary")
    return (seen.where("copies is null").select("id", "part").join(owners, "part")
            .select(F.col("id").alias(key), "keep_id", "group_size", "fingerprint"))


def drop_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """Keep one row of each group of equal texts, with its own columns; rows without a key stay."""
    gone = find_copies(docs, key, text, keep).where(F.col("keep_id") != F.col(key)).select(key).distinct()
    return docs.join(gone, key, "left_anti").select(docs.columns)

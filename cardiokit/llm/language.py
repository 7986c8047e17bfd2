"""Score texts with an n-gram model kept as an Elias-Fano trie on disk.

Words and their successors are counted over all training texts; a successor
is kept if it follows its word at least twice.
The trie is cut by word hash into files: each has its words in order, for
each word a pointer to its successors, the successors in order within their
word, and probabilities quantised to a byte. Tasks copy the files they need
from the shared folder to their executor, once for all its tasks, and map
them into memory, so they share one copy and read only the pages they touch.
The shared folder must be one that Arrow's file systems can open.

Probabilities are discounted counts. A word's successors keep what their
counts leave after the discount; the rest goes to all words by their own
frequency. Words never seen in training share one probability, as a single
further word.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm import eliasfano
from cardiokit.llm.links import stored
from cardiokit.llm.textbytes import NOT_SPACE, word_hashes, words_of
from cardiokit.session import new_output_dir

END = np.uint64(0x5EED)
DISCOUNT = 0.75
LEAST_PAIRS = 2
SHARD_WORDS = 4_000_000  # in one file, successors included
LOT_TOKENS = 1 << 22
BATCH_ROWS = 1 << 16
LEVELS = 256

SCORES = "struct<n_tokens:bigint,n_known:bigint,base_score:double,score:double>"


def token_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slice by slice: its first text, the tokens of its texts, and where each text's tokens begin."""
    for part in words_of(texts, NOT_SPACE):
        tokens = np.insert(word_hashes(part), part.bounds[1:], END)
        yield part.first_text, tokens, part.bounds + np.arange(len(part.bounds))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [tokens for _, tokens, _ in token_hashes(batch["text"])]
        if found:
            words, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def _lots(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Tokens of many texts at a time, and which of them have a successor in their text."""
    lot, size = [], 0
    for batch in batches:
        for _, tokens, bounds in token_hashes(batch["text"]):
            followed = np.ones(len(tokens), dtype=bool)
            followed[bounds[1:] - 1] = False
            lot.append((tokens, followed))
            size += len(tokens)
            if size >= LOT_TOKENS:
                yield tuple(map(np.concatenate, zip(*lot)))
                lot, size = [], 0
    if lot:
        yield tuple(map(np.concatenate, zip(*lot)))


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of two words in a row. Of the second only the half of its hash that the trie keeps."""
    for tokens, followed in _lots(batches):
        words, at = np.unique(tokens, return_inverse=True)
        pairs, counts = np.unique((at[:-1] * len(words) + at[1:])[followed[:-1]], return_counts=True)
        first, second = np.divmod(pairs, len(words))
        yield from pa.Table.from_arrays(
            [pa.array(words[first].view(np.int64)), pa.array((words[second] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
             pa.array(counts)], ["word", "successor", "n"]).to_batches(BATCH_ROWS)


def quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A byte for each value, and the values that the bytes stand for."""
    book = np.unique(np.quantile(values, np.linspace(0, 1, LEVELS))) if len(values) else np.zeros(1)
    nearest = np.searchsorted((book[1:] + book[:-1]) / 2, values)
    return nearest.astype(np.uint8), book


def pack(arrays: dict[str, np.ndarray]) -> bytes:
    """Arrays in one file: a line that lists them, then each from a multiple of 64 bytes on."""
    at, listed, parts = 0, {}, []
    for name, array in arrays.items():
        raw = np.ascontiguousarray(array).tobytes()
        listed[name] = (array.dtype.str, len(array), at)
        parts.append(raw + bytes(-len(raw) % 64))
        at += len(parts[-1])
    head = json.dumps(listed).encode()
    return head + b" " * (-(len(head) + 1) % 64) + b"\n" + b"".join(parts)


def fetched(path: str) -> str:
    """This executor's copy of a file of the trie, named by trie and shard, as base names recur between shards."""
    trie, shard = path.split("/")[-3:-1]
    local = os.path.join(SparkFiles.getRootDirectory(), f"trie-{trie}-{shard}")
    if not os.path.exists(local):
        # Tasks may fetch at the same time: each writes a file of its own, and the last to finish stays.
        fresh = f"{local}-{uuid.uuid4().hex}"
        pyarrow.fs.copy_files(path, fresh)
        os.replace(fresh, local)
    return local


@lru_cache(maxsize=None)
def mapped(path: str) -> dict[str, np.ndarray]:
    path = fetched(path)
    with open(path, "rb") as file:
        head = file.readline()
    return {name: np.memmap(path, dtype, "r", len(head) + at, (n,)) if n else np.zeros(0, dtype)
            for name, (dtype, n, at) in json.loads(head).items()}


def _build(words: pa.Table, pairs: pa.Table) -> pa.Table:
    """One file of the trie, from the words of a range of hashes and their successors."""
    word, n = words["word"].to_numpy().view(np.uint64), words["n"].to_numpy()
    order = np.argsort(word)
    word, n = word[order], n[order]
    context = np.searchsorted(word, pairs["word"].to_numpy().view(np.uint64))
    successor, m = pairs["successor"].to_numpy().view(np.uint32), pairs["n"].to_numpy()
    order = np.lexsort((successor, context))
    context, successor, m = context[order], successor[order], m[order]
    held = (m - DISCOUNT) / n[context]
    code, book = quantised(np.log10(held))
    rest = 1 - np.bincount(context, held, len(word))
    rest_code, rest_book = quantised(np.log10(np.maximum(rest, 1e-6)))
    # Successors in order within their word: the word's place in front makes one rising sequence.
    sequence = (context.astype(np.uint64) << np.uint64(32)) | successor
    arrays = {"count": n.astype("<u4") if n.max(initial=0) < 1 << 32 else n, "held": code, "held_book": book,
              "rest": rest_code, "rest_book": rest_book}
    for name, values in (("words", word >> np.uint64(8)), ("pointers", np.searchsorted(context, np.arange(len(word) + 1))),
                         ("successors", sequence)):
        arrays |= {f"{name}.{k}": v for k, v in eliasfano.encode(values).items()}
    return pa.table({"shard": pa.array([words["shard"][0].as_py()], pa.int32()), "value": pa.array([pack(arrays)], pa.binary())})


class Model:
    """Paths of the trie's files in order of their hashes, and the totals of the training texts."""

    def __init__(self, files: list[str], tokens: int, words: int):
        self.files, self.tokens, self.words = files, tokens, words


def train(texts: DataFrame, text: str = "text") -> Model:
    """Count words and successors over all rows and write the trie to the shared folder.

    Null and empty texts are one end-of-text token each.
    """
    spark = texts.sparkSession
    texts = texts.select(F.col(text).alias("text"))
    words = stored(texts.mapInArrow(_count_words, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")),
                   "words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    if not total.words:
        return Model([], 0, 0)
    pairs = stored(texts.mapInArrow(_count_pairs, "word bigint, successor int, n bigint").groupBy("word", "successor")
                   .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_PAIRS), "pairs")
    bits = int((total.words + pairs.count()) // SHARD_WORDS).bit_length()
    shard = (F.shiftrightunsigned("word", 64 - bits) if bits else F.lit(0)).cast("int")
    built = (words.withColumn("shard", shard).groupBy("shard").cogroup(pairs.withColumn("shard", shard).groupBy("shard"))
             .applyInArrow(_build, "shard int, value binary"))
    folder = new_output_dir(spark, "trie")
    built.select("shard", F.col("value").cast("string")).write.partitionBy("shard").text(folder)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path").toPandas()
    files = {int(path.rsplit("shard=", 1)[1].split("/")[0]): path for path in listed["path"]}
    return Model([files.get(k, "") for k in range(1 << bits)], total.tokens, total.words)


def _part(file: dict, name: str) -> dict[str, np.ndarray]:
    return {k: file[f"{name}.{k}"] for k in ("low", "unary", "ones")}


def look_up(model: Model, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted distinct words: count in training (0 if unknown), place in its file, log10 of what successors leave."""
    count, place, rest = np.zeros(len(words), np.int64), np.full(len(words), -1), np.zeros(len(words))
    edges = np.searchsorted(words, np.arange(1, len(model.files), dtype=np.uint64) << np.uint64(
        65 - len(model.files).bit_length())) if len(model.files) > 1 else []
    for name, own in zip(model.files, np.split(np.arange(len(words)), edges)):
        if name and len(own):
            file = mapped(name)
            found = eliasfano.find(_part(file, "words"), words[own] >> np.uint64(8), np.zeros(len(own), np.int64),
                                   np.full(len(own), len(file["count"])))
            own, found = own[found >= 0], found[found >= 0]
            count[own], place[own], rest[own] = file["count"][found], found, file["rest_book"][file["rest"][found]]
    return count, place, rest


def held_by_context(model: Model, contexts: np.ndarray, places: np.ndarray, successors: np.ndarray) -> np.ndarray:
    """Probability that a stored successor has from its own count, 0 for others."""
    held = np.zeros(len(contexts))
    shards = (contexts >> np.uint64(65 - len(model.files).bit_length())).astype(int) if len(model.files) > 1 else np.zeros(
        len(contexts), int)
    for k in np.unique(shards[places >= 0]):
        file = mapped(model.files[k])
        own = np.flatnonzero((shards == k) & (places >= 0))
        pointers = _part(file, "pointers")
        first = eliasfano.access(pointers, places[own]).astype(np.int64)
        last = eliasfano.access(pointers, places[own] + 1).astype(np.int64)
        own, first, last = (x[first < last] for x in (own, first, last))
        if len(own):
            wanted = (places[own].astype(np.uint64) << np.uint64(32)) | (successors[own] >> np.uint64(32))
            found = eliasfano.find(_part(file, "successors"), wanted, first, last)
            held[own[found >= 0]] = 10 ** file["held_book"][file["held"][found[found >= 0]]]
    return held


def _score(texts: pa.Array, model: Model) -> pa.Array:
    results = [np.zeros((0, 4))]
    total, unknown = max(model.tokens, 1), max(DISCOUNT * model.words, 1.0) / max(model.tokens, 1)
    for _, tokens, bounds in token_hashes(texts):
        words, at = np.unique(tokens, return_inverse=True)
        count, place, rest = look_up(model, words)
        base = np.log10((count + 1.0) / (model.tokens + model.words + 1))
        alone = np.where(count > 0, (count - DISCOUNT) / total, unknown)
        probability = alone[at]
        before = at[:-1].copy()
        inside = np.ones(len(before), dtype=bool)
        inside[bounds[1:-1] - 1] = False
        # Pairs repeat, so each is looked up once.
        pairs, back = np.unique(before * len(words) + at[1:], return_inverse=True)
        first, second = pairs // len(words), pairs % len(words)
        held = held_by_context(model, words[first], place[first], words[second])
        following = held[back] + 10 ** rest[before] * probability[1:]
        probability[1:] = np.where(inside, following, probability[1:])
        starts = bounds[:-1]
        results.append(np.column_stack([np.diff(bounds), np.add.reduceat((count > 0)[at].astype(float), starts),
                                        np.add.reduceat(base[at], starts), np.add.reduceat(np.log10(probability), starts)]))
    found = np.concatenate(results)
    return pa.StructArray.from_arrays([pa.array(found[:, 0].astype(np.int64)), pa.array(found[:, 1].astype(np.int64)),
                                       pa.array(found[:, 2]), pa.array(found[:, 3])],
                                      ["n_tokens", "n_known", "base_score", "score"])


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "language") -> DataFrame:
    """Add a struct with n_tokens, n_known, base_score (single words, one added to each count) and score.

    Both scores are log10 probabilities of the whole text with its end. Null
    and empty texts are only an end. A column named ``into`` is replaced.
    """
    def scores(texts: pa.Array) -> pa.Array:
        return _score(texts, model)

    return docs.withColumn(into, F.arrow_udf(scores, SCORES).asNondeterministic()(F.col(text)))

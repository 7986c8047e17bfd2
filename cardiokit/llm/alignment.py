"""Align the tokens that two tokenizers give the same text.

Equal texts are brought together first, so each distinct text is tokenised
once and counts as often as it occurs. Neither vocabulary has tokens that go
from a word into the white space after it; a text is therefore the row of its
words, and a task aligns each word once. How often the corpus links two tokens is
counted over all texts and then looked up in blocks of a fixed size.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.links import stored

#: Where neither vocabulary has a token on both sides: before white space, and after a line end.
WORD_START = re.compile(r"(?<=[\w!-~])(?=[ \n])|(?<=\n)(?=[\w!-~])")
#: How the byte-level vocabulary parts a text before it joins bytes.
BYTE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LETTERS_HELD = 2_000_000
SLICE_LETTERS = 1_000_000
PAIRS_IN_BLOCK = 2_000_000

ALIGNED = pa.schema([
    ("text_key", pa.binary()), ("copies", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
    ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()),
    ("pairs", pa.list_(pa.int64())), ("links", pa.list_(pa.int32()))])


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte.

    Printable characters of Latin-1 stand for themselves, the other bytes take
    the letters from U+0100 on in turn.
    """
    plain = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(other)}


class Aligner:
    """Both tokenizers, and the words aligned so far with their counts, groups and linked pairs."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        with open(byte_file, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): k for token, k in vocabulary.items()}
        self.a = tiktoken.Encoding("bytes", pat_str=BYTE_WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.b_bytes = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k)
                        else self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.b.get_piece_size())]
        self.a_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_sizes[list(ranks.values())] = list(map(len, ranks))
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.names = np.array(list(map(str, range(max(len(self.a_sizes), len(self.b_sizes))))), dtype=object)
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), np.int64)  # A tokens, B tokens, groups, links of each word
        self.links = np.zeros(0, np.int64)
        self.letters = 0

    def learn(self, words: list[str]) -> None:
        """Align new words. One that the pieces don't spell has no tokens."""
        # The library puts a space before a text: a line end keeps it apart from the word, two pieces in all.
        pieces = [b[2:] for b in self.b.encode(["\n" + word for word in words], num_threads=1)]
        spelled = [b"".join(map(self.b_bytes.__getitem__, b)) == word.encode() for word, b in zip(words, pieces)]
        words = [word for _, word in sorted(zip(spelled, words), key=lambda w: not w[0])]
        pieces = [b for b, right in zip(pieces, spelled) if right]
        tokens = [self.a.encode_ordinary(word) for word in words[:len(pieces)]]
        a, b = (np.fromiter(chain.from_iterable(ids), np.int64) for ids in (tokens, pieces))
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        a_count, b_count = (np.fromiter(map(len, ids), np.int64) for ids in (tokens, pieces))
        word_ends = a_ends[np.cumsum(a_count) - 1]
        cuts, shared = np.union1d(a_ends, b_ends), np.intersect1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, cuts)] * len(self.b_bytes) + b[np.searchsorted(b_ends, cuts)]
        per_word = [np.diff(np.searchsorted(some, word_ends, "right"), prepend=0) for some in (shared, cuts)]
        self.place |= {word: len(self.place) + k for k, word in enumerate(words)}
        self.groups += self._spell(a, b, *(np.searchsorted(shared, ends) for ends in (a_ends, b_ends)),
                                   np.isin(shared, word_ends)) + [""] * (len(words) - len(pieces))
        counts = np.zeros((len(words), 4), np.int64)
        counts[:len(pieces)] = np.column_stack([a_count, b_count, *per_word])
        self.counts, self.links = np.vstack([self.counts, counts]), np.append(self.links, links)
        self.letters += sum(map(len, words))

    def _spell(self, a: np.ndarray, b: np.ndarray, a_group: np.ndarray, b_group: np.ndarray, last: np.ndarray) -> list[str]:
        """The groups of each word as text, from the group of each token; ``last`` marks the groups that end words."""
        row = np.empty(len(a) + len(b), dtype=object)
        a_last, b_last = (np.diff(group, append=len(last)) > 0 for group in (a_group, b_group))
        row[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = self.names[a] + np.where(a_last, "|", ",").astype(object)
        row[np.arange(len(b)) + np.searchsorted(a_group, b_group, "right")] = self.names[b] + np.where(
            b_last, np.where(last[b_group], "\n", ";"), ",").astype(object)
        return "".join(row.tolist()).split("\n")[:-1]

    def texts(self, texts: list[str]) -> dict[str, pa.Array]:
        """Columns of ``ALIGNED`` for some whole texts."""
        split = [WORD_START.split(" " + text) if text else [] for text in texts]
        if self.letters > LETTERS_HELD:
            self.forget()
        new = list({word for words in split for word in words if word not in self.place})
        for k in range(0, len(new), 16_384):
            self.learn(new[k:k + 16_384])
        places = np.fromiter(map(self.place.__getitem__, chain.from_iterable(split)), np.int64)
        row = np.repeat(np.arange(len(texts)), list(map(len, split)))
        spelled = np.bincount(row[self.counts[places, 0] == 0], minlength=len(texts)) == 0
        places, row = places[spelled[row]], row[spelled[row]]
        own = self.counts[places]
        counts = np.zeros((len(texts), 4), np.int64)
        np.add.at(counts, row, own)
        first = np.cumsum(self.counts[:, 3]) - self.counts[:, 3]
        ends = np.cumsum(own[:, 3])
        link = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[places] - ends + own[:, 3], own[:, 3])
        pairs = len(self.a_sizes) * len(self.b_sizes)
        pair, times = np.unique(np.repeat(row, own[:, 3]) * pairs + self.links[link], return_counts=True)
        bounds = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * pairs).astype(np.int32))
        return dict(zip(("n_a", "n_b", "n_groups", "n_links"), map(pa.array, counts.T.copy()))) | {
            "groups": pa.array([";".join([self.groups[self.place[word]] for word in words]) if right else ""
                                for words, right in zip(split, spelled)], pa.string()),
            "pairs": pa.ListArray.from_arrays(bounds, pa.array(pair % pairs)),
            "links": pa.ListArray.from_arrays(bounds, pa.array(times.astype(np.int32)))}


def _slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Rows whose texts have about a million bytes together, at least one row each."""
    low, size = 0, 0
    for k, length in enumerate(texts.cast(pa.binary())):
        size += len(length.as_py())
        if size > SLICE_LETTERS or k == len(texts) - 1:
            yield low, k + 1
            low, size = k + 1, 0


def align_texts(docs: DataFrame, byte_file: str, piece_file: str, text: str = "text") -> DataFrame:
    """One row per distinct text, with the tokens of a byte-level (A) and a piece vocabulary (B) aligned.

    Columns: text_key (SHA-256 of the text), copies (rows that hold it), n_a
    and n_b (tokens), n_groups and groups (`a1,a2|b1;a3|b2`: tokens between
    places where both vocabularies cut), n_links (pairs of tokens that share
    bytes), and the distinct linked pairs as ``pairs`` (A id times the size of
    B, plus B id) with ``links``, how often the text has each. A text is read
    with a space before it. Null and empty texts, and those that the tokens of
    either vocabulary don't spell, have no tokens.
    """
    distinct = (docs.select(F.coalesce(F.col(text), F.lit("")).alias("text")).groupBy("text")
                .agg(F.count("*").alias("copies")))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = None
        for batch in batches:
            aligner = aligner or Aligner(byte_file, piece_file)
            for low, high in _slices(batch["text"]):
                part = batch.slice(low, high - low)
                found = aligner.texts(part["text"].to_pylist())
                yield pa.record_batch([found.get(c) if c in found else part[c] for c in ALIGNED.names], schema=ALIGNED)

    return (distinct.select("text", "copies", F.unhex(F.sha2("text", 256)).alias("text_key"))
            .mapInArrow(align, "text_key binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
                               "groups string, pairs array<bigint>, links array<int>"))


def count_pairs(aligned: DataFrame, b_size: int) -> DataFrame:
    """How many documents link each pair, and whether no other pair of its A token is in more."""
    counts = (aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair")
              .agg(F.sum("copies").alias("documents")).withColumn("a", F.floor(F.col("pair") / b_size)))
    most = counts.groupBy("a").agg(F.max("documents").alias("most"))
    return counts.join(most, "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))


def _rater(shared: Broadcast):
    """Sums over the links of each text, from the pairs that ``shared`` holds in order."""

    def rate(pairs: pa.Array, links: pa.Array) -> pa.Array:
        pair, documents, best = shared.value
        own, times = pairs.flatten().to_numpy(), links.flatten().to_numpy()
        row = np.repeat(np.arange(len(pairs)), pairs.value_lengths().to_numpy())
        place = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
        known = np.flatnonzero(pair[place] == own) if len(pair) else np.zeros(0, np.int64)
        row, place, times = row[known], place[known], times[known].astype(np.int64)
        sums = np.zeros((2, len(pairs)), np.int64)
        np.add.at(sums[0], row, times * best[place])
        np.add.at(sums[1], row, times * documents[place])
        return pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_best", "count_sum"])

    return rate


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Per text_key: n_best, links whose pair is its A token's best, and count_sum, the pairs' documents over all links.

    ``counts`` is looked up in blocks of ``PAIRS_IN_BLOCK`` pairs, one pass over
    ``aligned`` for each, so a task never holds more than a block. The sizes of
    the vocabularies bound the number of pairs.
    """
    context = aligned.sparkSession.sparkContext
    blocks = max(1, -(-counts.count() // PAIRS_IN_BLOCK))
    rated = None
    for block in range(blocks):
        held = counts.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toArrow().sort_by("pair")
        shared = context.broadcast([held[c].to_numpy() for c in ("pair", "documents", "best")])
        rating = F.arrow_udf(_rater(shared), "struct<n_best:bigint,count_sum:bigint>").asNondeterministic()
        found = stored(aligned.select("text_key", rating("pairs", "links").alias("r")).select("text_key", "r.*"), "rated")
        shared.destroy()
        rated = found if rated is None else rated.union(found)
    return rated.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, key: str = "doc_id", text: str = "text",
                    **summary) -> DataFrame:
    """One row per document: its key, the counts of ``align_texts`` and ``rate_links``, and its groups.

    ``summary`` names columns made from those of ``align_texts``; with any, they
    take the place of ``groups``, so that long strings needn't be kept. Rows
    without a key are aligned like others; other columns are not read. Many
    documents may share one text: Spark's adaptive joins part them.
    """
    import sentencepiece

    b_size = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    told = summary or {"groups": F.col("groups")}
    numbers = ["n_a", "n_b", "n_groups", "n_links"]
    aligned = stored(align_texts(docs, byte_file, piece_file, text).select(
        "text_key", "copies", *numbers, "pairs", "links", *(column.alias(name) for name, column in told.items())), "aligned")
    measures = aligned.select("text_key", *numbers, *told).join(
        rate_links(aligned, stored(count_pairs(aligned, b_size), "pairs")), "text_key")
    own = docs.select(F.col(key), F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256)).alias("text_key"))
    return own.join(measures, "text_key").select(key, *numbers, "n_best", "count_sum", *told)

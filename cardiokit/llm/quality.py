"""Score texts for quality with a factorisation machine.

A text's features are its hashed words and a dozen figures of its structure
and length. Beside a weight each has a short vector, and every pair of
features adds the product of their vectors; the sum over all pairs comes in
linear time from the square of the sum less the sum of the squares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.textbytes import ALPHANUMERIC, Words, word_hashes, words_of

WORD_BITS = 16
RANK = 4
SAMPLE_ROWS = 12_000
EPOCHS = 12
STATISTICS = ("upper", "digits", "marks", "spaces", "line_ends", "wide", "words", "word_length",
              "distinct", "repeats", "has_words", "constant")

_CLASSES = {"upper": range(65, 91), "digits": range(48, 58),
            "marks": [*range(33, 44), 47, 58, *range(60, 65), *range(91, 97), *range(123, 127)],
            "spaces": [9, 32], "line_ends": [10, 13], "wide": range(128, 256)}


@dataclass
class Model:
    """Weights and vectors: rows of hashed words first, then of the statistics."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray


def statistics(part: Words, hashes: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for every text."""
    size = np.maximum(np.diff(part.text_bounds), 1)
    n = part.counts
    columns = []
    for members in _CLASSES.values():
        inside = np.zeros(256, dtype=bool)
        inside[list(members)] = True
        sums = np.concatenate(([0], np.cumsum(inside[part.raw])))
        columns.append((sums[part.text_bounds[1:]] - sums[part.text_bounds[:-1]]) / size)
    owner = np.repeat(np.arange(len(n)), n)
    lengths = np.bincount(owner, part.ends - part.starts, len(n))
    order = np.lexsort((hashes, owner))
    fresh = np.ones(len(hashes), dtype=bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order], fresh, len(n))
    again = np.zeros(len(hashes))
    again[5:] = (hashes[5:] == hashes[:-5]) & (owner[5:] == owner[:-5])
    some = np.maximum(n, 1)
    columns += [np.log1p(n), lengths / some, distinct / some ** 0.9, np.bincount(owner, again, len(n)) / some,
                n > 0, np.ones(len(n))]
    return np.column_stack(columns).astype(np.float64)


def _segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def margins(model: Model, words: np.ndarray, bounds: np.ndarray, stats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every text, and its sum of vectors."""
    share = 1.0 / np.maximum(np.diff(bounds), 1)
    x = (stats - model.centre) / model.scale
    own = model.vectors[1 << WORD_BITS:]
    vectors = model.vectors[words]
    total = _segment_sums(vectors, bounds) * share[:, None] + x @ own
    squares = _segment_sums((vectors ** 2).sum(axis=1), bounds) * share ** 2 + x ** 2 @ (own ** 2).sum(axis=1)
    linear = _segment_sums(model.weights[words], bounds) * share + x @ model.weights[1 << WORD_BITS:]
    return model.bias + linear + 0.5 * ((total ** 2).sum(axis=1) - squares), total


def fit(words: list[np.ndarray], stats: np.ndarray, labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.1,
        decay: float = 1e-4, seed: int = 7) -> Model:
    """Fit by AdaGrad on the logistic loss, in small batches with a fixed order."""
    draw = np.random.default_rng(seed)
    rows = (1 << WORD_BITS) + stats.shape[1]
    centre, scale = stats.mean(axis=0), stats.std(axis=0) + 1e-6
    centre[-1], scale[-1] = 0.0, 1.0
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    model = Model(float(np.log(share / (1 - share))), np.zeros(rows), draw.normal(0, 0.05, (rows, RANK)), centre, scale)
    seen_w, seen_v = np.full(rows, 1e-2), np.full((rows, RANK), 1e-2)
    for _ in range(epochs):
        order = draw.permutation(len(labels))
        for batch in np.array_split(order, max(1, len(order) // 256)):
            own = [words[i] for i in batch]
            bounds = np.concatenate(([0], np.cumsum([len(w) for w in own])))
            flat = np.concatenate(own).astype(np.int64)
            x = (stats[batch] - centre) / scale
            margin, total = margins(model, flat, bounds, stats[batch])
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            counts = np.diff(bounds)
            pull = np.repeat(error / np.maximum(counts, 1), counts)
            used, at = np.unique(flat, return_inverse=True)
            grad_w = np.concatenate((np.bincount(at, pull, len(used)), error @ x))
            by_text = np.repeat(total, counts, axis=0) - model.vectors[flat] * np.repeat(
                1 / np.maximum(counts, 1), counts)[:, None]
            grad_v = np.column_stack([np.bincount(at, pull * by_text[:, f], len(used)) for f in range(RANK)])
            own_v = model.vectors[1 << WORD_BITS:]
            grad_v = np.vstack((grad_v, (error[:, None] * x).T @ total - own_v * (error @ x ** 2)[:, None]))
            rows_used = np.concatenate((used, np.arange(1 << WORD_BITS, rows)))
            grad_w += decay * model.weights[rows_used]
            grad_v += decay * model.vectors[rows_used]
            seen_w[rows_used] += grad_w ** 2
            seen_v[rows_used] += grad_v ** 2
            model.weights[rows_used] -= rate * grad_w / np.sqrt(seen_w[rows_used])
            model.vectors[rows_used] -= rate * grad_v / np.sqrt(seen_v[rows_used])
    return model


def _word_rows(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - WORD_BITS)).astype(np.int32)


def _features(texts: pa.Array) -> pa.Array:
    words, stats = [], []
    for part in words_of(texts, ALPHANUMERIC):
        hashes = word_hashes(part)
        rows = _word_rows(hashes)
        words += [rows[a:b] for a, b in zip(part.bounds[:-1], part.bounds[1:])]
        stats += list(statistics(part, hashes))
    return pa.StructArray.from_arrays([pa.array(words, pa.list_(pa.int32())), pa.array(stats, pa.list_(pa.float64()))],
                                      ["words", "stats"])


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          sample_rows: int = SAMPLE_ROWS) -> Model:
    """Fit on at most ``sample_rows`` labelled texts, those whose keys hash lowest.

    Rows with a null key or label teach nothing. Without any labelled text
    the model gives every text 0.5.
    """
    known = labels.select(F.col(key).alias("key"), F.col(label).cast("double").alias("label")).dropna()
    chosen = known.orderBy(F.xxhash64("key"), "key", "label").limit(sample_rows)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    learned = F.arrow_udf(_features, "struct<words:array<int>,stats:array<double>>").asNondeterministic()
    rows = (texts.join(F.broadcast(chosen), "key").select("key", "label", learned("text").alias("x"))
            .select("key", "label", "x.words", "x.stats").toArrow()
            .sort_by([("key", "ascending"), ("label", "ascending")]).combine_chunks())
    if not rows.num_rows:
        size = (1 << WORD_BITS) + len(STATISTICS)
        return Model(0.0, np.zeros(size), np.zeros((size, RANK)), np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    words, stats = rows["words"].chunk(0), rows["stats"].chunk(0)
    ends = np.cumsum(words.value_lengths().to_numpy())
    return fit(np.split(words.flatten().to_numpy(), ends[:-1]), stats.flatten().to_numpy().reshape(rows.num_rows, -1),
               rows["label"].to_numpy())


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality.

    Null and empty texts get a score from the statistics of an empty text.
    Other columns stay; one named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(texts: pa.Array) -> pa.Array:
        found = [np.zeros(0)]
        for part in words_of(texts, ALPHANUMERIC):
            hashes = word_hashes(part)
            margin, _ = margins(shared.value, _word_rows(hashes), part.bounds, statistics(part, hashes))
            found.append(1 / (1 + np.exp(-np.clip(margin, -30, 30))))
        return pa.array(np.concatenate(found))

    return docs.withColumn(into, F.arrow_udf(scores, "double").asNondeterministic()(F.col(text)))

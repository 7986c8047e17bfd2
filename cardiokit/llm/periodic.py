"""Find stretches of words that repeat at once four times or more, and keep one turn.

A suffix automaton finds words that repeat at once (see ``suffixtree``); each
such square is extended both ways to the whole run. Only places where a run
can lie go through the automaton: inside one, every four words have occurred
before, no further back than a third of the stretch where this holds.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiokit.llm.suffixtree import squares
from cardiokit.llm.textbytes import mixed

LEAST_WORDS = 6
LEAST_TURNS = 4
GRAM = 4

FOUND = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _distances(words: np.ndarray) -> np.ndarray:
    """How far back the same four words started last, for every four words; the number of words if never."""
    n = len(words) - GRAM + 1
    grams = np.zeros(n, np.uint64)
    for k in range(GRAM):
        grams = mixed(grams + words[k:k + n])
    order = np.argsort(grams, kind="stable")
    same = grams[order[1:]] == grams[order[:-1]]
    back = np.full(n, len(words))
    back[order[1:][same]] = np.diff(order)[same]
    return back


def stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text outside of which no run lies: first word and end of each.

    A run of period q has 3 q - 3 or more successive starts of four words that
    last started at most q words back. Starts that are further back than the
    length of their row of such starts allows are struck out until none is.
    """
    if len(words) < LEAST_WORDS:
        return []
    back = _distances(words)
    inside = back < len(words)
    while inside.any():
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
        first, end = edges[::2], edges[1::2]
        most = (end - first + GRAM - 1) // (LEAST_TURNS - 1)  # longest period that fits
        allowed = np.zeros(len(inside), np.int64)
        allowed[inside] = np.repeat(most, end - first)
        keep = inside & (back <= allowed)
        if (keep == inside).all():
            return [(max(0, int(a - q)), int(b + GRAM - 1)) for a, b, q in zip(first, end, most)]
        inside = keep
    return []


def runs_of(words: list[int]) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, in order."""
    found = set()
    for low, high in stretches(np.array(words, dtype=np.uint64)):
        known = {}
        for end, period in squares(words[low:high]):
            if end + low <= known.get(period, 0):
                continue
            start, end = end + low - 2 * period, end + low
            while start > 0 and words[start - 1] == words[start - 1 + period]:
                start -= 1
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            known[period] = end
            if end - start >= max(LEAST_WORDS, LEAST_TURNS * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _collapse(texts: pa.Array) -> pa.Array:
    rows = []
    for text in texts:
        words = (text.as_py() or b"").split()
        numbers: dict[bytes, int] = {}
        runs = runs_of([numbers.setdefault(word, len(numbers)) for word in words])
        if runs:
            kept = np.ones(len(words), dtype=bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        rows.append({"runs": [dict(zip(("start", "length", "period"), run)) for run in runs],
                     "collapsed": b" ".join(words).decode()})
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    return pa.array(rows, pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())]))


def find_runs(docs: DataFrame, text: str = "text", into: str = "periodic") -> DataFrame:
    """Add the runs of each text, and the text with one turn of each.

    A run is a longest possible stretch of words in which every word equals
    the one a period before, with at least six words and four turns of its
    smallest period. The new column has ``runs`` (start, length and period in
    words, by start and period) and ``collapsed``: the words that no run
    repeats, with one space between them. ASCII white space parts words, which
    are compared as they are written. Null and empty texts have no runs; a
    column named ``into`` is replaced. A text is handled whole by one task,
    with some hundred bytes for each word of its periodic stretches.
    """
    return docs.withColumn(into, F.arrow_udf(_collapse, FOUND).asNondeterministic()(F.col(text).cast("binary")))

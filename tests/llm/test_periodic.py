"""Periodic runs of words against a search of every period, on small made-up texts."""

import hashlib
import random
from fractions import Fraction

from cardiokit.llm import periodic, queries, suffixtree


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            length, part = end - start, words[start:end]
            smallest = all(part[k:] != part[:-k] for k in range(1, period))
            if length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = end - period + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up(seed: int) -> list[str]:
    draw = random.Random(seed)
    words = [draw.choice("abcdef"[:draw.choice((1, 2, 6))]) for _ in range(draw.randint(0, 40))]
    for _ in range(draw.randint(0, 3)):
        turn = [draw.choice("abcxyz") for _ in range(draw.randint(1, 6))]
        at = draw.randint(0, len(words))
        words[at:at] = (turn * 9)[:draw.randint(len(turn), 8 * len(turn))]
    return words


def test_runs_are_those_of_a_full_search():
    for seed in range(1500):
        words = made_up(seed)
        assert periodic.runs_of([ord(w) for w in words]) == all_runs(words), words


def test_squares_name_the_last_occurrence():
    words = [1, 2, 1, 2, 2, 2]
    assert list(suffixtree.squares(words)) == [(4, 2), (5, 1), (6, 1)]


def test_long_periodic_texts_take_few_steps():
    for words in ([7] * 30_000, [k % 700 for k in range(30_000)]):
        assert periodic.runs_of(words) == [(0, 30_000, 1 if words[1] == 7 else 700)]


def test_report_of_documents(spark):
    texts = [" \n".join(made_up(seed)) for seed in range(200)] + [None, "", "é é é é é é", "a A a A a A a A", "x x " * 6]
    docs = spark.createDataFrame([(i, t, "c") for i, t in enumerate(texts)], "doc_id bigint, text string, periodic string")
    found = {r.doc_id: tuple(r)[1:] for r in queries.periodic_runs(docs).collect()}
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        lines, kept = "".join("%d,%d,%d\n" % r for r in runs), " ".join(w for k, w in enumerate(words) if k not in again)
        assert found[i] == (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                            *(hashlib.sha256(s.encode()).hexdigest() for s in (lines, kept)))
    assert queries.periodic_runs(docs.where("false")).count() == 0

"""Find e-mail and network addresses, card and phone numbers in texts.

Strict patterns give spans that always count. Beside them generous patterns
propose anything that looks like one, whatever its separators, and may overlap;
boosted trees judge each proposal by its format and its neighbourhood, and of
those that overlap the best stays. The trees learn from a sample of the texts
themselves. Confirmed spans, rewritten in place into loose forms that the
strict patterns miss, show what to find; dates, versions and ids, put in the
same places or found in the texts, show what to leave. A threshold is set on
texts not learned from, so that at least 99 of 100 selected proposals there are
rewritten personal data.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiokit.llm import boosting

KINDS = ("email", "ip", "card", "phone")
SAMPLE_ROWS = 20_000
PRECISION = 0.99

#: Strict patterns. An address is found by what follows its name; no number starts inside another.
NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Generous ones, each for one kind; what they propose may overlap.
LOOSE_HOST = re.compile(r"\x20?(?:\(at\)|\[at\])\x20?[A-Za-z0-9-]+(?:\x20?(?:\.|\(dot\)|\[dot\])\x20?[A-Za-z0-9-]+)+")
LOOSE_CARD = re.compile(r"[0-9](?:[\x20.-]{0,2}[0-9]){13,18}")
LOOSE_PHONE = re.compile(r"[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){7,14}")

SPANS = "array<struct<start:int,stop:int,kind:int,base:boolean,score:double>>"


@dataclass
class Judge:
    trees: list
    threshold: float


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def addresses(text: str, host: re.Pattern) -> list[tuple[int, int, int]]:
    """Every host with the name before it, which is never searched for by itself."""
    found, last = [], 0
    for m in host.finditer(text):
        start = m.start()
        while start > last and text[start - 1] in NAME:
            start -= 1
        if start < m.start():
            last = m.end()
            found.append((start, last, 0))
    return found


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, end and kind of everything the strict patterns find, in order."""
    found = addresses(text, HOST)
    found += [(m.start(), m.end(), 1) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for kind, pattern, least, most in ((2, CARD, 14, 19), (3, PHONE, 10, 15)):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            if least <= len(digits) <= most and (kind == 3 or passes_luhn(digits)):
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], s[2]))


def proposals(text: str) -> list[tuple[int, int, int]]:
    """What each generous pattern finds; one number may be proposed as a card and as a phone number."""
    return addresses(text, LOOSE_HOST) + [
        (m.start(), m.end(), kind) for kind, pattern in ((2, LOOSE_CARD), (3, LOOSE_PHONE)) for m in pattern.finditer(text)]


def best_apart(spans: list[tuple]) -> list[tuple]:
    """Of overlapping spans (start, stop, ..., score) those that score best."""
    chosen = []
    for span in sorted(spans, key=lambda s: (-s[-1], s)):
        if not _overlaps(span, chosen):
            chosen.append(span)
    return chosen


def features(text: str, start: int, stop: int, kind: int) -> list[int]:
    """Format and context of a proposal, without a leading plus sign."""
    body = text[start:stop].lstrip("+")
    groups = [len(g) for g in re.split("[^0-9]+", body) if g]
    before, after = text[max(0, start - 1):start], text[stop:stop + 1]
    word = re.search(r"([a-z]*)[^A-Za-z]*$", text[max(0, start - 24):start].lower())[1]
    return [kind, sum(groups), len(groups), *(groups[-3:] + [0, 0, 0])[:3], body.count(" "), body.count("-"),
            body.count("("), body.count("."), before.isalnum(), after.isalnum(), before in "=\"'#$&*%" and before != "",
            body[-1:].isalpha(), word in ("tel", "phone", "call", "card", "mobile", "fax", "ip", "mail", "email", "contact"),
            passes_luhn("".join(c for c in body if "0" <= c <= "9"))]


def _overlaps(span: tuple[int, int, int], others: list[tuple[int, int, int]]) -> bool:
    return any(span[0] < o[1] and o[0] < span[1] for o in others)


def loose_form(found: str, kind: int, draw: random.Random) -> str:
    """Personal data written as the strict patterns don't expect it."""
    if kind == 0:
        at, dot = draw.choice(((" (at) ", " (dot) "), (" [at] ", " [dot] "), ("(at)", "."), (" (at) ", "."), ("[at]", "[dot]")))
        name, host = found.split("@", 1)
        return name + at + host.replace(".", dot)
    if kind == 2:
        digits = re.sub("[^0-9]", "", found)
        return draw.choice((".", "  ", " -")).join(digits[k:k + 4] for k in range(0, len(digits), 4))
    bare = found.lstrip("+")
    return draw.choice((bare, *(re.sub("[^0-9]+", mark, bare) for mark in " .-")))


def ordinary_run(draw: random.Random) -> str:
    """A date, a version, an id, or a time or price after (at)."""
    year, month, day = draw.randint(1950, 2049), draw.randint(1, 12), draw.randint(1, 28)
    return draw.choice((
        f"{year}-{month:02}-{day:02}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02} {draw.randint(0, 23):02}",
        f"{draw.randint(1, 20)}.{draw.randint(0, 99)}.{draw.randint(0, 99)}.{draw.randint(1000, 99999)}",
        f"{draw.randint(1, 20)}.{draw.randint(0, 9)}.{year}{month:02}{day:02}",
        str(draw.randrange(10 ** 8, 10 ** draw.randint(9, 13))), f"open (at) {draw.randint(1, 12)}.{draw.randint(0, 59):02}"))


def _is_ordinary(text: str, start: int, stop: int) -> bool:
    """Whether a proposal that is not strict can only be an id: digits without separators, or a part of a word."""
    return text[start:stop].isdigit() or text[max(0, start - 1):start].isalnum() or text[stop:stop + 1].isalnum()


def _examples(texts: pa.Array) -> pa.Array:
    """Features of rewritten personal data (last value 1) and of ordinary runs (last value 0) for each text."""
    rows = []
    for text in texts.to_pylist():
        text = text or ""
        strict = strict_spans(text)
        found = [[*map(int, features(text, *span)), 0] for span in proposals(text)
                 if not _overlaps(span, strict) and _is_ordinary(text, *span[:2])]
        for start, stop, kind in strict:
            if kind == 1:
                continue
            draw = random.Random(text[start:stop])
            before, after = text[max(0, start - 24):start], text[stop:stop + 8]
            for label, put in ((1, loose_form(text[start:stop], kind, draw)), (0, ordinary_run(draw))):
                made, place = before + put + after, (len(before), len(before) + len(put), kind)
                known = strict_spans(made)
                found += [[*map(int, features(made, *span)), int(label and span == place)] for span in proposals(made)
                          if _overlaps(span, [place]) and not _overlaps(span, known)]
        rows.append(found)
    return pa.array(rows, pa.list_(pa.list_(pa.int32())))


def learn(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_rows: int = SAMPLE_ROWS) -> Judge:
    """Learn to judge proposals from at most ``sample_rows`` texts, those whose keys hash lowest.

    With too few examples of either sort nothing beyond the strict spans is selected.
    """
    chosen = docs.select(key).dropna().distinct().orderBy(F.xxhash64(key), key).limit(sample_rows)
    examples = F.arrow_udf(_examples, "array<array<int>>").asNondeterministic()
    rows = (docs.select(key, text).join(F.broadcast(chosen), key).select(key, examples(text).alias("x"))
            .where(F.size("x") > 0).toPandas().sort_values(key))
    data = np.array([list(x) for found in rows["x"] for x in found], dtype=np.int64)
    if len(data) < 100 or not 10 <= data[:, -1].sum() <= len(data) - 10:
        return Judge([], 2.0)
    held = np.repeat(np.arange(len(rows)) % 4 == 0, rows["x"].map(len))
    trees = boosting.fit(data[~held, :-1], data[~held, -1].astype(float))
    score, truth = boosting.probability(trees, data[held, :-1]), data[held, -1]
    order = np.argsort(-score, kind="stable")
    precise = np.cumsum(truth[order]) >= PRECISION * np.arange(1, len(order) + 1)
    last = np.flatnonzero(precise)
    return Judge(trees, max(0.5, float(score[order[last[-1]]])) if len(last) else 2.0)


def find_personal(docs: DataFrame, judge: Judge, text: str = "text", into: str = "personal") -> DataFrame:
    """Add an array of spans in order: start and stop in code points, kind (place in ``KINDS``), base, score.

    Spans of the strict patterns have ``base`` true and score 1. A selected
    proposal never overlaps them. Null and empty texts have no spans; a
    column named ``into`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(judge)

    def spans(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            text = text or ""
            strict = strict_spans(text)
            found = [(*s, True, 1.0) for s in strict]
            more = [s for s in proposals(text) if not _overlaps(s, strict)] if shared.value.trees else []
            if more:
                scores = boosting.probability(shared.value.trees, np.array([features(text, *s) for s in more], dtype=np.int64))
                found += best_apart([(*s, False, float(p)) for s, p in zip(more, scores) if p >= shared.value.threshold])
            rows.append([dict(zip(("start", "stop", "kind", "base", "score"), s))
                         for s in sorted(found, key=lambda s: (s[0], s[2]))])
        return pa.array(rows, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("kind", pa.int32()),
                                                  ("base", pa.bool_()), ("score", pa.float64())])))

    return docs.withColumn(into, F.arrow_udf(spans, SPANS).asNondeterministic()(F.col(text)))


def redacted(text: str = "text", personal: str = "personal") -> Column:
    """The text with every span replaced by its kind in angle brackets."""
    names = F.array(*[F.lit(f"<{k}>") for k in KINDS])
    start = F.struct(F.lit("").alias("done"), F.lit(0).alias("at"))

    def replace(so_far: Column, span: Column) -> Column:
        fresh = span["start"] >= so_far["at"]
        gap = F.substring(F.col(text), so_far["at"] + 1, span["start"] - so_far["at"])
        return F.struct(F.when(fresh, F.concat(so_far["done"], gap, F.element_at(names, span["kind"] + 1)))
                        .otherwise(so_far["done"]).alias("done"), F.greatest(so_far["at"], span["stop"]).alias("at"))

    return F.aggregate(F.col(personal), start, replace, lambda end: F.concat(
        end["done"], F.substring(F.col(text), end["at"] + 1, F.length(text))))

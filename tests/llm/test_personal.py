"""Personal data in whole tables against plain patterns; all addresses and numbers are made up."""

import hashlib
import re
import time

from cardiokit.llm import personal, queries

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
TEXTS = [
    "ann@mail.example.org", "a@b@c.d.e@f.g @h.i j@k", "10.0.0.7 and 1.2.3.4.5.6.7.8 and 300.1.1.1 and 0001.2.3.4", None, "",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112", "+1 (555) 010-9999, +12 and +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
    "é ann@mail.example.org é 10.0.0.7 é +1 (555) 010-9999 é ann@mail.example.org", "x..y@z-.1 %@%.a a@-.-"]


def plain_spans(text: str) -> list[tuple]:
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), list(PATTERNS).index(kind), kind, m.end()))
    return sorted(found)


def test_whole_table_of_documents(spark, tmp_path):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data(spark, str(tmp_path)).collect()}
    for i, text in enumerate(TEXTS):
        spans = plain_spans(text or "")
        assert [found[i][f"n_{kind}"] for kind in PATTERNS] == [sum(s[2] == kind for s in spans) for kind in PATTERNS]
        joined = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
        assert found[i].base_sha256 == hashlib.sha256(joined.encode()).hexdigest() and found[i].spans == joined


def test_long_runs_take_little_time():
    for text in ("a" * 1_000_000, "a" * 300_000 + "@b", "1" * 300_000, "a (at) " * 50_000, "+(" * 100_000, "a@" * 200_000):
        start = time.monotonic()
        personal.strict_spans(text), personal.proposals(text)
        assert time.monotonic() - start < 2, text[:10]


def test_of_overlapping_proposals_the_best_stays():
    # A card number with dots is also proposed as a phone number.
    text = "4111.1111.1111.1111"
    assert {s[2] for s in personal.proposals(text)} == {2, 3}
    assert personal.best_apart([(0, 19, 2, 0.9), (0, 18, 3, 0.7), (30, 40, 3, 0.6)]) == [(0, 19, 2, 0.9), (30, 40, 3, 0.6)]

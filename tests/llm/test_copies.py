"""Exact copies against a plain grouping, on small made-up rows."""

import hashlib
import random

import pytest

from cardiokit.llm import copies, queries

SCHEMA = "doc_id bigint, text string, keep_id string, part string, content string"


def made_up() -> list[tuple]:
    draw = random.Random(4)
    texts = ["", None, "a", "A", "ab", "abc", "É", "é", "long " * 30_000, "LONG " * 30_000, "long " * 29_999]
    texts += ["".join(draw.choices("aAb", k=draw.randint(0, 5))) for _ in range(300)] + ["hot text"] * 200
    return [(i, t, "x", "y", "z") for i, t in enumerate(texts)]


def expected(rows: list[tuple], best) -> dict:
    groups = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").encode().lower(), []).append(i)
    return {i: (best(ids), len(ids), hashlib.sha256(text).hexdigest()) for text, ids in groups.items() for i in ids}


@pytest.mark.parametrize("limit", [copies.TRIE_BYTES, 2000])
def test_copies_are_grouped(spark, monkeypatch, limit):
    monkeypatch.setattr(copies, "TRIE_BYTES", limit)
    rows = made_up()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    for keep, best in (("smallest", min), ("largest", max)):
        found = copies.find_copies(docs, keep=keep).collect()
        assert len(found) == len(rows)
        assert {r.doc_id: (r.keep_id, r.group_size, bytes(r.fingerprint).hex()) for r in found} == expected(rows, best)


def test_small_tries_pass_on_every_text():
    trie, texts = copies.Trie(), {bytes(random.Random(i).choices(b"ab", k=i % 9)) for i in range(400)}
    for text in texts:
        trie.end_of(text).copies = 1
    first = {text for text, _ in trie.cut(ord("a"))}
    assert first == {t for t in texts if t.startswith(b"a")}
    assert first | {text for text, _ in trie.cut_all()} == texts and not trie.held.total()


def test_one_copy_stays(spark):
    docs = spark.createDataFrame([(1, "One"), (2, "one"), (None, "one"), (None, "two"), (4, "three"), (4, "three")],
                                 "doc_id int, text string")
    assert sorted(map(str, copies.drop_copies(docs).collect())) == sorted(map(str, docs.where(
        "doc_id is null or doc_id <> 2").collect()))
    assert copies.find_copies(docs.where("false")).count() == 0
    alone = copies.find_copies(docs.where("text = 'two'")).first()
    assert alone.keep_id is None and alone.group_size == 1


def test_whole_table_of_documents(spark, tmp_path):
    rows = made_up()
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: tuple(r)[1:] for r in queries.exact_copies(spark, str(tmp_path)).collect()}
    assert found == {i: (keep, n, keep == i, digest) for i, (keep, n, digest) in expected(rows, max).items()}

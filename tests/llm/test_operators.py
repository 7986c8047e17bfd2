"""Each operator on small made-up rows, against a plain computation, odd rows included."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from cardiokit.llm import (decontaminate, eliasfano, jaccard, language, lattice, mixture, personal, quality, repeats,
                           shard, tokenfiles)

SCHEMA = "doc_id bigint, text string, source string, passages string, score string, key string"


def sentence(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, nulls, an empty and a very long one; columns that clash with results."""
    base = sentence(1, 60)
    texts = [base, base, base.replace(" ", "\n", 3), base + " end", sentence(2, 60), None, "", "one", "ONE", "é " * 9,
             sentence(3, 40_000), sentence(2, 60)[:150] + " " + base[:160], "..., !"]
    return [(i, t, None if i % 5 == 4 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)] + [
        (None, base, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_passages_are_found_and_cut(spark, docs, empty, rows):
    passage = " ".join(rows[0][1].split()[20:32])
    items = spark.createDataFrame([(1, passage.upper()), (2, "one"), (3, None), (None, "")], "item_id int, text string")
    found = {r.doc_id: r.passages for r in decontaminate.find_passages(docs, items).collect()}
    assert [(h.word, h.words) for h in found[0].hits] == [(20, 12)] and found[0]["items"] == ["1"]
    assert found[8]["items"] == ["2"] and not found[5].hits and found[12].n_words == 0
    left = {r.doc_id: r for r in decontaminate.remove_passages(docs, items).collect()}
    assert left[0].text == rows[0][1].replace(passage, "") and left[4].text == rows[4][1] and left[0].passages == "x"
    assert 0 not in {r.doc_id for r in decontaminate.remove_documents(docs, items).collect()}
    assert decontaminate.find_passages(empty, items).count() == 0


def test_blocks_of_test_items_find_the_same(spark, docs, rows, monkeypatch):
    items = spark.createDataFrame([(i, " ".join(rows[0][1].split()[i:i + 11])) for i in range(0, 48, 7)],
                                  "item_id int, text string")
    whole = decontaminate.find_passages(docs, items).orderBy("doc_id").select("passages").collect()
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", 150)
    assert decontaminate.find_passages(docs, items).orderBy("doc_id").select("passages").collect() == whole


def test_new_shard_takes_records_only_into_itself(spark, docs, empty):
    keys = spark.range(3000).withColumnRenamed("id", "k")
    few = {r.k: r.shard for r in shard.assign_shards(keys, "k", [1, 1, 2]).collect()}
    more = {r.k: r.shard for r in shard.assign_shards(keys, "k", [1, 1, 2, 1]).collect()}
    assert {more[k] for k in few if more[k] != few[k]} == {3}
    assert 1300 < sum(s == 2 for s in few.values()) < 1700
    placed = shard.number_slots(shard.assign_shards(docs.union(docs), "doc_id", [1, 1]), "doc_id").collect()
    for s in (0, 1):
        own = sorted(r.slot for r in placed if r.shard == s)
        assert own == list(range(len(own)))
    assert shard.number_slots(shard.assign_shards(empty, "doc_id", [1]), "doc_id").count() == 0


def test_sources_meet_their_targets(spark, docs, empty):
    made = spark.createDataFrame([(i, sentence(i, 20), "abcc"[i % 4]) for i in range(2000)],
                                 "doc_id bigint, text string, source string")
    taken = {}
    for r in mixture.mix(made).select("source", "mix.*").collect():
        taken.setdefault(r.source, [r.target, 0])[1] += r.size * r.copies
        assert 0 <= r.copies <= 3
    assert {s: t for s, (t, _) in taken.items()} == {"a": 25000, "b": 10000, "c": 5000}
    assert all(abs(n - t) <= 20 for t, n in taken.values())
    assert all(r.mix.copies == 0 for r in mixture.mix(docs).where("text is null or text = ''").collect())
    assert mixture.mix(empty).count() == 0


def test_texts_link_as_their_sets_do(docs, empty, rows):
    sets = {}
    for i, text, *_ in rows[:-1]:
        w = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for i in sets:
            for j in sets:
                if i != j and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                    least[i] = least[j] = min(least[i], least[j])
    found = {r.doc_id: r for r in jaccard.link_texts(docs).collect()}
    assert {i: (len(s), least[i]) for i, s in sets.items()} == {
        i: (found[i].n_shingles, found[i].component_id) for i in sets}
    assert found[None].component_id is None and jaccard.link_texts(empty).count() == 0


def test_vectors_link_by_cosine(spark):
    draw = np.random.default_rng(3)
    centre = draw.normal(size=16)
    made = [centre + draw.normal(size=16) * 0.15 for _ in range(30)] + [draw.normal(size=16) for _ in range(30)]
    made += [made[0], made[0] * 2]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(made)] + [(100 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in lattice.link_vectors(spark.createDataFrame(rows, "vec_id int, embedding array<double>")).collect()}
    unit = np.vstack(made) / np.linalg.norm(made, axis=1)[:, None]
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    assert [found[i].n_links for i in range(len(made))] == links.tolist()
    assert all(found[100 + i].n_links == 0 and found[100 + i].component_id == 100 + i for i in range(len(odd)))


def test_repeated_passages_go(docs, empty, rows):
    seen = set()
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    for i, text, *_ in rows[:-1]:
        raw = (text or "").encode()
        gone = np.zeros(len(raw), dtype=bool)
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = True
            seen.add(raw[k:k + 100])
        assert bytes(found[i].kept) == np.frombuffer(raw, np.uint8)[~gone].tobytes()
        assert found[i].n_removed == gone.sum()
    assert repeats.remove_repeats(empty).count() == 0


def test_common_line_is_compared_in_many_tasks(spark, monkeypatch):
    line = sentence(7, 14)[:60]
    texts = [f"{sentence(100 + i % 50, 30)} {line} {sentence(200 + i % 40, 30)}" for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(12)
    whole = repeats.remove_repeats(docs).orderBy("doc_id").collect()
    assert sum(r.n_removed for r in whole) > 0
    monkeypatch.setattr(repeats, "CROWDED", 20)
    assert repeats.remove_repeats(docs).orderBy("doc_id").collect() == whole
    held = repeats.to_compare(docs.withColumnRenamed("doc_id", "doc")).where("around is not null")
    assert all(r["count"] <= 20 for r in held.groupBy("anchor").count().collect())


def test_texts_without_repeats_stay_whole(spark):
    texts = [" ".join(f"{i}word{k}" for k in range(60)) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = repeats.remove_repeats(docs).collect()
    assert {r.doc_id: bytes(r.kept).decode() for r in left} == dict(enumerate(texts))
    assert all(r.n_removed == r.n_spans == 0 for r in left)


def test_model_knows_its_training_texts(spark, docs, empty):
    made = spark.createDataFrame([(i, "the cat sat on the mat" if i % 2 else "a dog ran off") for i in range(200)],
                                 "doc_id bigint, text string")
    model = language.train(made)
    one, two = (language.score(spark.createDataFrame([(t,)], "text string"), model).first().language
                for t in ("the cat sat", "sat cat the"))
    assert (one.n_tokens, one.n_known) == (4, 4) and one.score > two.score and one.base_score == pytest.approx(two.base_score)
    assert language.score(docs, model).count() == docs.count()
    assert language.score(docs, language.train(empty)).where("language.n_known > 0").count() == 0


def test_rare_words_have_successors_in_large_corpora(spark):
    made = spark.createDataFrame([("to be or not " * 50_000,)] + [("rare pair",)] * 3, "text string")
    model = language.train(made)
    one, two = (language.score(spark.createDataFrame([(t,)], "text string"), model).first().language
                for t in ("rare pair", "pair rare"))
    assert one.base_score == pytest.approx(two.base_score) and one.score > two.score + 1


def test_model_in_many_files_scores_alike(spark, monkeypatch):
    made = spark.createDataFrame([(sentence(i % 50, 30),) for i in range(200)], "text string")
    whole = [r.language for r in language.score(made, language.train(made)).collect()]
    monkeypatch.setattr(language, "SHARD_WORDS", 50)
    model = language.train(made)
    assert len(model.files) >= 16
    for one, other in zip(whole, (r.language for r in language.score(made, model).collect())):
        assert one.n_known == other.n_known and one.base_score == pytest.approx(other.base_score)
        assert one.score == pytest.approx(other.score, rel=0.01)


def test_monotone_sequences_come_back():
    values = np.sort(np.random.default_rng(2).integers(0, 1 << 40, 3000)).astype(np.uint64)
    assert (eliasfano.access(eliasfano.encode(values), np.arange(3000)) == values).all()


def test_personal_data_is_found_and_cut(spark, empty):
    # Made-up addresses and numbers.
    text = "é mail bob@mail.example.org from 10.0.0.7, not 10.0.0.700, card 4111 1111 1111 1111, call +1 (555) 010-9999."
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id int, text string")
    found = personal.find_personal(docs, personal.learn(docs))
    rows = {r.doc_id: r for r in found.withColumn("clean", personal.redacted()).collect()}
    assert [personal.KINDS[s.kind] for s in rows[1].personal] == ["email", "ip", "card", "phone"]
    assert rows[1].clean == "é mail <email> from <ip>, not 10.0.0.700, card <card>, call <phone>."
    assert rows[2].personal == rows[3].personal == [] and personal.find_personal(empty, personal.learn(empty)).count() == 0


def test_loose_personal_data_is_found(spark):
    # Made-up addresses and numbers.
    made = [(i, f"{sentence(i, 5)} ann.{i}@mail{i % 7}.example.org {sentence(i + 1, 5)} +1 ({200 + i}) 555-{1000 + 7 * i} "
                f"{sentence(i + 2, 5)}") for i in range(400)]
    judge = personal.learn(spark.createDataFrame(made, "doc_id int, text string"))
    texts = ["write to bob (at) host (dot) example (dot) org today", "or ring 1 (555) 010-9999 today",
             "built on 2024-03-17 as 4.12.7.20931 today", "order 4815162342 is open (at) 9.30 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: [personal.KINDS[s.kind] for s in r.personal] for r in personal.find_personal(docs, judge).collect()}
    assert found == {0: ["email"], 1: ["phone"], 2: [], 3: []}


def test_quality_is_learned(spark, docs, empty):
    made = [(i, sentence(i, 40) if i % 2 else sentence(i, 40).upper().replace(" ", "!! "), i % 2) for i in range(400)]
    table = spark.createDataFrame(made, "doc_id bigint, text string, quality int")
    model = quality.train(table.select("doc_id", "text"), table.where("doc_id < 300").select("doc_id", "quality"))
    scored = quality.score(table, model).where("doc_id >= 300").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in scored]) > 0.95
    assert quality.score(docs, model).where("score between 0 and 1").count() == docs.count()
    assert quality.score(empty, model).count() == 0


def test_documents_go_on_across_files(spark, tmp_path):
    tokens = np.array([5, 6, 2, 2, 7, 8, 9, 2, 4], dtype="<u2")
    for k, part in enumerate(np.split(tokens, [2, 5])):
        (tmp_path / f"{k}.bin").write_bytes(part.tobytes())
    assert [r.n_tokens for r in tokenfiles.count_tokens(spark, str(tmp_path), 2).orderBy("document").collect()] == [2, 0, 3, 1]
    assert tokenfiles.pieces(tokens, 2, block=2)[1].tolist() == [2, 0, 3, 1]

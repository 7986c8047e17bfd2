"""Source mixing on small made-up rows: ties, edges, heavy marks and clashing names."""

import pytest

from cardiokit.llm import mixture, queries


def rows(sizes: dict) -> list[tuple]:
    """Documents of some sizes in words for each source."""
    texts = [(source, " ".join("w" * n)) for source, all_sizes in sizes.items() for n in all_sizes]
    return [(i, source, text) for i, (source, text) in enumerate(texts)]


def level_targets(sizes: dict, weights=(5, 2, 1), epochs=3) -> dict:
    """Share by weight, hold what is above its limit, and share the rest again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    held = {}
    while True:
        left = sum(sizes.values()) - sum(held.values())
        free = {s: left * weight[s] / sum(w for t, w in weight.items() if t not in held) for s in names if s not in held}
        above = {s: epochs * sizes[s] for s in free if free[s] > epochs * sizes[s]}
        if not above:
            return held | free
        held |= above


@pytest.mark.parametrize("sizes", [
    {"a": 500, "b": 500, "c": 500, "d": 500}, {"a": 50, "b": 20, "c": 10, "d": 5000}, {"a": 30, "b": 900, None: 300}, {"a": 7}])
def test_targets_share_all_words(spark, sizes):
    made = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    found = {r.source: r.target for r in mixture.source_targets(made).collect()}
    assert found == pytest.approx(level_targets(sizes))


def test_equal_weights_share_equally(spark):
    made = spark.createDataFrame([("a", 50), ("b", 50)], "source string, size bigint")
    assert [r.target for r in mixture.source_targets(made, (1.0, 1.0)).collect()] == [50, 50]


def test_long_documents_at_the_edge_are_passed_over(spark):
    sizes = {"a": [10] * 900 + [2500, 2500], "b": [10] * 700, None: [5] * 300 + [900] * 3}
    docs = spark.createDataFrame(rows(sizes), "doc_id bigint, source string, text string")
    taken = {}
    for r in mixture.mix(docs).select("source", "mix.*").collect():
        taken.setdefault(r.source, [r.target, 0])[1] += r.size * r.copies
    assert all(0 <= target - words <= 10 for target, words in taken.values()), taken


def test_texts_full_of_marks_meet_their_target(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], "# x ! " * 25 if i % 2 else "x " * 50) for i in range(1000)],
                                 "doc_id bigint, source string, text string")
    for source in "ab":
        found = mixture.mix(docs).where(f"source = '{source}'").selectExpr("sum(mix.size * mix.copies) n", "max(mix.target) t").first()
        assert abs(found.n - found.t) <= 100


def test_own_columns_stay(spark):
    names = "size", "source_size", "target", "copies", "epochs", "last", "last_key", "key", "mix"
    docs = spark.createDataFrame([(i, "a", "one two", *[-1] * len(names)) for i in range(5)],
                                 "doc_id int, source string, text string, " + ", ".join(f"{n} int" for n in names))
    assert mixture.repeat_taken(docs).collect() == docs.collect()


def test_whole_table_of_documents(spark, tmp_path):
    sizes = {"a": [3] * 40, "b": [4] * 40, "c": [5] * 40}
    spark.createDataFrame(rows(sizes), "doc_id bigint, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.mixed_documents(spark, str(tmp_path)).collect()
    assert len(found) == 120 and {(r.source_size, r.size) for r in found} == {(120, 3), (160, 4), (200, 5)}
    assert all(r.taken in (0, r.size, 2 * r.size, 3 * r.size) for r in found)

"""The corpus build on small made-up tables: what each stage takes out, and what stays."""

import random

import corpus_pipeline


def prose(seed: int, n: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 6))) for _ in range(n))


def test_stages_follow_each_other(spark, tmp_path):
    good = {i: prose(i) for i in range(300)}
    bad = {i: "$$ ## " + prose(i, 8).upper().replace(" ", "!! %% ") for i in range(300, 400)}
    texts = good | bad | {400: good[1], 401: good[2] + " end", 402: prose(500, 20) + " " + prose(501, 12) + " " + prose(502, 20)}
    docs = spark.createDataFrame([(i, t, "en", "abc"[i % 3], -1, "own") for i, t in texts.items()],
                                 "doc_id bigint, text string, lang string, source string, size int, target string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i in good), 0) for i in texts if i % 2 and i < 400], "doc_id bigint, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, prose(501, 12))], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {400, 401, 402} and not kept & set(bad)
    assert all(r.text == texts[r.doc_id] and (r["size"], r.target) == (-1, "own") for r in rows)
    assert {r.shard for r in rows} <= set(range(corpus_pipeline.SHARDS))

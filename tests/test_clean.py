"""Cleaning rules on small rows built here, odd values included."""

import re

from pyspark.sql import functions as F

from cardiokit.functions import presets as P
from cardiokit.operators import clean
from cardiokit.sources import tables

BASE = dict(age=50, sex="male", cp=2, trestbps=120, chol=220, fbs=0, restecg=0, thalach=155,
            exang=0, oldpeak=0.0, slope=2, ca=0, thal=0, target=0)


def frame(spark, rows):
    """Raw rows in the stored layout; the clinical values are made up for the tests."""
    full = []
    for k, r in enumerate(rows, start=1):
        v = {**BASE, **r}
        full.append((k, "f.xlsx", k + 1, None, v["age"], v["sex"], v["cp"], v["trestbps"], v["chol"],
                     v["fbs"], v["restecg"], v["thalach"], v["exang"], v["oldpeak"], v["slope"], v["ca"],
                     v["thal"], v["target"], None, None))
    import datetime as dt
    full = [r[:3] + (dt.datetime(2025, 1, 1),) + r[4:] for r in full]
    return spark.createDataFrame(full, tables.HEART_ROWS)


def test_sex_encoding_is_exact(spark):
    df = frame(spark, [{"sex": "male"}, {"sex": "female"}, {"sex": "Male"}, {"sex": None},
                       {"sex": " male"}, {"sex": "ｍａｌｅ"}, {"sex": "1"}])
    got = [r.sex_code for r in clean.encode_sex(df).orderBy("record_id").collect()]
    assert got == [1, 0, None, None, None, None, None]


def test_incomplete_rows_are_dropped(spark):
    df = frame(spark, [{}, {"sex": "Male"}, {"oldpeak": float("nan")}, {"chol": None}, {"target": None}])
    assert [r.record_id for r in clean.drop_incomplete(df).collect()] == [1]


def test_dedupe_keeps_smallest_id_and_label_conflicts(spark):
    df = frame(spark, [{}, {}, {"target": 1}, {}, {"age": 99}])
    rows = {r.record_id: r for r in clean.dedupe_rows(df).collect()}
    assert sorted(rows) == [1, 3, 5]
    assert rows[1].copies == 3 and rows[3].copies == 1
    assert sum(r.copies for r in rows.values()) == clean.drop_incomplete(df).count()


def test_validate_domain_flags_in_order(spark):
    df = frame(spark, [{}, {"age": 19, "ca": 4, "sex": "m"}, {"oldpeak": float("nan")}, {"thal": None}])
    got = {r.record_id: (r.is_valid, r.bad_columns) for r in clean.validate_domain(df).collect()}
    assert got[1] == (True, [])
    assert got[2] == (False, ["age", "sex", "ca"])
    assert got[3] == (False, ["oldpeak"])
    assert got[4] == (False, ["thal"])


def test_metadata_columns_dropped(spark):
    df = frame(spark, [{}])
    out = clean.drop_metadata_columns(df)
    assert "unnamed_14" not in out.columns and "attributes" not in out.columns
    assert out.columns[:4] == ["record_id", "source_file", "row_number", "loaded_at"]


def test_duplicate_summary_matches_pandas(spark):
    from conftest import folder

    raw = tables.heart_rows(spark, folder("odd"))
    got = clean.duplicate_summary(raw).first()
    pdf = raw.drop("unnamed_14", "attributes").toPandas()
    pdf["sex"] = pdf["sex"].map({"male": 1, "female": 0})
    cols = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
            "slope", "ca", "thal", "target"]
    complete = pdf[cols].dropna()
    assert got.raw_rows == len(pdf)
    assert got.complete_rows == len(complete)
    assert got.distinct_rows == len(complete.drop_duplicates())


def test_distinct_estimate_within_tolerance(spark):
    from conftest import folder

    raw = tables.heart_rows(spark, folder("sf0.01"))
    est = {r.source_file: r.distinct_estimate for r in clean.distinct_profiles_approx(raw).collect()}
    exact = {r.source_file: r.distinct_rows for r in clean.source_file_quality(raw).collect()}
    for f, e in est.items():
        assert abs(e - exact[f]) <= max(2, 0.05 * exact[f])


def test_file_quality_keeps_one_short_key_per_profile(spark):
    values = dict(sex="male", target=1, **{c: 1 for c in P.FEATURES if c not in ("sex", "oldpeak")})
    peaks = [("a", 0.0), ("a", -0.0), ("a", 0.1), ("a", float("nan")), ("a", None), ("b", 0.1)]
    raw = spark.createDataFrame(peaks, "source_file string, oldpeak double").select(
        "*", *[F.lit(v).alias(c) for c, v in values.items()])
    quality = clean.source_file_quality(raw)
    found = {r.source_file: (r.rows, r.incomplete_rows, r.distinct_rows) for r in quality.collect()}
    assert found == {"a": (5, 2, 2), "b": (1, 0, 1)}
    keys = re.findall(r"hashpartitioning\((.*?), \d+\)", quality._jdf.queryExecution().executedPlan().toString())
    assert max(len(k.split(", ")) for k in keys) <= 3

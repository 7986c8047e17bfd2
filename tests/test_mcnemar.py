"""The difference test against a plain count of records."""

import math

import pytest

from cardiokit.operators import mcnemar
from cardiokit.sources import tables
from conftest import folder

ROWS = "record_id long, model string, split string, label int, score double"


def made_up(right: list[tuple[bool, bool]]) -> list[tuple]:
    """Test rows for which each model is right or wrong at a threshold of 0.5, and validation rows that set it."""
    rows = [(-k, m, "validation", k % 2, 0.5 if k % 2 else 0.1) for k in range(1, 9) for m in ("ann", "svm")]
    for i, both in enumerate(right):
        rows += [(i, m, "test", i % 2, 0.9 if ok == bool(i % 2) else 0.2) for m, ok in zip(("ann", "svm"), both)]
    return rows


def test_counts_and_z(spark):
    right = [(True, True)] * 5 + [(True, False)] * 9 + [(False, True)] * 2 + [(False, False)] * 3
    rows = made_up(right)
    # Left out: a record with one model, one with two labels, one scored twice, an unusable score; a copy counts once.
    rows += [(100, "ann", "test", 1, 0.9), (101, "ann", "test", 1, 0.9), (101, "svm", "test", 0, 0.9), (102, "ann", "test", 1, 0.9),
             (102, "ann", "test", 1, 0.8), (102, "svm", "test", 1, 0.9), (103, "ann", "test", 1, None), (103, "svm", "test", 1, 0.9), rows[-1]]
    found = mcnemar.difference_test(spark.createDataFrame(rows, ROWS)).first()
    assert tuple(found)[:5] == (19, 5, 9, 2, 3)
    assert found.z == pytest.approx(7 / math.sqrt(11)) and found.p_value == pytest.approx(0.0348)
    swapped = [(i, {"ann": "svm", "svm": "ann"}[m], *rest) for i, m, *rest in rows]
    other = mcnemar.difference_test(spark.createDataFrame(swapped, ROWS)).first()
    assert tuple(other)[:5] == (19, 5, 2, 9, 3) and other.z == -found.z


def test_nothing_to_tell_apart(spark):
    same = mcnemar.difference_test(spark.createDataFrame(made_up([(True, True)] * 4), ROWS)).first()
    assert same.records == 4 and same.z is None and same.p_value is None
    assert tuple(mcnemar.difference_test(tables.holdout_scores(spark, folder("sf0.001")).where("model = 'ann'")).first()) == (
        0, 0, 0, 0, 0, None, None)

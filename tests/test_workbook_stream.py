"""The clean table of a folder of workbooks, across batches, stops and new files; all rows are made up."""

import pytest

from cardiokit.streaming import workbooks
from test_sources import HEADER, make_xlsx

ROW = [50, "male", "x", 2, 120, 220, 0, 0, 155, 0, 1.5, 2, 0, 0, 1, None]


def changed(**cells) -> list:
    return [cells.get(name, value) for name, value in zip(HEADER, ROW)]


def put(folder, name: str, *rows, content: bytes | None = None) -> None:
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content or make_xlsx([HEADER, *rows]))


@pytest.fixture()
def uploads(tmp_path):
    folder = tmp_path / "up loads"
    put(folder, "b/two (1).xlsx", ROW, changed(sex="Male"), ROW, changed(oldpeak=-0.0))
    put(folder, "a/one.xlsx", changed(age=None), changed(target=0), ROW, changed(oldpeak=0))
    put(folder, "c.xlsx", content=b"not a workbook")
    put(folder, "notes.txt", content=b"left alone")
    return folder


EXPECTED = {("a/one.xlsx", 3, 0, 1.5, 1), ("a/one.xlsx", 4, 1, 1.5, 3), ("a/one.xlsx", 5, 1, 0.0, 2)}


def told(table) -> set:
    return {(r.source_file, r.row_number, r.target, r.oldpeak, r.copies) for r in table.collect()}


@pytest.mark.parametrize("files", [None, 1])
def test_order_and_batches_do_not_matter(spark, uploads, tmp_path, monkeypatch, files):
    monkeypatch.setattr(workbooks, "MERGE_EVERY", 2)
    store = str(tmp_path / "store")
    assert told(workbooks.clean_folder(spark, str(uploads), store, files)) == EXPECTED
    assert [r.path for r in workbooks.unreadable_files(spark, store).collect()] == ["c.xlsx"]
    assert len(workbooks.parts(spark, store)) == (2 if files else 1)


def test_files_are_read_once_and_new_ones_are_added(spark, uploads, tmp_path):
    store = str(tmp_path / "store")
    workbooks.clean_folder(spark, str(uploads), store)
    (uploads / "a/one.xlsx").unlink()
    put(uploads, "A.xlsx", changed(oldpeak=0))
    assert told(workbooks.clean_folder(spark, str(uploads), store)) == (
        EXPECTED - {("a/one.xlsx", 5, 1, 0.0, 2)} | {("A.xlsx", 2, 1, 0.0, 3)})


def test_a_batch_that_stopped_half_way_runs_again(spark, uploads, tmp_path, monkeypatch):
    store, write = str(tmp_path / "store"), workbooks.distinct_rows
    monkeypatch.setattr(workbooks, "distinct_rows", lambda rows: 1 / 0)
    with pytest.raises(Exception, match="division by zero"):
        workbooks.clean_folder(spark, str(uploads), store)
    monkeypatch.setattr(workbooks, "distinct_rows", write)
    assert told(workbooks.clean_folder(spark, str(uploads), store)) == EXPECTED
    files = spark.createDataFrame([("late.xlsx", make_xlsx([HEADER, ROW]))], "path string, content binary")
    workbooks.add_batch(files, 0, store)  # a batch that is stored already
    assert told(workbooks.current_table(spark, store)) == EXPECTED


def test_an_empty_folder_gives_an_empty_table(spark, tmp_path):
    (tmp_path / "none").mkdir()
    assert workbooks.clean_folder(spark, str(tmp_path / "none"), str(tmp_path / "store")).count() == 0

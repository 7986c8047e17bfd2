"""Workbook parsing on files built here, and bundle round trips."""

import datetime as dt
import io
import zipfile

import pytest

from cardiokit.sources import bundles as bnd
from cardiokit.sources import tables
from conftest import folder

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _cell(ref, value, shared):
    if value is None:
        return ""
    if isinstance(value, str):
        if value not in shared:
            shared.append(value)
        return f'<c r="{ref}" t="s"><v>{shared.index(value)}</v></c>'
    return f'<c r="{ref}"><v>{value}</v></c>'


def make_xlsx(rows) -> bytes:
    """A minimal workbook whose first sheet holds ``rows`` (made up for the test)."""
    shared = []
    body = []
    for r, row in enumerate(rows, start=1):
        cells = "".join(_cell(f"{chr(65 + c)}{r}", v, shared) for c, v in enumerate(row))
        body.append(f'<row r="{r}">{cells}</row>')
    sheet = f'<worksheet {NS}><sheetData>{"".join(body)}</sheetData></worksheet>'
    sst = f'<sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>"
    book = (f'<workbook {NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            '<sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", book)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)
    return buf.getvalue()


HEADER = ["age", "sex", " ", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang", "oldpeak",
          "slope", "ca", "thal", "target", "Attributes"]


def test_bundle_round_trip(spark, scratch):
    path = folder("sf0.001")
    b, w = tables.bundles(spark, path), tables.bundle_weights(spark, path)
    for rank in (1, 2, 3):
        original = bnd.load_bundle(b, w, bnd.latest_bundle_id(b, rank))
        head, cells = bnd.bundle_frames(spark, original)
        out = f"{scratch}/b{rank}"
        bnd.save_bundles(head, cells, out)
        again = bnd.load_bundle(tables.bundles(spark, out), tables.bundle_weights(spark, out))
        assert bnd.same_values(original, again)


def test_large_bundle_scores_like_a_small_one(spark):
    from cardiokit.operators import scoring

    path = folder("sf0.001")
    b, w = tables.bundles(spark, path), tables.bundle_weights(spark, path)
    kernel = next(x for x in (bnd.load_bundle(b, w, bnd.latest_bundle_id(b, k)) for k in (1, 2, 3)) if x.svm_kernel == "rbf")
    # Every support vector 400 times, with as much less weight, gives the same margins.
    many = w.where(f"bundle_id = {kernel.bundle_id} and tensor in ('svm_support', 'svm_dual')")
    m = len(kernel.tensors["svm_dual"])
    many = many.selectExpr("*", "explode(sequence(0, 399)) as turn").selectExpr(
        "bundle_id", "tensor", f"i + {m} * turn as i", "j", "if(tensor = 'svm_dual', value / 400, value) as value")
    rest = w.where(f"bundle_id = {kernel.bundle_id} and tensor not in ('svm_support', 'svm_dual')")
    large = bnd.load_bundle(b, rest.unionByName(many), kernel.bundle_id)
    assert large.tensors["svm_support"].shape == (400 * m, 13)
    requests = tables.score_requests(spark, path).limit(20).persist()
    one, other = ([r.margin for r in scoring.svm_score(requests, x).orderBy("request_id").collect()] for x in (kernel, large))
    assert one == pytest.approx(other, abs=1e-6)

"""Token counts of files read in ranges, against a plain walk over all tokens."""

import numpy as np
import pytest

from cardiokit.llm import tokenfiles


def walked(files: dict[str, list[int]], separator: int) -> list[tuple]:
    found, first, n = [], None, 0
    for name in sorted(files):
        for place, token in enumerate(files[name]):
            first = first or (name, place)
            if token == separator:
                found.append((*first, n))
                first, n = None, 0
            else:
                n += 1
    return found + ([(*first, n)] if n else [])


@pytest.mark.parametrize("width, range_bytes", [(2, 2), (2, 14), (4, 64), (2, tokenfiles.RANGE_BYTES)])
def test_ranges_cut_documents_anywhere(spark, tmp_path, width, range_bytes):
    draw = np.random.default_rng(range_bytes)
    files = {f"part {k}%20.bin": draw.integers(0, 5, n).tolist() for k, n in enumerate([40, 0, 1, 33, 7])}
    files["part 5.bin"] = [2, 2, 1, 2]
    files["part 6.bin"] = [3] * 30
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, dtype=f"<u{width}").tobytes())
    got = tokenfiles.count_tokens(spark, str(tmp_path), 2, width, range_bytes).orderBy("document").collect()
    assert [r.document for r in got] == list(range(len(got)))
    assert [(r.path.rsplit("/", 1)[1], r.start, r.n_tokens) for r in got] == walked(files, 2)


def test_no_files_and_broken_files(spark, tmp_path):
    (tmp_path / "empty.bin").write_bytes(b"")
    assert tokenfiles.count_tokens(spark, str(tmp_path), 2).count() == 0
    with pytest.raises(ValueError):
        tokenfiles.count_tokens(spark, str(tmp_path), 2, width=4, range_bytes=6)
    (tmp_path / "odd.bin").write_bytes(b"\1\0\2")
    with pytest.raises(Exception, match="buffer size"):
        tokenfiles.count_tokens(spark, str(tmp_path), 2).count()

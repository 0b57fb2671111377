"""Separator scans of flat token files against splitting each file as a whole."""

import numpy as np
import pytest

from tollgate.llm.token_files import list_token_files, token_documents


def plain(tokens, separator):
    found, start = [], 0
    for stop in [*np.flatnonzero(tokens == separator).tolist(), len(tokens)]:
        if stop < len(tokens) or stop > start:
            found.append((len(found), start, stop - start, stop < len(tokens)))
        start = stop + 1
    return found


@pytest.mark.parametrize("kind,block", [("uint16", 64), ("uint32", 1 << 24), ("uint16", 2)])
def test_documents_match_splitting(spark, tmp_path, kind, block):
    rng = np.random.default_rng(8)
    files = {"empty": [], "only": [9], "none": [1] * 50, "open": [1, 9, 9, 2, 3], "pair": [9, 9], "ended": [1, 2, 9]}
    files |= {f"random{k}": rng.choice([1, 2, 9], size=200 + k, p=[0.5, 0.5 - 0.02 * (k + 1), 0.02 * (k + 1)]) for k in range(4)}
    for name, tokens in files.items():
        (tmp_path / name).write_bytes(np.array(tokens, kind).tobytes())
    (tmp_path / "torn").write_bytes(np.array([1, 9, 4], kind).tobytes() + b"\1")
    files["torn"] = [1, 9, 4]
    listed = list_token_files(spark, str(tmp_path))
    assert listed.count() == len(files) - 1  # an empty file is not listed
    got = token_documents(listed.union(listed), 9, str(tmp_path / "out" / "ends"), kind, block).collect()
    found = {name: sorted(tuple(r)[1:] for r in got if r.path.endswith("/" + name)) for name in files}
    assert found == {name: plain(np.array(t, kind), 9) for name, t in files.items()}


def test_no_files(spark, tmp_path):
    nothing = spark.createDataFrame([], "path string, length long")
    assert token_documents(nothing, 9, str(tmp_path / "ends")).count() == 0

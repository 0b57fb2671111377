"""Hard negatives against scoring every row for every anchor."""

import math

import numpy as np
import pytest

from tollgate.llm import hard_negatives


def plain_negatives(rows, step, scale=256):
    used = {}
    for key, vector, label in rows:
        if None in (key, vector, label) or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(scale * x) for x in vector])
        used[key] = min(row, used.get(key, row))
    width = max((len(v) for _, v in used.values()), default=0)
    ids = np.array(sorted(used), np.int64)
    vectors = np.array([used[i][1] + [0] * (width - len(used[i][1])) for i in ids.tolist()], np.int64)
    labels = np.array([used[i][0] for i in ids.tolist()])
    out = []
    for k in np.flatnonzero(ids % step == 0):
        scores = vectors @ vectors[k]
        order = np.lexsort((ids, -scores))
        same = [j for j in order if labels[j] == labels[k] and j != k][:5]
        for p in same:
            s = scores[p]
            fit = [j for j in order if labels[j] != labels[k] and 50 * s <= 100 * scores[j] <= 95 * s][:3]
            out += [(ids[k], ids[p], r, ids[j], s, scores[j]) for r, j in enumerate(fit, 1)]
    return sorted(tuple(map(int, r)) for r in out)


@pytest.fixture()
def small_pieces(monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 16)


def test_result_equals_scoring_all_rows(spark, folder, small_pieces):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    rows = []
    for k in range(700):
        vector = centres[rng.integers(6)] + rng.normal(size=8) * rng.choice([0.05, 0.6])
        rows.append((k, [round(float(x), 2) for x in vector], int(rng.integers(3))))
    rows += [(k + 1000, rows[5][1], k % 3) for k in range(300)]  # many equal vectors
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    rows = [tuple(r) for r in docs.collect()]
    want = plain_negatives(rows, 10)
    assert len(want) > 300
    assert sorted(map(tuple, hard_negatives.hard_negatives(docs, folder, anchor_step=10).collect())) == want


def test_odd_rows(spark, folder, small_pieces):
    rows = [(0, [1.0, 2.0, 3.0], 1), (0, [1.0, 2.0, 3.0], 1), (1, [1.0, 2.0], 1), (2, None, 1), (3, [1.0, None, 2.0], 0), (4, [1.0, 1.0, 1.0], None),
            (None, [1.0, 1.0, 1.0], 0), (5, [float("nan"), 0.0, 0.0], 0), (6, [float("inf"), 0.0, 0.0], 0), (7, [1.0, 1.0, 0.4], 0),
            (8, [0.0, 0.0, 0.0], 0), (9, [], 0), (10, [-1.0, -2.0, -3.0], 2), (11, [-1.0, 0.0, -3.0], 1), (7, [1.0, 1.0, 0.5], 0), (50, [], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").selectExpr("*", "vec_id AS id", "'x' AS vector")
    want = plain_negatives(rows, 5)
    assert want
    assert sorted(map(tuple, hard_negatives.hard_negatives(frame, folder, anchor_step=5).collect())) == want
    assert hard_negatives.hard_negatives(frame.limit(0), folder + "-2").count() == 0


def test_search_leaves_far_cells_unseen():
    rng = np.random.default_rng(1)
    centres = rng.integers(-300, 300, (8, 16))
    vectors = (centres[np.arange(8000) % 8] + rng.integers(-9, 9, (8000, 16))).astype(float)
    index = hard_negatives.MultiIndex(np.arange(8000), np.zeros(8000, int), vectors, hard_negatives.fit_codebooks(vectors[::7]))
    seen = 0

    def anything(ids, labels, scores):
        nonlocal seen
        seen += len(ids)
        return ids >= 0

    scores, ids = index.search(vectors[3], [(5, anything)])[0]
    assert ids.tolist() == np.lexsort((np.arange(8000), -(vectors @ vectors[3])))[:5].tolist()
    assert seen < 4000

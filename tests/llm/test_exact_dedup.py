"""Exact deduplication against grouping by the whole normalised text."""

import hashlib
from collections import defaultdict

import pytest

from tollgate.llm.exact_dedup import distinct_documents, exact_copies

LONG = "Ab é " * 40_000
ROWS = [(1, "Same text", 1), (2, "same TEXT", 2), (3, None, 3), (4, "", 4), (5, "É", 5), (6, "é", 6), (7, LONG, 7),
        (8, LONG.replace("A", "a"), 8), (9, LONG + "x", 9), (None, "same text", 10), (None, "alone", 11),
        (2, "same TEXT", 2), (10, "x" * 70 + "a", 12), (11, "x" * 70 + "b", 13)]


def ascii_lower(text):
    return (text or "").encode().lower()


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id long").repartition(3)


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_copies_match_grouping(spark, folder, keep):
    groups = defaultdict(list)
    for doc_id, text, _ in ROWS:
        groups[ascii_lower(text)].append(doc_id)
    got = exact_copies(frame(spark, ROWS), folder, keep=keep).collect()
    want = []
    for text, ids in groups.items():
        named = [i for i in ids if i is not None]
        keep_id = (min if keep == "smallest" else max)(named, default=None)
        want += [(i, keep_id, len(ids), hashlib.sha256(text).hexdigest()) for i in ids]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, r.text_sha256)) for r in got)
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_distinct_documents_keep_whole_rows(spark):
    kept = distinct_documents(frame(spark, ROWS))
    assert kept.columns == ["doc_id", "text", "keep_id"]
    rows = {(r.doc_id, r.text, r.keep_id) for r in kept.collect()}
    assert rows <= set(ROWS)
    assert len(rows) == kept.count() == len({ascii_lower(t) for _, t, _ in ROWS})
    assert {r[0] for r in rows} >= {1, 3, 7, 9, 10, 11}


def test_extra_columns_with_dots_and_clashing_names(spark):
    docs = spark.createDataFrame([(2, "A", "x", "y", 1), (1, "a", "p", "q", 2)], ["doc_id", "text", "meta.source", "odd`name", "row"])
    kept = distinct_documents(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, "a", "p", "q", 2)]


def test_empty_table(spark, folder):
    empty = frame(spark, ROWS).limit(0)
    assert exact_copies(empty, folder).count() == 0
    assert distinct_documents(empty).count() == 0

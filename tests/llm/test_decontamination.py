"""Containment search against comparing every document with every item."""

import gc
import random
import weakref

import numpy as np
import pytest

from tollgate.llm import decontamination, words


def plain_containment(text, item):
    def shingles(t):
        found = words.WORD.findall((t or "").lower())
        return {tuple(found[i:i + 5]) for i in range(len(found) - 4)}

    wanted = shingles(item)
    return len(wanted & shingles(text)) / len(wanted) if wanted else 0


def test_word_hashes_follow_words(monkeypatch):
    text = "The cat_and THE dog's 42, ÉTÉ été 日本 — the"
    hashes = words.word_hashes(text)
    names = words.WORD.findall(text.lower())
    assert len(hashes) == len(names)
    assert len(set(hashes.tolist())) == len(set(names))
    monkeypatch.setattr(words, "CHARS_AT_ONCE", 4)
    assert (words.word_hashes(text) == hashes).all()
    assert len(words.shingle_hashes("a b c d", 5)) == len(words.shingle_hashes(None, 5)) == 0


def test_hashes_follow_characters_of_unspaced_scripts(monkeypatch):
    text = "abc日本x 語。ภาษาไทย, カタカナ 42 the"
    names = words.WORD_OR_CHARACTER.findall(text)
    hashes = words.word_hashes(text, cut_unspaced=True)
    assert names[:5] == ["abc", "日", "本", "x", "語"]
    assert [words.word_hashes(n)[0] for n in names] == hashes.tolist()
    monkeypatch.setattr(words, "CHARS_AT_ONCE", 3)
    assert (words.word_hashes(text, cut_unspaced=True) == hashes).all()


def test_short_and_unspaced_items_are_found(spark):
    items = spark.createDataFrame([(1, "Capital of France?"), (2, "法国的首都是哪里"), (3, "Paris"), (4, "?!")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "what is the capital of France, then"), (2, "问题：法国的首都是哪里？答案"), (3, "the capital, France"),
                                  (4, "in paris."), (5, "parish")], "doc_id long, text string")
    found = decontamination.contaminated_documents(docs, items).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1.0), (2, 2, 1.0), (4, 3, 1.0)]
    assert sorted(r.doc_id for r in decontamination.without_test_items(docs, items).collect()) == [3, 5]


def test_sketches_never_miss():
    for n in range(1, 400):
        for threshold in (0.5, 0.8, 1.0):
            assert decontamination.sketch_length(n, threshold) > n - np.ceil(threshold * n)


@pytest.mark.parametrize("block", [1 << 25, 300])
def test_pairs_match_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "CHARS_PER_BLOCK", block)
    rng = random.Random(3)
    some = lambda n: [f"w{rng.randrange(300)}" for _ in range(n)]
    items = [(i, some(rng.choice([5, 8, 20, 60]))) for i in range(20)]
    docs = []
    for k in range(80):
        item = list(items[k % 20][1])
        for _ in range(k // 20):  # up to three changed words
            item[rng.randrange(len(item))] = "changed"
        docs.append((k, " ".join([*some(rng.choice([0, 50, 2000])), *item, *some(30)]).title().replace(" ", ", "), -k))
    docs += [(None, docs[0][1], 0), (0, docs[0][1], 0), (90, None, 0), (91, "", 0), (92, "w1", 0)]
    items = [(i, " ".join(t)) for i, t in items] + [(50, None), (51, ""), (52, "too short"), (3, " ".join(items[4][1]))]
    items += items[:2]
    frame = spark.createDataFrame(docs, "doc_id long, text string, item_id long")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = sorted(map(repr, map(tuple, decontamination.contaminated_documents(frame, benchmark).collect())))
    want = [(d, i, plain_containment(t, s)) for d, t, _ in docs for i, s in items]
    assert got == sorted(repr(w) for w in want if w[2] >= 0.8) and len(got) > 20
    clean = decontamination.without_test_items(frame, benchmark)
    assert clean.columns == frame.columns
    dirty = {t for d, t, _ in docs if any(plain_containment(t, s) >= 0.8 for _, s in items)}
    assert sorted(map(repr, map(tuple, clean.collect()))) == sorted(repr(d) for d in docs if d[1] not in dirty)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert decontamination.contaminated_documents(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated_documents(docs.limit(0), items).count() == 0
    assert decontamination.without_test_items(docs, items.limit(0)).count() == 1


def test_large_benchmarks_pass_the_driver_block_by_block(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "CHARS_PER_BLOCK", 100)
    build, held, most = decontamination.ItemIndex.build, [], []

    def counted(items, *rest):
        gc.collect()
        most.append(sum(index() is not None for index in held))
        found = build(items, *rest)
        held.append(weakref.ref(found))
        return found

    monkeypatch.setattr(decontamination.ItemIndex, "build", counted)
    items = spark.range(20).selectExpr("id as item_id", "concat('what comes after the number ', id, ' in this list') as text")
    docs = items.selectExpr("item_id as doc_id", "concat('so, ', text, '?') as text", "item_id as _digest").where("doc_id < 5")
    found = decontamination.contaminated_documents(docs, items).where("containment = 1").collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(k, k) for k in range(5)]
    assert decontamination.without_test_items(docs.union(spark.sql("select 9L, 'clean', 9L")), items).collect() == [(9, "clean", 9)]
    assert len(held) > 10 and max(most) <= 1

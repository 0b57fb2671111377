"""Removal of repeated spans against looking up every span in a table."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from tollgate.llm import repeated_spans

SPAN = repeated_spans.SPAN


def plain_removal(texts):
    """For each text the kept bytes and the number of removed runs."""
    counts = Counter(t[i:i + SPAN] for t in texts for i in range(len(t) - SPAN + 1))
    found = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - SPAN + 1):
            if counts[t[i:i + SPAN]] > 1:
                gone[i:i + SPAN] = b"\1" * SPAN
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone, strict=False))
        found.append((bytes(c for c, g in zip(t, gone, strict=True) if not g), runs))
    return found


def corpus(seed):
    rng = random.Random(seed)
    text = lambda n, letters="abcdefgh é\n": "".join(rng.choices(letters, k=n))
    shared = [text(n) for n in (SPAN - 1, SPAN, SPAN + 1, SPAN + 60, 700, 1500)]
    texts = [None, "", "short", text(SPAN), "ab" * 400, "ab" * 300 + text(40), "x" * 500, text(3000), "é" * 150, "é" * 150]
    for _ in range(30):
        part = rng.choice(shared)
        cut = rng.randrange(len(part) // 3 + 1)
        texts.append(text(rng.randrange(300)) + part[cut:] + text(rng.randrange(300)) + rng.choice(shared))
    texts += [texts[12], texts[12] + "!", texts[13][5:]]
    return texts


def test_each_span_is_in_one_context(monkeypatch):
    monkeypatch.setattr(repeated_spans, "SPANS_AT_ONCE", 1000)
    for text in corpus(1):
        data = (text or "").encode()
        held = Counter()
        for starts, ends, anchors in repeated_spans.contexts(data):
            for a, b, p in zip(starts, ends, anchors, strict=True):
                assert b - SPAN <= p <= a + SPAN - repeated_spans.LEAD
                held.update(range(a, b - SPAN + 1))
        assert held == Counter(range(len(data) - SPAN + 1))


def test_suffixes_sort_by_lead():
    rng = np.random.default_rng(2)
    data = rng.integers(97, 99, 3000).astype(np.uint8).tobytes()
    places = rng.permutation(2900)
    order, group = repeated_spans.sorted_by_lead(data, places)
    leads = [data[p:p + repeated_spans.LEAD] for p in places[order]]
    assert leads == sorted(leads)
    assert [a == b for a, b in zip(group, group[1:], strict=False)] == [a == b for a, b in zip(leads, leads[1:], strict=False)]


def test_misleading_hashes_are_replaced(monkeypatch):
    real = repeated_spans._span_hashes
    monkeypatch.setattr(repeated_spans, "_span_hashes", lambda d, a, n, seed: real(d, a, n, seed) if seed > 1 else np.zeros(n, np.uint64))
    texts = [bytes(random.Random(k % 2).choices(range(97, 120), k=SPAN + 5 + k)) for k in range(3)]
    low, high = repeated_spans.repeated_ranges(b"".join(texts), np.array([len(t) for t in texts]))
    assert low.tolist() == [0, -1, 0] and high.tolist() == [5, -1, 5]


@pytest.mark.parametrize("bucket", [1 << 22, 3000])
def test_removal_matches_plain_lookup(spark, monkeypatch, bucket):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", bucket)
    texts = corpus(3)
    rows = [(i if i % 7 else None, t, f"{i}") for i, t in enumerate(texts)] + [(12, "same id, " + "z" * 20, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(4)
    got = repeated_spans.without_repeated_spans(docs).collect()
    want = plain_removal([(t or "").encode() for _, t, _ in rows])
    expected = sorted(repr((r[0], len((r[1] or "").encode()), hashlib.md5(k).hexdigest(), n)) for r, (k, n) in zip(rows, want, strict=True))
    assert sorted(repr((r.doc_id, r.n_bytes, hashlib.md5(r.kept).hexdigest(), r.n_spans)) for r in got) == expected


def test_a_frequent_line_in_changing_surroundings_is_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(repeated_spans, "BUCKET_BYTES", 4000)
    rng = random.Random(5)
    text = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    line, long_line = text(60), text(SPAN - 4)
    texts = [text(250) + rng.choice((line, long_line)) + text(250) for _ in range(600)]
    texts += [texts[k][150:-150] + text(30) for k in range(0, 600, 40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.doc_id: (bytes(r.kept), r.n_spans) for r in repeated_spans.without_repeated_spans(docs).collect()}
    assert [got[k] for k in range(len(texts))] == plain_removal([t.encode() for t in texts])

    def bucket_size(table):
        size = sum(len(zstandard.ZstdDecompressor().decompress(t)) for t in table["text"].to_pylist())
        return pa.table({"id": [size], "hash": pa.array([0], pa.int32()), "start": [0], "stop": [0]})

    monkeypatch.setattr(repeated_spans, "_bucket_repeats", bucket_size)
    rows = docs.selectExpr("doc_id as id", "hash(text) as hash", "cast(text as binary) as data")
    sizes = [r.id for r in repeated_spans.repeated_stretches(rows).collect()]
    assert max(sizes) < 5 * sum(sizes) / len(sizes)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert repeated_spans.without_repeated_spans(docs).count() == 0

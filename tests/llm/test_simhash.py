"""SimHash fingerprints and groups against a plain computation over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from tollgate.llm import simhash
from tollgate.llm.components import connected_components


def plain_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split() if w]
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(values, distance):
    """For each value the smallest value reachable over links of at most ``distance`` bits."""
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (a ^ b).bit_count() <= distance and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def clustered_values(seed, centres=12, each=25):
    rng = random.Random(seed)
    values = {0, 2**64 - 1}
    for _ in range(centres):
        value = rng.getrandbits(64)
        for _ in range(each):  # a walk, so that groups hold long chains
            for _ in range(rng.choice([1, 2, 3, 3, 4, 6])):
                value ^= 1 << rng.randrange(64)
            values.add(value)
    return sorted(values)


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "a B", "The cat\x0bsat on the mat É", "x y z x y z x y z"])
def test_fingerprint_of_odd_texts(text):
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


def test_long_text_in_blocks(monkeypatch):
    text = " ".join(str(i * i % 977) for i in range(5000))
    monkeypatch.setattr(simhash, "WORDS_AT_ONCE", 64)
    assert simhash.fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("shared,distance", [(0, 3), (16, 3), (0, 0), (7, 5)])
def test_index_joins_what_all_pairs_join(shared, distance, monkeypatch):
    monkeypatch.setattr(simhash, "PAIRS_AT_ONCE", 100)
    values = clustered_values(shared + distance)
    index = simhash.GrayIndex(np.array(values, np.uint64), shared)
    group = index.link(distance)
    tops = {}
    for v in values:
        tops.setdefault(v >> (64 - shared), []).append(v)
    want = {}
    for own in tops.values():
        want |= plain_groups(own, distance)
    got = dict(zip(index.values.tolist(), index.values[group].tolist(), strict=True))
    assert len(set(got.values())) == len(set(want.values()))
    assert len({(got[v], want[v]) for v in values}) == len(set(want.values()))


def test_links_join_groups_over_all_blocks(spark):
    values = clustered_values(5)
    frame = spark.createDataFrame([(int(np.uint64(v).view(np.int64)),) for v in values], "f long").repartition(4)
    links = simhash.near_links(frame, 3)
    assert links.count() <= 4 * len(values)
    found = {r.node: r.component for r in connected_components(links).collect()}
    want = plain_groups(values, 3)
    signed = {v: int(np.uint64(v).view(np.int64)) for v in values}
    pairs = {(found.get(signed[v], signed[v]), want[v]) for v in values}
    assert len(pairs) == len(set(want.values())) == len({a for a, _ in pairs})


def test_components_of_odd_edges(spark):
    edges = [(1, 2), (2, 3), (3, 1), (9, 9), (7, None), (20, 10), (10, 15), (15, 12)] + [(i, i + 1) for i in range(100, 140)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {1: 1, 2: 1, 3: 1, 20: 10, 10: 10, 15: 10, 12: 10} | {i: 100 for i in range(100, 141)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_documents_with_odd_rows(spark, folder):
    base = " ".join(f"w{i}" for i in range(400))
    rows = [(5, base, "x"), (3, base + " end", "y"), (8, base.upper(), "z"), (9, None, "a"), (7, "", "b"),
            (None, "only one", "c"), (None, "other text here", "d"), (3, "unlike the first", "e"), (5, base, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    near = {a for a in (5, 3) if (plain_fingerprint(base) ^ plain_fingerprint(base + " end")).bit_count() <= 3}
    found = simhash.near_duplicates(docs, folder).collect()
    assert len(found) == len(rows)
    assert all(r.fingerprint % 2**64 in {plain_fingerprint(t) for _, t, _ in rows} for r in found)
    assert {r.component_id for r in found if r.id in (5, 8)} == {min(near)}
    assert {r.component_id for r in found if r.id in (7, 9)} == {7}
    kept = simhash.without_near_duplicates(docs, folder + "-2")
    assert kept.columns == docs.columns
    letters = sorted(r.component for r in kept.collect())
    assert letters == sorted("bcde" + ("y" if len(near) == 2 else "xxy"))
    assert simhash.near_duplicates(docs.limit(0), folder + "-3").count() == 0

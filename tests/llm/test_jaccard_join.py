"""Links between n-gram sets against comparing all pairs."""

import random

import numpy as np
import pytest

from tollgate.llm import jaccard_join


def plain_set(text, size=5):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def plain_components(sets, percent=80):
    """For each place, the smallest place that links reach."""
    group = list(range(len(sets)))
    for a, own in enumerate(sets):
        for b in range(a):
            both = len(own & sets[b])
            if both and 100 * both >= percent * (len(own) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def edited_texts(rng, bases, copies):
    """Texts and copies of them with a few words changed, so that similarities lie around the limit."""
    texts = []
    for _ in range(bases):
        words = [str(rng.randrange(3000)) for _ in range(rng.choice([3, 8, 30, 120, 400]))]
        for _ in range(rng.randrange(1, copies)):
            texts.append(" ".join(words))
            for _ in range(rng.randrange(1 + len(words) // 25) + 1):
                words[rng.randrange(len(words))] = str(rng.randrange(3000))
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("segment", [1, 7, 64])
def test_tree_joins_what_all_pairs_join(segment, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SEGMENT", segment)
    rng = random.Random(segment)
    sets = {tuple(sorted(rng.sample(range(40), rng.randrange(1, 30)))) for _ in range(60)}
    for _ in range(8):  # chains of sets that differ by one or two members
        own = set(rng.sample(range(60), rng.randrange(5, 30)))
        for _ in range(15):
            own = own ^ set(rng.sample(range(60), rng.choice([1, 2, 5])))
            sets.add(tuple(sorted(own)))
    sets = [set(s) for s in sets if s]
    tree = jaccard_join.PrefixTree([np.array(sorted(s), np.uint64) for s in sets], np.arange(len(sets)))
    group = list(range(len(sets)))
    for a, b in tree.links(80):
        both = len(sets[a] & sets[b])
        assert 100 * both >= 80 * len(sets[a] | sets[b])
        low, high = sorted((group[a], group[b]))
        group = [low if g == high else g for g in group]
    assert group == plain_components(sets)
    assert len(set(group)) < len(sets) - 50


@pytest.mark.parametrize("tree_sets", [4096, 5])
def test_components_equal_all_pairs(spark, folder, monkeypatch, tree_sets):
    monkeypatch.setattr(jaccard_join, "TREE_SETS", tree_sets)
    texts = edited_texts(random.Random(tree_sets), 60, 14)
    want = plain_components([plain_set(t) for t in texts])
    assert len(set(want)) < len(texts) - 60
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    got = {r.id: (r.n_ngrams, r.component_id) for r in jaccard_join.similar_documents(docs, folder).collect()}
    assert got == {i: (len(plain_set(t)), want[i]) for i, t in enumerate(texts)}


def test_odd_rows(spark, folder):
    text = "One two three four five six seven"
    rows = [(7, text, "a"), (3, text.upper(), "b"), (3, "short text", "c"), (9, "SHORT \t text", "d"), (5, None, "e"), (4, "", "f"), (4, " \n", "f"),
            (None, text, "g"), (None, "alone here", "h"), (7, text, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string")
    got = sorted((tuple(r) for r in jaccard_join.similar_documents(docs, folder).collect()), key=repr)
    assert got == sorted([(7, 3, 3), (3, 3, 3), (3, 1, 3), (9, 1, 3), (5, 0, 5), (4, 0, 4), (4, 0, 4), (None, 3, 3), (None, 1, None), (7, 3, 3)], key=repr)
    assert jaccard_join.similar_documents(docs.limit(0), folder + "-2").count() == 0

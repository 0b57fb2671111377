"""Periodic runs against a search over all periods and places."""

import hashlib
import random

import pytest

from tollgate.llm import periodic_runs


def plain_runs(words, min_words=24):
    found, n = {}, len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i < n - q:
            j = i
            while j < n - q and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(min_words, 3 * q):
                found.setdefault((i, j - i + q), q)  # the smallest period comes first
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def looped(rng, size, letters):
    """Random words with stretches that repeat themselves, some inside each other."""
    words = [b"%d" % rng.randrange(letters) for _ in range(size)]
    for _ in range(rng.randrange(5)):
        a = rng.randrange(size)
        q = 1 + rng.randrange(max(1, (size - a) // 3))
        for i in range(a, min(size, a + q * rng.randrange(2, 9) + rng.randrange(q))):
            words[i] = words[a + (i - a) % q]
    return words


@pytest.mark.parametrize("letters", [2, 5, 1000])
def test_runs_equal_the_plain_search(letters):
    rng = random.Random(letters)
    texts = [looped(rng, rng.choice([1, 23, 24, 60, 110, 200]), letters) for _ in range(300)] + [[], [b"a"] * 24, [b"a"] * 23]
    got = periodic_runs.runs_of_texts(texts)
    assert sum(map(len, got)) > 50
    for words, runs in zip(texts, got, strict=True):
        assert runs == plain_runs(words)


def test_blocks_of_words_change_nothing(monkeypatch):
    rng = random.Random(3)
    texts = [looped(rng, 200, 3) for _ in range(40)]
    whole = periodic_runs.runs_of_texts(texts)
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 500)
    assert periodic_runs.runs_of_texts(texts) == whole


def test_long_period_in_a_long_text():
    rng = random.Random(5)
    turn = [b"%d" % rng.randrange(10**6) for _ in range(7001)]
    words = [b"x", b"y", *turn * 3, b"z"]
    assert periodic_runs.runs_of_texts([words, turn]) == [[(2, 21003, 7001)], []]
    assert periodic_runs.runs_of_texts([words[:-2]]) == [[]]


def test_rows_with_odd_texts(spark):
    rows = [(1, "Once a b " + "la  la\n" * 12 + "end", "p"), (1, "Once a b " + "la  la\n" * 12 + "end", "p"), (None, None, None),
            (2, "", "q"), (3, "naïve \u00a0 " * 30, "r")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = periodic_runs.periodic_runs(docs).collect()
    assert [r.id for r in got] == [1, 1, None, 2, 3]
    assert got[0] == got[1] and got[0].collapsed == "Once a b la end" and tuple(got[0].strongest) == (3, 24, 1)
    assert [(r.runs, r.strongest, r.collapsed) for r in got[2:4]] == [([], None, "")] * 2
    assert got[4].collapsed == "naïve \u00a0" and tuple(got[4].runs[0]) == (0, 60, 2)
    report = periodic_runs.run_report(docs).collect()
    assert (report[0].n_runs, report[0].exponent_milli, report[2].start) == (1, 24000, None)
    assert report[0].runs_sha256 == hashlib.sha256(b"3,24,1\n").hexdigest()
    assert report[2].runs_sha256 == report[2].collapsed_sha256 == hashlib.sha256(b"").hexdigest()
    assert periodic_runs.run_report(docs.limit(0)).count() == 0

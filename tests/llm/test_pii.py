"""Personal data: fixed patterns against plain regular expressions, and the learned part on made-up votes and texts."""

import random
import re

import pytest

from tollgate.llm import pii

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (2 if i % 2 else 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and any(int(p) > 255 for p in m.group().split(".")):
                continue
            if kind == "card" and not (13 <= len(digits) <= 19 and luhn(digits)):
                continue
            if kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((kind, *m.span()))
    return found


def test_fixed_spans_match_plain_patterns():
    rng = random.Random(4)
    parts = ["a.b", "@", "x.y", ".", "..", "-", "_", "%", " ", "+", "1", "255", "256", "007", "4539 1488 0343 6467", "(", ")",
             "é", "٣", "\n", "+1 (555) 010-9999", "me@x.org", "10.0.0.1", "4539148803436467"]
    for _ in range(6000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pii.fixed_spans(text) == plain_spans(text), repr(text)


def test_long_texts_take_linear_time():
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a@" * 150_000, "+1" + " " * 300_000, "A1" * 150_000):
        pii._scan(text)


def test_estimates_find_reliable_labelers():
    rng = random.Random(5)
    patterns, truth = {}, {}
    for _ in range(20_000):
        personal = rng.random() < 0.3
        vote = "".join(str(int(personal == (rng.random() < p))) if rng.random() < 0.8 else "-" for p in (0.95, 0.9, 0.85, 0.8, 0.55))
        patterns[vote] = patterns.get(vote, 0) + 1
        truth[vote] = truth.get(vote, 0) + personal
    chances = pii.labeler_estimates(patterns)
    wrong = sum(n - truth[v] if chances[v] > 0.5 else truth[v] for v, n in patterns.items())
    assert wrong / 20_000 < 0.06
    assert pii.labeler_estimates({}) == {}


def test_classifier_adds_what_labelers_agree_on(spark, folder):
    # Names, numbers and addresses below are made up for the test.
    rng = random.Random(6)
    texts = []
    for k in range(300):
        ssn = f"{rng.randrange(100, 999)}-{rng.randrange(10, 99)}-{rng.randrange(1000, 9999)}"
        texts.append(f"contact Mr. John Example, ssn {ssn} or mail user{k}@mail.example.com about it")
        texts.append(f"the total of order page {rng.randrange(10**8, 10**9)} was printed in version {rng.randrange(10**7, 10**8)}")
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(None, None, "x"), (0, texts[0], "x"), (900, "", "x"), (901, "a@b.co " * 9000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = pii.personal_data(docs, folder).collect()
    assert len(found) == len(rows)
    by_text = {r.doc_id: {(s.kind, s.fixed) for s in r.spans} for r in found}
    assert all({("email", True), ("number", False)} <= by_text[i] for i in range(0, 600, 2))
    assert not any(by_text[i] for i in range(1, 600, 2)) and not by_text[None] and not by_text[900]
    assert len(next(r.spans for r in found if r.doc_id == 901)) == 9000
    for r in found:
        text = dict((i, t) for i, t, _ in rows)[r.doc_id] or ""
        assert [(s.kind, s.start, s.end) for s in r.spans if s.fixed] == plain_spans(text)
    assert pii.personal_data(docs.limit(0), folder + "-2").count() == 0


@pytest.mark.parametrize("number,ok", [("4539148803436467", True), ("4539148803436468", False), ("0" * 13, True)])
def test_luhn(number, ok):
    assert pii._luhn(number) is ok


def test_keys_of_any_length_are_candidates():
    key = "a1" * 50  # made up for the test
    assert pii.candidate_spans(f"token: {key}.", []) == [("key", 7, 107)]

"""Piece encoding: exact round trips, and scores against a search over the whole text at once."""

import os
import random

import pytest

from tollgate.llm import pieces

ODD = ["", " ", "   ", "a", " a  b ", "tab\tand\nline\r\n", "▁ is no space ▁▁", "日本語 héllo 🎉🎉", "\0\x7f",
       "x" * 5000, "ab" * 3000 + " " + "the" * 700, "<s></s><unk><0x41>", "é", "a" + " " * 300 + "b"]


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def whole_search(encoder, text):
    """The best score of any split, from a table over all boundaries."""
    best = [0.0] + [float("-inf")] * len(text)
    for end in range(1, len(text) + 1):
        for start in range(max(0, end - encoder.longest), end):
            found = encoder.endings.get(text[start:end])
            if found or start == end - 1:
                best[end] = max(best[end], best[start] + (found[1] if found else encoder.unknown))
    return best[-1]


def score(encoder, ids):
    scores = {i: s for _, i, s in encoder.vocabulary.pieces}
    total, unknown = 0.0, b""
    for i in ids:
        if i in scores:
            total += scores[i]
        else:
            unknown += encoder.vocabulary.spelling[i]
    return total + encoder.unknown * len(unknown.decode())


def test_best_split(vocabulary, monkeypatch):
    encoder = pieces.Encoder(vocabulary)
    monkeypatch.setattr(pieces, "COMMIT_EVERY", 5)
    rng = random.Random(1)
    texts = ["".join(rng.choices("theandi n\n.é木", k=rng.randint(1, 120))) for _ in range(150)]
    for text in [*ODD[1:8], *texts]:
        assert score(encoder, encoder.encode([text])[0]) == pytest.approx(whole_search(encoder, " " + text)), text
        assert score(encoder, encoder._search(" " + text)) == pytest.approx(whole_search(encoder, " " + text)), text


def test_paths_are_committed_on_the_way(vocabulary, monkeypatch):
    encoder = pieces.Encoder(vocabulary)
    held = []
    meeting = encoder._meeting
    monkeypatch.setattr(encoder, "_meeting", lambda begins, *at: held.append(len(begins)) or meeting(begins, *at))
    encoder._search("thinganderinghationswith" * 2000)
    assert len(held) > 100 and max(held) < 4 * pieces.COMMIT_EVERY


def test_round_trip_and_odd_rows(spark, vocabulary):
    rows = [(i, t, 7) for i, t in enumerate(ODD)] + [(None, None, 7), (0, ODD[0], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids long")
    found = pieces.encoded_documents(docs, vocabulary).collect()
    assert len(found) == len(rows) and all(r.restored for r in found)
    assert all(r.n_tokens == len(r.ids or []) for r in found)
    assert [r.ids for r in found if r.doc_id is None] == [None]
    decoded = pieces.decoded_documents(pieces.encoded_documents(docs, vocabulary), vocabulary).collect()
    assert sorted(map(repr, map(tuple, decoded))) == sorted(repr(r[:2]) for r in rows)
    assert pieces.encoded_documents(docs.limit(0), vocabulary).count() == 0


def test_library_reads_the_ids(vocabulary):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = pieces.Encoder(vocabulary)
    for text in ["Then heoron eratsh therin, blees.\nNew 日本 line  two", "über öde"]:
        assert library.decode(encoder.encode([text])[0]) == text

"""Encoding texts into SentencePiece ids and back, by a streaming Viterbi search.

The ids of a text are its best-scoring split into vocabulary pieces. The
search reads the text once and keeps only the boundaries that a piece can still
reach back to. When the best paths to all of them run through one
boundary, everything before it is settled and its ids are committed, so memory does not
grow with the text.

Where no piece can span a boundary (before a word's space, and around characters that
only stand alone), all paths always meet. Texts are cut there. The ids of
the short stretches between are remembered, and new ones are searched together, all
advancing by one character at a time.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.sources.tables import read_table

SPACE = "▁"  # how pieces write a space
REMEMBERED = 1 << 18  # stretches whose ids a worker keeps
REMEMBERED_LENGTH = 40
COMMIT_EVERY = 64
CHARS_AT_ONCE = 1 << 20  # of text whose new stretches are searched together
FILTER_BITS = 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
UNKNOWN_PENALTY = 10.0


def default_model() -> str:
    """The path of a SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``spelling`` is what each id decodes to."""

    pieces: tuple[tuple[str, int, float], ...]  # text (with plain spaces), id, score
    byte_ids: tuple[int, ...]
    spelling: tuple[bytes, ...]
    adds_space: bool


def read_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a SentencePiece model file.

    The model must leave text as it is (no normalisation) and hold the 256 byte
    pieces; only then does every text come back from its ids.
    """
    from sentencepiece import sentencepiece_model_pb2

    with open(path, "rb") as f:
        model = sentencepiece_model_pb2.ModelProto.FromString(f.read())
    kind = model.SentencePiece
    rules = model.normalizer_spec
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
        raise ValueError(f"{path} changes texts before encoding them")
    pieces, spelling, byte_ids = [], [], {}
    for i, p in enumerate(model.pieces):
        if p.type == kind.BYTE:
            byte_ids[int(p.piece[3:-1], 16)] = i
            spelling.append(bytes([int(p.piece[3:-1], 16)]))
        elif p.type in (kind.NORMAL, kind.USER_DEFINED):
            pieces.append((p.piece.replace(SPACE, " "), i, p.score))
            spelling.append(pieces[-1][0].encode())
        else:
            spelling.append(b"")
    if len(byte_ids) != 256:
        raise ValueError(f"{path} has no byte pieces")
    return Vocabulary(tuple(pieces), tuple(byte_ids[b] for b in range(256)), tuple(spelling), rules.add_dummy_prefix)


class Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        texts = [text for text, _, _ in vocabulary.pieces]
        self.longest = max(map(len, texts), default=1)
        self.unknown = min((score for _, _, score in vocabulary.pieces), default=0.0) - UNKNOWN_PENALTY
        # Each piece with its ids and score, and each ending of a piece, so that a search knows when to look back no further.
        self.endings: dict[str, tuple | None] = dict.fromkeys(text[k:] for text in texts for k in range(len(text)))
        self.endings |= {text: ((i,), score) for text, i, score in vocabulary.pieces}
        self.remembered: dict[str, tuple[int, ...]] = {}
        joined = {c for text in texts if len(text) > 1 for c in text} - {" "}
        inside = "".join(map(re.escape, sorted(joined)))
        words = f" +[{inside}]*|[{inside}]+|." if inside else " +|."
        spans_words = any(re.search("[^ ] ", text) for text in texts)
        self.stretches = re.compile(".+" if spans_words else words, re.DOTALL)
        hashes = self._prefixes(texts, self.longest)[[len(t) for t in texts], np.arange(len(texts))]
        order = np.argsort(hashes)
        self.hashes, self.scores, self.ids = hashes[order], *[np.array([p[k] for p in vocabulary.pieces])[order] for k in (2, 1)]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[self._slot(hashes)] = True

    @staticmethod
    def _prefixes(texts: list[str], width: int) -> np.ndarray:
        """Hashes of the first 0, 1, ... characters of each text, one row for each length."""
        padded = "".join([t.ljust(width, "\0") for t in texts]).encode("utf-32-le", "surrogatepass")
        codes = np.frombuffer(padded, np.uint32).reshape(-1, width).T
        found = np.zeros((width + 1, len(texts)), np.uint64)
        for k in range(width):
            found[k + 1] = found[k] * _BASE + codes[k] + np.uint64(1)
        return found

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return ((hashes ^ (hashes >> np.uint64(32))) * _BASE) >> np.uint64(64 - FILTER_BITS)

    def _search_together(self, texts: list[str]) -> None:
        """Remember the ids of short texts, found as ``_search`` finds them."""
        texts = sorted(texts, key=len, reverse=True)
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        width = int(lengths[0])
        prefixes = self._prefixes(texts, width)
        scores = np.full((width + 1, len(texts)), -np.inf)
        scores[0] = 0
        steps, pieces = np.ones((width + 1, len(texts)), np.int8), np.full((width + 1, len(texts)), -1, np.int32)
        for end in range(1, width + 1):
            active = np.count_nonzero(lengths >= end)
            scores[end, :active] = scores[end - 1, :active] + self.unknown
            for step in range(1, min(end, self.longest) + 1):
                hashes = prefixes[end, :active] - prefixes[end - step, :active] * np.uint64(pow(int(_BASE), step, 1 << 64))
                rows = np.flatnonzero(self.filter[self._slot(hashes)])
                piece = np.searchsorted(self.hashes, hashes[rows]).clip(max=len(self.hashes) - 1)
                score = scores[end - step, rows] + self.scores[piece]
                better = (self.hashes[piece] == hashes[rows]) & (score > scores[end, rows])
                rows, piece = rows[better], piece[better]
                scores[end, rows], steps[end, rows], pieces[end, rows] = score[better], step, self.ids[piece]
        at, found = lengths.copy(), []
        rows = np.arange(len(texts))
        while len(rows):
            found.append((rows, pieces[at[rows], rows]))
            at[rows] -= steps[at[rows], rows]
            rows = rows[at[rows] > 0]
        counts = np.bincount(np.concatenate([r for r, _ in found]), minlength=len(texts))
        ends = np.cumsum(counts)
        flat = np.zeros(ends[-1], np.int32)
        for k, (rows, ids) in enumerate(found):
            flat[ends[rows] - 1 - k] = ids
        flat, spelling = flat.tolist(), self.vocabulary.spelling
        for text, start, end in zip(texts, (ends - counts).tolist(), ends.tolist(), strict=True):
            ids = flat[start:end]
            # Characters without a piece, and hashes that misled, are left to the plain search.
            known = -1 not in ids and b"".join([spelling[i] for i in ids]) == text.encode()
            self.remembered[text] = tuple(ids) if known else self._search(text)

    def _search(self, text: str) -> tuple[int, ...]:
        """The ids of the best split; of two equal ones, the one whose last piece is shorter."""
        committed: list[int] = []
        # For each boundary since the last settled one: its best score, where the last piece began, and that piece's ids.
        settled, scores, begins, pieces = 0, [0.0], [0], [()]
        endings, longest = self.endings, self.longest
        for end in range(1, len(text) + 1):
            best, begin, ids = -np.inf, 0, ()
            for start in range(end - 1, max(settled, end - longest) - 1, -1):
                found = endings.get(text[start:end], False)
                if found:
                    score = scores[start - settled] + found[1]
                    if score > best:
                        best, begin, ids = score, start, found[0]
                elif start == end - 1:
                    best, begin = scores[start - settled] + self.unknown, start
                    ids = tuple(self.vocabulary.byte_ids[b] for b in text[start].encode())
                if found is False:
                    break
            scores.append(best)
            begins.append(begin)
            pieces.append(ids)
            if end % COMMIT_EVERY == 0:
                shared = self._meeting(begins, settled, end)
                committed += self._path(begins, pieces, settled, shared)
                base, drop = scores[shared - settled], shared - settled  # scores stay small however long the text is
                scores, begins, pieces = [s - base for s in scores[drop:]], begins[drop:], pieces[drop:]
                settled = shared
        return (*committed, *self._path(begins, pieces, settled, len(text)))

    def _meeting(self, begins: list[int], settled: int, end: int) -> int:
        """The last boundary on the best paths to all boundaries that a piece can still start from."""
        live = set(range(max(settled, end - self.longest + 1), end + 1))
        while len(live) > 1:
            last = max(live)
            live.remove(last)
            live.add(begins[last - settled])
        return live.pop()

    @staticmethod
    def _path(begins: list[int], pieces: list[tuple], settled: int, end: int) -> list[int]:
        """The ids on the best path from the settled boundary to ``end``."""
        found = []
        while end > settled:
            found.append(pieces[end - settled])
            end = begins[end - settled]
        return [i for ids in reversed(found) for i in ids]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text; characters that the vocabulary lacks become their UTF-8 bytes' ids.

        That includes the character with which pieces write a space, so that it is not read back as a space.
        """
        start = " " if self.vocabulary.adds_space else ""
        cut = [self.stretches.findall(start + text if text else text) for text in texts]
        if len(self.remembered) > REMEMBERED:
            self.remembered.clear()
        known = self.remembered
        new = set().union(*cut).difference(known)
        long = [s for s in new if len(s) > REMEMBERED_LENGTH]
        short = new.difference(long)
        if short:
            self._search_together(list(short))
        for s in long:
            known[s] = self._search(s)
        found = [list(chain.from_iterable(map(known.__getitem__, stretches))) for stretches in cut]
        for s in long:
            del known[s]
        return found

    def decode(self, ids: list[int]) -> bytes:
        """The UTF-8 bytes that ids spell; ids that spell nothing, such as control marks, are skipped."""
        text = b"".join(map(self.vocabulary.spelling.__getitem__, ids))
        return text.removeprefix(b" ") if self.vocabulary.adds_space else text


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Encoder:
    return Encoder(vocabulary)


def _groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``CHARS_AT_ONCE`` characters each."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy())
    cuts = np.flatnonzero(np.diff(size // CHARS_AT_ONCE)) + 1
    for start, stop in zip([0, *cuts], [*cuts, len(size)], strict=True):
        yield batch.slice(start, stop - start)


def encoded_documents(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, ids, n_tokens and restored: each document's ids, and whether they decode to exactly its text.

    Every row gives a row, repeated ones too. The empty text has no ids; a NULL text has NULL ids, no tokens, and
    counts as restored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = T.StructType([source.schema["id"], T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("n_tokens", T.LongType()), T.StructField("restored", T.BooleanType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary)
        for batch in batches:
            for part in _groups(batch):
                texts = part.column("text").to_pylist()
                ids = encoder.encode([t or "" for t in texts])
                restored = [encoder.decode(i) == (t or "").encode() for i, t in zip(ids, texts, strict=True)]
                counts = np.fromiter(map(len, ids), np.int64, len(ids))
                values = np.fromiter(chain.from_iterable(ids), np.int32, counts.sum())
                lists = pa.ListArray.from_arrays(np.r_[0, np.cumsum(counts)].astype(np.int32), values, mask=part.column("text").is_null())
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(counts), pa.array(restored, pa.bool_())],
                                                 names=schema.names)

    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decoded_documents(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """id and text of encoded documents. NULL ids give a NULL text; bytes that are no UTF-8 become replacement characters."""
    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        decoder = _encoder(vocabulary)
        return pd.Series([None if a is None else decoder.decode(a.tolist()).decode(errors="replace") for a in arrays], dtype=object)

    return encoded.select(F.col(id_col), decode(ids_col).alias("text"))


def encoded_documents_job(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """The ids of every document under the SentencePiece model file ``model`` (by default one in ``TOKENIZER_DIR``)."""
    return encoded_documents(read_table(spark, data_dir, "documents"), read_vocabulary(model or default_model()))

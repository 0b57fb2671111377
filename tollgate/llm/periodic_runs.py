"""Stretches of a text in which the same words come round again and again.

A run is a stretch of words with smallest period q (words q apart are equal) that
holds its period three times or more, has at least ``min_words`` words, and that no
neighbouring word extends. Loops of a broken scraper or model are such runs.

Short periods are found by comparing all words with those a fixed lag apart.
Longer ones are found scale by scale. A scale covers periods from ``least`` to
``most`` words. It hashes every stretch of ``most`` words and keeps, for each window of
places, the one with the smallest hash. Inside a run, windows one period apart hold the same
words, so they keep places one period apart, and a stretch as long as a period can only
come back after whole periods. Neighbouring equal minimizers thus give the period itself,
and comparing words from there on gives the ends of the run exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollgate.llm.words import in_parts, mixed

TURNS = 3  # how often a run holds its period at least; the scales are laid out for it
MIN_WORDS = 24
SHORT_PERIODS = 16  # periods up to this are found by direct comparison
WORDS_AT_ONCE = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"
_RUN_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _grams(hashes: np.ndarray, width: int, size: int) -> np.ndarray:
    """Hashes of all stretches of ``size`` words from those of ``width`` words, at least half as long."""
    if size == width:
        return hashes
    return mixed(hashes[:len(hashes) - (size - width)] * _FACTOR + hashes[size - width:])


def _minimizers(hashes: np.ndarray, window: int) -> np.ndarray:
    """The places of the smallest hash of each window, the first one where several are smallest."""
    bits = np.uint64(int(len(hashes)).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window:
        step = min(span, window - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    places = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    return places[np.r_[True, places[1:] != places[:-1]]]


def _equal_pairs(hashes: np.ndarray, places: np.ndarray, least: int, most: int) -> Iterator[tuple[int, int]]:
    """(place, period) once for each chain of neighbouring places with equal hashes ``least`` to ``most`` apart."""
    own = hashes[places]
    order = np.argsort(own, kind="stable")
    first, lag = places[order][:-1], np.diff(places[order])
    near = (own[order][1:] == own[order][:-1]) & (lag >= least) & (lag <= most)
    first, lag = first[near], lag[near]
    order = np.lexsort((first, lag))
    first, lag = first[order], lag[order]
    # Pairs of one period that overlap by a period or more lie in one run.
    new = np.r_[True, (lag[1:] != lag[:-1]) | (np.diff(first) > most)] if len(first) else []
    return zip(first[new].tolist(), lag[new].tolist(), strict=True)


def _equal_ahead(words: np.ndarray, at: int, lag: int) -> int:
    """The first place from ``at`` on whose word differs from the one ``lag`` further."""
    size = 4 * lag
    while True:
        part = words[at:at + size]
        differ = part[:len(words) - lag - at] != words[at + lag:at + lag + size]
        if differ.any():
            return at + int(differ.argmax())
        at, size = at + size, 2 * size


def _equal_behind(words: np.ndarray, at: int, lag: int) -> int:
    """The first place of the stretch up to ``at`` whose words equal those ``lag`` further."""
    size = 4 * lag
    while True:
        low = max(0, at - size)
        differ = words[low:at] != words[low + lag:at + lag]
        if differ.any():
            return low + int(np.flatnonzero(differ)[-1]) + 1
        at, size = low, 2 * size


def _has_shorter_period(words: np.ndarray, start: int, period: int) -> bool:
    """Whether one period of a run is itself made of equal parts."""
    rest, prime, own = period, 2, words[start:start + period]
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            part = period // prime
            if (own[part:] == own[:-part]).all():
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def find_runs(words: np.ndarray, longest: int, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, sorted.

    ``words`` holds numbers for the words of one or more texts with a number of its own before, between
    and after the texts, so that no run crosses them. ``longest`` is the length of the longest text.
    """
    found = set()
    for lag in range(1, min(SHORT_PERIODS, longest // TURNS) + 1):
        same = np.flatnonzero(words[lag:] == words[:-lag])
        cuts = np.flatnonzero(np.diff(same) > 1)
        first, last = same[np.r_[0, cuts + 1]] if len(same) else same, same[np.r_[cuts, -1]] if len(same) else same
        long = last + 1 - first + lag >= max(min_words, TURNS * lag)
        found.update((a, b + 1 - a + lag, lag) for a, b in zip(first[long].tolist(), last[long].tolist(), strict=True))
    hashes, width, least = mixed(words.astype(np.uint64) + _FACTOR), 1, SHORT_PERIODS + 1
    while TURNS * least <= longest:
        most = least + least // 2
        while 2 * width <= most:
            hashes, width = _grams(hashes, width, 2 * width), 2 * width
        grams = _grams(hashes, width, most)
        # A window and its copy one period later fit into every run of the scale.
        window = (TURNS - 1) * least - most + 1
        if len(grams) >= window:
            for at, lag in _equal_pairs(grams, _minimizers(grams, window), least, most):
                start, end = _equal_behind(words, at, lag), _equal_ahead(words, at, lag) + lag
                if end - start >= max(min_words, TURNS * lag):
                    found.add((start, end - start, lag))
        least = most + 1
    return sorted(r for r in found if not _has_shorter_period(words, r[0], r[2]))


def _blocks(texts: list[list[bytes]]) -> Iterator[list[int]]:
    """The numbers of the texts, some at a time, with texts of like length together."""
    rows, size = [], 0
    for row in sorted(range(len(texts)), key=lambda i: len(texts[i])):
        if rows and (size + len(texts[row]) > WORDS_AT_ONCE or len(texts[row]) > 2 * len(texts[rows[0]]) + MIN_WORDS):
            yield rows
            rows, size = [], 0
        rows.append(row)
        size += len(texts[row])
    if rows:
        yield rows


def runs_of_texts(texts: list[list[bytes]], min_words: int = MIN_WORDS) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words; starts count the words before the run."""
    runs = [[] for _ in texts]
    for rows in _blocks(texts):
        longest = len(texts[rows[-1]])
        if longest < max(min_words, TURNS):
            continue
        lengths = np.array([len(texts[r]) for r in rows])
        starts = np.r_[0, np.cumsum(lengths + 1)]
        numbers, _ = pd.factorize(np.array([w for r in rows for w in texts[r]], dtype=object))
        words = np.empty(starts[-1] + 1, np.int64)
        inside = np.ones(len(words), bool)
        inside[starts] = False
        words[inside] = numbers
        words[starts] = -1 - np.arange(len(starts))
        for start, length, period in find_runs(words, longest, min_words):
            k = int(np.searchsorted(starts, start, "right")) - 1
            runs[rows[k]].append((start - int(starts[k]) - 1, length, period))
    return runs


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(keep).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """id, runs, strongest and collapsed of each row of ``docs``.

    ``runs`` lists start (words before it), length and period of every run by start, then period. ``strongest``
    is the run that holds its period most often (ties: the first one, then the shortest period), NULL
    without runs. ``collapsed`` is the text with each run cut to its first period and one space between words; a word
    goes if any run repeats it. Words are split at ASCII white space. NULL and empty texts have no runs and
    collapse to an empty text; repeated rows give repeated rows.
    """
    schema = docs.select(F.col(id_col).alias("id")).schema
    fields = f"id {schema['id'].dataType.simpleString()}, runs {RUNS}, strongest struct<start: long, length: long, period: long>, collapsed string"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            texts = [(t or b"").split() for t in batch.column("text").to_pylist()]
            runs = runs_of_texts(texts, min_words)
            named = [[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs]
            best = [max(own, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None) for own in named]
            kept = pa.array([_without_repeats(*pair) for pair in zip(texts, runs, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(named, _RUN_TYPE), pa.array(best, _RUN_TYPE.value_type), kept],
                names=["id", "runs", "strongest", "collapsed"])

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(search, fields)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and digests of all runs and of the collapsed text.

    ``runs_sha256`` digests a line ``start,length,period`` for each run, ``exponent_milli`` is how often the strongest run
    holds its period, in thousandths, rounded down.
    """
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    best = F.col("strongest")
    return periodic_runs(docs).select(
        F.col("id").alias("doc_id"), F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))

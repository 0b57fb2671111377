"""Hashing the words and word shingles of whole texts with array operations.

A word is a run of letters and digits of any script, lower-cased.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute

CHARS_AT_ONCE = 1 << 20
BYTES_AT_ONCE = 1 << 22
WORD = re.compile(r"[^\W_]+")
# Scripts that put no spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3005, 0x3007), (0x3040, 0x30FF), (0x31F0, 0x31FF),
            (0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF))
_RANGES = "".join(f"{chr(a)}-{chr(b)}" for a, b in UNSPACED)
WORD_OR_CHARACTER = re.compile(rf"(?=[^\W_])[{_RANGES}]|[^\W_{_RANGES}]+")
_BASE = 0x9E3779B97F4A7C15


@cache
def _word_characters() -> np.ndarray:
    return np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000)


@cache
def _unspaced_characters() -> np.ndarray:
    found = np.zeros(0x110000, bool)
    for a, b in UNSPACED:
        found[a:b + 1] = True
    return found & _word_characters()


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread each value over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _blocks(text: str) -> Iterator[str]:
    """The text in parts that end between words."""
    at = 0
    while at < len(text):
        end = at + CHARS_AT_ONCE
        while end < len(text) and text[end - 1].isalnum():
            end += 1
        yield text[at:end]
        at = end


def word_hashes(text: str | None, cut_unspaced: bool = False) -> np.ndarray:
    """A 64-bit hash of each word, in order; on request with each character of unspaced scripts as a word."""
    found = [np.zeros(0, np.uint64)]
    for block in _blocks(text or ""):
        codes = np.frombuffer(block.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        inside = np.r_[False, _word_characters()[codes], False]
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        starts, ends = edges[::2], edges[1::2]
        if cut_unspaced and (alone := _unspaced_characters()[codes]).any():
            cuts = np.flatnonzero((alone[1:] | alone[:-1]) & inside[1:-2] & inside[2:-1]) + 1
            starts, ends = np.sort(np.r_[starts, cuts]), np.sort(np.r_[ends, cuts])
        up, down = _powers(1 << int(len(codes)).bit_length())
        sums = np.r_[np.uint64(0), np.cumsum(codes * up[:len(codes)], dtype=np.uint64)]
        found.append(mixed((sums[ends] - sums[starts]) * down[starts]))
    return np.concatenate(found)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` words, in order; none for fewer words."""
    return run_hashes(word_hashes(text), size)


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` hashed words, in order."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(_BASE) + words[k:k + count]
    return mixed(hashes)


def in_parts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batches in slices whose binary ``column`` holds about ``BYTES_AT_ONCE`` bytes, one row at least."""
    for batch in batches:
        ends = np.cumsum(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(at, end - at)
            at = end

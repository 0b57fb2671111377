"""Removing long strings that repeat anywhere in a corpus, with a sparse suffix array.

Every string of ``SPAN`` bytes that starts at two places or more is found, within one text or
across texts, and all the bytes that such strings cover are removed.

A full suffix array holds a suffix for every byte. Here only anchors get one: of the short grams
inside a span, the one with the smallest hash. Equal spans have their anchor at the same
offset, so the suffixes from two anchors share their leading bytes wherever spans are equal, and
each span belongs to exactly one anchor. The steps:

1. Each text is cut into its anchors' contexts: the spans around an anchor, as one
   stretch of text. Equal contexts of a batch are collapsed.
2. Splitters sampled from all texts deal the suffixes out by their leading bytes. Where too many
   different contexts share those, as around a frequent line, a context is divided into runs of
   spans, which are dealt out by all the bytes that the spans of a run have in common.
3. Each bucket sorts its suffixes by multikey quicksort, eight bytes at a time, until the
   leading bytes set them apart. Most text ends here, as nothing else starts like it.
4. Where neighbours share their leading bytes, their spans are compared, and each context
   reports the stretch that its repeated spans cover.

Texts travel compressed, once to the buckets and once to join the results.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.words import mixed
from tollgate.sources.tables import read_table

SPAN = 200
LEAD = 16  # bytes of an anchor, and of the keys that deal suffixes out
GRAMS = SPAN - LEAD + 1  # grams that start in a span
SPANS_AT_ONCE = 1 << 20
BATCH_BYTES = 1 << 24  # text whose contexts are collapsed together
BUCKET_BYTES = 1 << 22  # text whose suffixes fill a bucket
SAMPLED_TEXTS = 2000
SAMPLED_ANCHORS = 50  # of each sampled text
SAMPLED_OF_BUCKET = 16  # anchors for each bucket, at least, however many buckets there are


def _words(data: bytes, start: int, size: int) -> np.ndarray:
    """The eight bytes from each of ``size`` places on, as integers."""
    return np.ndarray((size,), "<u8", buffer=data, offset=start, strides=(1,)).copy()


def contexts(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Starts, ends and anchors of the contexts of a text, which together hold each of its spans once.

    Texts shorter than a span have none.
    """
    for start in range(0, len(data) - SPAN + 1, SPANS_AT_ONCE):
        spans = min(SPANS_AT_ONCE, len(data) - SPAN + 1 - start)
        size = spans + GRAMS - 1
        hashes = mixed(_words(data, start, size) * np.uint64(0x9E3779B97F4A7C15) + _words(data, start + 8, size))
        # The low bits hold the place, so the least value names the first of the least hashes.
        bits = np.uint64((SPANS_AT_ONCE + GRAMS).bit_length())
        least = hashes >> bits << bits | np.arange(size, dtype=np.uint64)
        width = 1
        while 2 * width <= GRAMS:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:spans], least[GRAMS - width:][:spans])
        anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchors[1:] != anchors[:-1]])
        last = np.r_[first[1:], spans] - 1
        yield start + first, start + last + SPAN, start + anchors[first]


def runs_of_spans(text: bytes, anchor: int, crowded: set[bytes]) -> Iterator[tuple[int, int, int, bytes]]:
    """Start, end, first shared place and shared bytes of the runs into which a context is divided.

    A run holds the spans that start within certain distances before the anchor, so all of them hold
    the bytes in between. Runs whose shared bytes are crowded are halved, down to single spans. Equal
    spans always come to runs with the same shared bytes.
    """
    distances = [(0, GRAMS - 1)]
    while distances:
        near, far = distances.pop()
        first, last = max(anchor - far, 0), min(anchor - near, len(text) - SPAN)
        if first > last:
            continue
        shared = text[anchor - near:anchor - far + SPAN]
        if near < far and shared in crowded:
            middle = (near + far) // 2
            distances += [(near, middle), (middle + 1, far)]
        else:
            yield first, last + SPAN, anchor - near, shared


def crowded_bytes(sampled: set[tuple[bytes, int]], most: int) -> set[bytes]:
    """The shared bytes under which more than ``most`` different runs of the sampled contexts would meet."""
    crowded: set[bytes] = set()
    while True:
        runs = {(shared, text[a:b]) for text, anchor in sampled for a, b, _, shared in runs_of_spans(text, anchor, crowded)}
        more = {shared for shared, n in Counter(shared for shared, _ in runs).items() if n > most and len(shared) < SPAN}
        if not more:
            return crowded
        crowded |= more


class _Packer:
    """Collapses equal contexts and packs them by bucket."""

    def __init__(self, splitters: list[bytes], crowded: set[bytes]) -> None:
        self.splitters = splitters
        self.crowded = crowded
        self.seen: dict[bytes, list] = {}
        self.size = 0

    def add(self, text: int, data: bytes) -> None:
        self.size += len(data)
        for starts, ends, anchors in contexts(data):
            for a, b, anchor in zip(starts.tolist(), ends.tolist(), anchors.tolist(), strict=True):
                self.seen.setdefault(data[a:b], [anchor - a]).append((text, a))

    def packed(self, ids: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """One row for each bucket: the contexts as compressed text and their numbers as arrays."""
        buckets: dict[int, list] = {}
        divided: dict[tuple[bytes, bytes], list] = {}
        for text, found in self.seen.items():
            lead = text[found[0]:found[0] + LEAD]
            if lead in self.crowded:
                for a, b, place, shared in runs_of_spans(text, found[0], self.crowded):
                    divided.setdefault((shared, text[a:b]), [place - a]).extend((k, start + a) for k, start in found[1:])
            else:
                buckets.setdefault(bisect_right(self.splitters, lead), []).append((text, found))
        for (shared, text), found in divided.items():
            buckets.setdefault(crc32(shared) % (len(self.splitters) + 1), []).append((text, found))
        rows, pack = [], zstandard.ZstdCompressor(level=1).compress
        for bucket, held in buckets.items():
            places = np.array([p for _, found in held for p in found[1:]], np.int64)
            numbers = ([len(text) for text, _ in held], [found[0] for _, found in held], [len(found) - 1 for _, found in held])
            of = places[:, 0]
            rows.append((bucket, pack(b"".join([text for text, _ in held])), *[pack(np.array(n, np.int32).tobytes()) for n in numbers],
                         pack(ids[of].tobytes()), pack(hashes[of].tobytes()), pack(places[:, 1].tobytes())))
        self.seen, self.size = {}, 0
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows, strict=True) if rows else [[]] * len(PACKED), PACKED.values(), strict=True)], names=list(PACKED))


PACKED = {"bucket": pa.int32()} | dict.fromkeys(("text", "lengths", "anchors", "copies", "ids", "hashes", "starts"), pa.binary())


def sorted_by_lead(data: bytes, places: np.ndarray, depth: int = LEAD) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes from ``places`` on by their first ``depth`` bytes: the order, and a number for each equal lead.

    A multikey quicksort whose keys are eight bytes wide: only suffixes that are still tied are
    sorted by the next key.
    """
    order, group = np.arange(len(places)), np.zeros(len(places), np.int64)
    tied = np.arange(len(places))
    for at in range(0, depth, 8):
        if not len(tied):
            break
        keys = np.ndarray((len(data) - 7,), ">u8", buffer=data, strides=(1,))[places[order[tied]] + at].astype(np.uint64)
        by_key = np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied][by_key], keys[by_key]
        new = np.zeros(len(order), bool)
        new[tied[1:]] = keys[1:] != keys[:-1]
        group = np.cumsum(new | np.r_[False, group[1:] != group[:-1]])
        alone = np.bincount(group) == 1 if len(group) else np.zeros(0, bool)
        tied = np.flatnonzero(~alone[group])
    return order, group


def _span_hashes(data: bytes, start: int, spans: int, seed: int) -> np.ndarray:
    """A hash of the span at each place, from the hashes of its parts."""
    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        both = (left * np.uint64(0xD6E8FEB86659FD93 + 2 * seed)) + right
        return both ^ (both >> np.uint64(32))

    parts = {8: mixed(_words(data, start, spans + SPAN - 8) + np.uint64(seed))}
    width, left = 8, SPAN
    while 2 * width <= SPAN:
        parts[2 * width] = joined(parts[width][:-width], parts[width][width:])
        width *= 2
    whole, at = np.zeros(spans, np.uint64), 0
    for width in sorted(parts, reverse=True):
        if left >= width:
            whole = joined(whole, parts[width][at:at + spans])
            at, left = at + width, left - width
    return whole if not left else joined(whole, parts[8][SPAN - 8:SPAN - 8 + spans])


def _same_spans(data: bytes, a: np.ndarray, b: np.ndarray) -> bool:
    words = np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,))
    return all((words[a + at] == words[b + at]).all() for at in (*range(0, SPAN - 8, 8), SPAN - 8))


def repeated_ranges(data: bytes, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and last repeated span of each context (-1 if none), by where they start in it.

    ``data`` holds different contexts one after the other.
    """
    starts = np.cumsum(lengths) - lengths
    spans = lengths - SPAN + 1
    owner = np.repeat(np.arange(len(lengths)), spans)
    inside = np.arange(len(owner)) - np.repeat(np.cumsum(spans) - spans, spans)
    places = starts[owner] + inside
    for seed in count():
        hashes = np.concatenate([np.zeros(0, np.uint64), *[
            _span_hashes(data, at, min(SPANS_AT_ONCE, len(data) - SPAN + 1 - at), seed)
            for at in range(0, len(data) - SPAN + 1, SPANS_AT_ONCE)]])[places]
        order = np.argsort(hashes)
        equal = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
        partner = np.full(len(places), -1)
        partner[order[equal + 1]] = order[equal]
        partner[order[equal]] = order[equal + 1]
        found = np.flatnonzero(partner >= 0)
        edge = np.r_[True, owner[found][1:] != owner[found][:-1]] if len(found) else np.zeros(0, bool)
        first, last = found[edge], found[np.r_[edge[1:], True]] if len(found) else found
        # What is reported is compared in full; if a hash misled, all is hashed anew.
        ends = np.concatenate([first, last])
        if _same_spans(data, places[ends], places[partner[ends]]):
            break
    low, high = np.full(len(lengths), -1), np.full(len(lengths), -1)
    low[owner[first]], high[owner[last]] = inside[first], inside[last]
    return low, high


def _bucket_repeats(table: pa.Table) -> pa.Table:
    """id, hash, start and stop of the stretches that repeated spans cover, for the contexts of one bucket."""
    unpack = zstandard.ZstdDecompressor().decompress
    column = lambda name, kind: np.concatenate([np.frombuffer(unpack(b), kind) for b in table[name].to_pylist()])
    data = b"".join([unpack(b) for b in table["text"].to_pylist()])
    lengths, anchors, copies = (column(c, np.int32).astype(np.int64) for c in ("lengths", "anchors", "copies"))
    begins = np.cumsum(lengths) - lengths
    order, group = sorted_by_lead(data, begins + anchors)
    shared = np.zeros(len(lengths), bool)
    shared[order] = np.bincount(group)[group] > 1
    low, high = np.where(copies > 1, 0, -1), np.where(copies > 1, lengths - SPAN, -1)
    # Contexts of different batches may be equal; one of each is compared, and all of them repeat.
    texts: dict[bytes, int] = {}
    same = np.array([texts.setdefault(data[begins[k]:begins[k] + lengths[k]], k) for k in np.flatnonzero(shared)], np.int64)
    which = np.flatnonzero(shared)
    again = np.bincount(same, minlength=len(lengths)) > 1
    low[which], high[which] = np.where(again[same], 0, low[which]), np.where(again[same], lengths[which] - SPAN, high[which])
    once = np.fromiter(texts.values(), np.int64, len(texts))
    if len(once):
        first, last = repeated_ranges(b"".join(texts), lengths[once])
        open_ = (low[once] < 0) & (first >= 0)
        low[once[open_]], high[once[open_]] = first[open_], last[open_]
    of = np.repeat(np.arange(len(lengths)), copies)
    hit = low[of] >= 0
    of, start = of[hit], column("starts", np.int64)[hit]
    return pa.table({"id": column("ids", np.int64)[hit], "hash": column("hashes", np.int32)[hit],
                     "start": start + low[of], "stop": start + high[of] + SPAN})


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """id, hash, start and stop: stretches of bytes that repeated spans cover; they may overlap.

    ``texts`` has id (long), hash (int) and data (binary), none NULL; rows equal in both id and hash share their results.
    """
    size = texts.agg(F.count(F.lit(1)).alias("texts"), F.sum(F.octet_length("data")).alias("bytes")).first()
    total = size.bytes or 0
    buckets = total // BUCKET_BYTES + 1
    # A context begins about every half span.
    of_text = min(SAMPLED_ANCHORS, 2 * total // (GRAMS * max(size.texts, 1)) + 1)
    wanted = max(SAMPLED_TEXTS, buckets * SAMPLED_OF_BUCKET // of_text)
    sample = texts.where(F.pmod(F.xxhash64("id"), F.lit(max(size.texts // wanted, 1))) == 0).select("data")

    def sampled_contexts(data: bytes) -> Iterator[tuple[bytes, int]]:
        found = [np.concatenate(c) for c in zip(*contexts(data), strict=True)]
        for a, b, anchor in zip(*[c[::len(c) // SAMPLED_ANCHORS + 1].tolist() for c in found], strict=True):
            yield data[a:b], anchor - a

    def leads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text[at:at + LEAD] for data in batch.column(0).to_pylist() for text, at in sampled_contexts(data)]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["lead"])

    sampled = sorted(bytes(r.lead) for r in sample.mapInArrow(leads, "lead binary").collect())
    most = max(len(sampled) // buckets, SAMPLED_OF_BUCKET)
    frequent = {lead for lead, n in Counter(sampled).items() if n > most}

    def around_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {c for data in batch.column(0).to_pylist() for c in sampled_contexts(data) if c[0][c[1]:c[1] + LEAD] in frequent}
            yield pa.RecordBatch.from_arrays([pa.array([t for t, _ in found], pa.binary()), pa.array([at for _, at in found], pa.int32())],
                                             names=["text", "anchor"])

    around = sample.mapInArrow(around_frequent, "text binary, anchor int").collect() if frequent else []
    crowded = crowded_bytes({(bytes(r.text), r.anchor) for r in around}, most)
    sampled = [lead for lead in sampled if lead not in crowded]
    splitters = sorted({sampled[k * len(sampled) // buckets] for k in range(1, buckets)}) if sampled else []

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(splitters, crowded)
        for batch in batches:
            ids, hashes = batch.column("id").to_numpy(), batch.column("hash").to_numpy()
            for k, data in enumerate(batch.column("data")):
                packer.add(k, data.as_py())
                if packer.size >= BATCH_BYTES:
                    yield packer.packed(ids, hashes)
            yield packer.packed(ids, hashes)

    columns = ", ".join(f"{c} {'int' if c == 'bucket' else 'binary'}" for c in PACKED)
    packed = texts.select("id", "hash", "data").mapInArrow(pack, columns)
    return packed.groupBy("bucket").applyInArrow(_bucket_repeats, "id long, hash int, start long, stop long")


def _without(data: bytes, starts: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """The bytes outside the stretches, and how many separate runs were removed."""
    steps = np.zeros(len(data) + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, stops, -1)
    removed = np.cumsum(steps[:-1]) > 0
    runs = np.count_nonzero(removed[1:] & ~removed[:-1]) + int(removed[:1].any())
    return np.frombuffer(data, np.uint8)[~removed].tobytes(), runs


def without_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_bytes, kept (the bytes that stay) and n_spans (runs removed) for every document.

    Texts are taken as UTF-8 bytes and NULL as empty. Every row counts as a text of its own, so a repeated
    row of ``SPAN`` bytes or more loses everything. ``id_col`` holds integers; rows without one are told
    apart by their text. Removal may cut characters in two.
    """
    data = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    texts = docs.select(F.col(id_col).alias("doc"), F.coalesce(F.col(id_col).cast("long"), F.xxhash64(data)).alias("id"),
                        F.hash(data).alias("hash"), data.alias("data"))
    stretches = (repeated_stretches(texts).groupBy("id", "hash")
                 .agg(F.collect_list("start").alias("starts"), F.collect_list("stop").alias("stops")))

    @F.pandas_udf("kept binary, n_spans long")
    def cut(data: pd.Series, starts: pd.Series, stops: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(d, a, b) if a is not None else (d, 0) for d, a, b in zip(data, starts, stops, strict=True)],
                            columns=["kept", "n_spans"])

    joined = texts.join(stretches, ["id", "hash"], "left").withColumn("_cut", cut("data", "starts", "stops"))
    return joined.select(F.col("doc").alias(id_col), F.octet_length("data").cast("long").alias("n_bytes"), "_cut.kept", "_cut.n_spans")


def removed_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere, and the digest of what stays."""
    found = without_repeated_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), "n_spans",
                        F.sha2("kept", 256).alias("kept_sha256"))

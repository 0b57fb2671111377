"""Near-duplicate detection by SimHash with a Gray-order hierarchical index.

A fingerprint has 64 bits, each the majority vote of that bit over the hashes of a
text's word shingles. Two fingerprints are linked when at most ``max_distance`` bits
differ; links chain into groups.

To find links, the bits are cut into ``max_distance + 1`` blocks: linked
fingerprints agree in one block at least. For each block, the fingerprints are
rotated so that it leads, dealt out by it, and sorted by Gray rank. In that
order the fingerprints that share leading bits are adjacent, so they form a
tree whose upper nodes hold the shared bits. Pairs of nodes are
compared from the top; differences add up on the way down, and a pair
of whole groups is dropped once they exceed the limit. A pair of nodes
that earlier links already joined is dropped too, which keeps large groups of
near copies from growing into all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.session import run_folder
from tollgate.sources.tables import read_table

SEED = 42
WORDS_AT_ONCE = 1 << 17
PAIRS_AT_ONCE = 1 << 20
LEVEL_BITS = 6  # bits that each level of the tree adds


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text's word shingles, as a signed integer.

    A-Z are lower-cased and words are split at ASCII white space. Repeated
    shingles count each time. A text with fewer words is one shingle; a text
    without words (or NULL) has fingerprint zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total, ones = len(words) - width + 1, np.zeros(64, np.int64)
    for at in range(0, total, WORDS_AT_ONCE):
        part = words[at:at + WORDS_AT_ONCE + width - 1]
        shingles = map(b" ".join, zip(*[part[k:] for k in range(width)], strict=False))
        digests = b"".join(map(xxhash.xxh64_digest, shingles, repeat(SEED)))  # the highest byte of each comes first
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64).astype(np.float32)
        ones += (np.ones(len(bits), np.float32) @ bits)[::-1].astype(np.int64)  # exact: fewer than 2^24 shingles at once
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint_column(text: str | Column, shingle_words: int = 3) -> Column:
    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(text)


def gray_rank(values: np.ndarray) -> np.ndarray:
    """The position of each 64-bit value in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ (values >> np.uint64(shift))
    return values


class GrayIndex:
    """A tree over distinct fingerprints in Gray order that joins those within a distance.

    ``shared`` leading bits define the top nodes; only fingerprints under one
    top node are compared.
    """

    def __init__(self, values: np.ndarray, shared: int) -> None:
        self.values = values[np.argsort(gray_rank(values))]
        self.group = np.arange(len(values))
        bits = [*range(shared, 64, LEVEL_BITS), 64]
        prefixes = [self.values >> np.uint64(64 - b) if b else np.zeros_like(self.values) for b in bits]
        # The first leaf of each node, by level; a node's shared bits are its first leaf's.
        self.starts = [np.flatnonzero(np.r_[True, p[1:] != p[:-1]]) for p in prefixes]
        self.shared = [p[s] for p, s in zip(prefixes, self.starts, strict=True)]
        # The first child of each node, by level, and the end of the last node's children.
        self.children = [np.r_[np.searchsorted(low, high), len(low)]
                         for high, low in zip(self.starts, self.starts[1:], strict=False)]
        self._refresh()

    def _refresh(self) -> None:
        """The group of each node whose leaves are all in one group, else -1."""
        self.whole = []
        for starts in self.starts:
            low, high = np.minimum.reduceat(self.group, starts), np.maximum.reduceat(self.group, starts)
            self.whole.append(np.where(low == high, low, -1))

    def _join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            left, right = self.group[a], self.group[b]
            apart = left != right
            if not apart.any():
                return self._refresh()
            a, b, left, right = a[apart], b[apart], left[apart], right[apart]
            parent = np.arange(len(self.group))
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]

    def _child_pairs(self, level: int, a: np.ndarray, b: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of a child of a and a child of b, some at a time."""
        first, n_b = self.children[level], np.diff(self.children[level])[b]
        sizes = np.diff(first)[a] * n_b
        cuts = np.searchsorted(np.cumsum(sizes), np.arange(PAIRS_AT_ONCE, sizes.sum(), PAIRS_AT_ONCE))
        for rows in np.split(np.arange(len(a)), np.unique(cuts)):
            of = np.repeat(rows, sizes[rows])
            place = np.arange(len(of)) - np.repeat(np.cumsum(sizes[rows]) - sizes[rows], sizes[rows])
            yield first[a[of]] + place // n_b[of], first[b[of]] + place % n_b[of]

    def link(self, max_distance: int) -> np.ndarray:
        """Join everything within the distance; for each value in Gray order, the place of its group's first one."""
        last = len(self.starts) - 1
        for level in range(last - 1, -1, -1):  # small groups first: what they join is not compared again
            nodes = np.flatnonzero(np.diff(self.children[level]) > 1)
            for a, b in self._child_pairs(level, nodes, nodes):
                self._descend(level + 1, a[a < b], b[a < b], max_distance)
        return self.group

    def _descend(self, level: int, a: np.ndarray, b: np.ndarray, max_distance: int) -> None:
        near = np.bitwise_count(self.shared[level][a] ^ self.shared[level][b]) <= max_distance
        near &= (self.whole[level][a] != self.whole[level][b]) | (self.whole[level][a] < 0)
        a, b = a[near], b[near]
        if not len(a):
            return
        if level == len(self.starts) - 1:
            self._join(a, b)
            return
        for pair in self._child_pairs(level, a, b):
            self._descend(level + 1, *pair, max_distance)


def near_links(fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """a, b: links that join all fingerprints connected within the distance.

    ``fingerprints`` has one column of distinct values. Each value gets at most
    one link for each block, to the first member of its group there.
    """
    blocks = max_distance + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    column = F.col(fingerprints.columns[0])
    rotated = [F.struct(F.lit(k).alias("block"), column.alias("value"),
                        (F.shiftrightunsigned(F.shiftleft(column, edges[k]), 64 - (edges[k + 1] - edges[k]))).alias("lead"))
               for k in range(blocks)]
    dealt = (fingerprints.select(F.explode(F.array(*rotated)).alias("r")).select("r.*")
             .repartition("block", "lead").select("block", "value"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("block").to_numpy(), b.column("value").to_numpy()) for b in batches]
        if not parts:
            return
        block, values = np.concatenate([b for b, _ in parts]), np.concatenate([v for _, v in parts]).view(np.uint64)
        for k in range(blocks):
            turn, width = np.uint64(edges[k]), edges[k + 1] - edges[k]
            own = values[block == k]
            if not len(own):
                continue
            own = own << turn | own >> np.uint64(64 - edges[k]) if k else own
            index = GrayIndex(own, width)
            group = index.link(max_distance)
            linked = group != np.arange(len(group))
            ends = [index.values[linked], index.values[group[linked]]]
            ends = [v >> turn | v << np.uint64(64 - edges[k]) if k else v for v in ends]
            yield pa.RecordBatch.from_arrays([pa.array(v.view(np.int64)) for v in ends], names=["a", "b"])

    return dealt.mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """id, fingerprint (long), text_hash, component and component_id: the groups of near-duplicate documents.

    ``component_id`` is the smallest id reachable over links, the document's own
    included; it is NULL only where no document of the group has an id. Texts
    without words share fingerprint zero and link like any other. Repeated rows
    give repeated rows. ``component`` is one fingerprint of the group, and
    ``text_hash`` tells apart the texts of a repeated id.
    ``folder`` is a new shared folder for the fingerprints.
    """
    spark = docs.sparkSession
    (docs.select(F.col(id_col).alias("id"), fingerprint_column(text_col, shingle_words).alias("fingerprint"),
                 F.xxhash64(text_col).alias("text_hash")).write.parquet(folder))
    prints = spark.read.parquet(folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    groups = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    grouped = (distinct.join(groups, distinct.fingerprint == groups.node, "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fingerprint", "component", "component_id")
    return (prints.join(labels, "fingerprint")
            .select("id", "fingerprint", "text_hash", "component", "component_id"))


def without_near_duplicates(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                            shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """The rows of ``docs`` that stay: one document of each near-duplicate group, the one with the smallest id.

    Rows without an id go if their group has a document with one. Where texts in one group share
    the smallest id, or none has an id, the one with the smallest text hash stays. Rows that
    repeat both id and text stay or go together.
    """
    found = near_duplicates(docs, folder, id_col, text_col, shingle_words, max_distance)
    best = found.groupBy("component").agg(
        F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "text_hash")).alias("best"))
    keep = best.select(F.col("best.id").alias("_id"), F.col("best.text_hash").alias("_hash"))
    return docs.join(keep, docs[id_col].eqNullSafe(F.col("_id")) & (F.xxhash64(docs[text_col]) == F.col("_hash")), "left_semi")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document, for 3-word shingles and 3 bits."""
    found = near_duplicates(read_table(spark, data_dir, "documents"), run_folder(spark, "fingerprints"))
    return found.select(F.col("id").alias("doc_id"),
                        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")

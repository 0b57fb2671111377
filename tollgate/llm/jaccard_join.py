"""Documents whose sets of word n-grams are nearly equal, joined through prefix trees.

A text's set holds a hash of each distinct n-gram, in the order of the hashes. That order is the
same for all texts, so sets can be stored in a tree in which texts with equal first n-grams share
their upper nodes. A set is joined with all others by one walk down the tree: the overlap with a
shared stretch is counted once for every set below it, and a subtree is dropped when even its whole
remaining length could not bring the overlap up to the limit. So is a subtree that earlier links
already joined with the set, which keeps a large group of near copies from growing into all its pairs.

One tree can't hold a large corpus, so it is cut. Sets are dealt by their leading n-grams under
``ORDERS`` orders, ``LEADING`` at a time, and each task holds the tree of the sets that share them. Two sets
with 80 % of their n-grams in common are dealt together at least once but for a chance of 1e-11, whatever
their size. Orders are taken in turns. A turn leaves out sets whose partners all belong to their group
already, so that most sets of a group travel once or twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.components import connected_components
from tollgate.llm.words import in_parts, mixed, run_hashes
from tollgate.operators.joins import bounded_broadcast
from tollgate.session import run_folder
from tollgate.sources.tables import read_table

ORDERS = 48
LEADING = 4
TURNS = (0, 4, 12, ORDERS)  # the orders of each turn lie between two of these
TREE_SETS = 4096  # sets of one tree; larger groups are cut into parts
SEGMENT = 64  # n-grams of a node at most
NGRAMS_AT_ONCE = 1 << 16
MOST_BROADCAST = 500_000  # rows of the list of sets to join


def ngram_sets(texts: list[bytes | None], size: int = 5) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct n-grams.

    A-Z are lower-cased and words are split at ASCII white space. A text with fewer words is one n-gram; a
    text without words has none.
    """
    words = [(t or b"").lower().split() for t in texts]
    numbers, distinct = pd.factorize(np.array([w for own in words for w in own], dtype=object))
    hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)[numbers] if len(distinct) else np.zeros(0, np.uint64)
    ends = np.cumsum([len(own) for own in words]).tolist()
    return [np.unique(run_hashes(hashes[end - len(own):end], min(size, len(own)))) if own else hashes[:0] for own, end in zip(words, ends, strict=True)]


def leading_ngrams(sets: list[np.ndarray]) -> np.ndarray:
    """For each set that isn't empty and each order, a hash of its first n-grams under ``LEADING`` orders of their own."""
    rng = np.random.default_rng(20)
    turns = rng.integers(0, 2**64, (2, ORDERS * LEADING), np.uint64, endpoint=False)
    out = np.empty((len(sets), ORDERS), np.uint64)
    ends = np.cumsum([len(s) for s in sets])
    low = 0
    while low < len(sets):
        before = ends[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(ends, before + NGRAMS_AT_ONCE, "right")))
        ngrams = np.concatenate(sets[low:high])
        starts = np.r_[0, ends[low:high - 1] - before]
        for order in range(ORDERS):
            lead = np.full(high - low, order, np.uint64)
            for k in range(order * LEADING, (order + 1) * LEADING):
                first = np.minimum.reduceat((ngrams ^ turns[0, k]) * (turns[1, k] | np.uint64(1)), starts)
                lead = mixed(lead * np.uint64(0x9E3779B97F4A7C15) + first)
            out[low:high, order] = lead
        low = high
    return out.view(np.int64)


class PrefixTree:
    """A tree over distinct sets, each a sorted array that isn't empty, and the groups that links join them into."""

    def __init__(self, sets: list[np.ndarray], groups: np.ndarray) -> None:
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u8").tobytes())
        self.order, self.sets, self.groups = np.array(order), [sets[i] for i in order], groups[order]
        self._count_changes()
        sizes = np.array([len(s) for s in self.sets])
        shared = np.array([self._shared(a, b) for a, b in zip(self.sets, self.sets[1:], strict=False)], np.int64)
        nodes, segments, waiting = [], [], [(0, len(sets), 0, -1)]
        while waiting:  # parents come before children
            low, high, depth, parent = waiting.pop()
            common = int(shared[low:high - 1].min()) if high - low > 1 else int(sizes[low])
            end = min(common, depth + SEGMENT)
            leaf = high - low == 1 and end == common
            own = sizes[low:high]
            segments.append(self.sets[low][depth:end])
            if not leaf:
                cuts = [low, high] if end < common else [low, *(low + 1 + np.flatnonzero(shared[low:high - 1] == common)).tolist(), high]
                waiting += [(a, b, end, len(nodes)) for a, b in zip(cuts, cuts[1:], strict=False)]
            nodes.append((low, high, end, parent, leaf, own.min(), own.max()))
        self.low, self.high, self.depth, parents, leaf, self.least, self.most = np.array(nodes, np.int64).T
        self.leaf = leaf.astype(bool)
        self.segments = segments
        self.children = np.argsort(parents, kind="stable")
        self.first_child = np.searchsorted(parents[self.children], np.arange(len(nodes) + 1))

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray) -> int:
        """How many leading n-grams two sets share."""
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        return int(differ.argmax()) if differ.any() else n

    def _count_changes(self) -> None:
        self.changes = np.r_[0, np.cumsum(self.groups[1:] != self.groups[:-1])]

    def links(self, percent: int) -> Iterator[tuple[int, int]]:
        """Pairs of places in the given sets that join all sets linked at ``percent`` or more of their union."""
        for own in range(len(self.sets)):
            found = self._partners(own, percent)
            if len(found):
                joined, places = np.unique(self.groups[found], return_index=True)
                for other in found[places].tolist():
                    yield int(self.order[own]), int(self.order[other])
                self.groups[np.isin(self.groups, joined)] = self.groups[own]
                self._count_changes()

    def _partners(self, own: int, percent: int) -> np.ndarray:
        """Later sets linked with set ``own`` that aren't in its group yet."""
        mine, found = self.sets[own], []
        nodes, overlap = np.array([0]), np.array([0])
        while len(nodes):
            joined = (self.changes[self.high[nodes] - 1] == self.changes[self.low[nodes]]) & (self.groups[self.low[nodes]] == self.groups[own])
            open_ = ~joined & (self.high[nodes] - 1 > own)
            nodes, overlap = nodes[open_], overlap[open_]
            if not len(nodes):
                break
            parts = [self.segments[n] for n in nodes.tolist()]
            ends = np.cumsum([len(p) for p in parts])
            ngrams = np.concatenate(parts)
            place = np.searchsorted(mine, ngrams)
            equal = np.r_[0, np.cumsum(mine[np.minimum(place, len(mine) - 1)] == ngrams)]
            overlap = overlap + equal[ends] - equal[np.r_[0, ends[:-1]]]
            # What is left of this set behind the node's last n-gram, and of the longest set below the node.
            last = np.array([self.sets[a][d - 1] if d else 0 for a, d in zip(self.low[nodes].tolist(), self.depth[nodes].tolist(), strict=True)], np.uint64)
            rest = np.minimum(len(mine) - np.searchsorted(mine, last, "right"), self.most[nodes] - self.depth[nodes])
            near = (100 + percent) * (overlap + rest) >= percent * (len(mine) + self.least[nodes])
            nodes, overlap = nodes[near], overlap[near]
            found.append(self.low[nodes[self.leaf[nodes]]])
            counts = self.first_child[nodes + 1] - self.first_child[nodes]
            offsets = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            nodes, overlap = self.children[np.repeat(self.first_child[nodes], counts) + offsets], np.repeat(overlap, counts)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _stored_sets(docs: DataFrame, folder: str, id_col: str, text_col: str, size: int) -> DataFrame:
    """row (a number), id, size, key, leads and ngrams of each document, written to ``folder``; no key for empty sets."""
    kind = docs.schema[id_col].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches):
            sets = ngram_sets(batch.column("text").to_pylist(), size)
            full = [k for k, s in enumerate(sets) if len(s)]
            leads = [None] * len(sets)
            for k, lead in zip(full, leading_ngrams([sets[k] for k in full]), strict=True):
                leads[k] = lead
            data = [s.tobytes() for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array([xxhash.xxh3_128_digest(d) if d else None for d in data], pa.binary()),
                 pa.array(leads, pa.list_(pa.int64())), pa.array(data, pa.binary())], names=["id", "size", "key", "leads", "ngrams"])

    (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
     .mapInArrow(build, f"id {kind}, size long, key binary, leads array<long>, ngrams binary")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(folder))
    return docs.sparkSession.read.parquet(folder)


def _joined_pieces(pieces: DataFrame, percent: int) -> DataFrame:
    """a, b: links between the rows of each piece, found in the piece's tree."""

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(n).to_pylist() for n in ("lead", "piece", "row", "component", "ngrams")), strict=True)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, group in groupby(rows_of(batches), key=lambda r: r[:2]):
            _, _, rows, components, ngrams = zip(*group, strict=True)
            tree = PrefixTree([np.frombuffer(n, np.uint64) for n in ngrams], np.array(components))
            pairs = [(rows[a], rows[b]) for a, b in tree.links(percent)]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs, strict=True)], names=["a", "b"])

    return pieces.repartition("lead", "piece").sortWithinPartitions("lead", "piece").mapInArrow(link, "a long, b long")


def _shared_leads(distinct: DataFrame) -> DataFrame:
    """order, lead and row of every set that shares a lead with another one."""
    dealt = distinct.select("row", F.posexplode("leads").alias("order", "lead")).repartition("lead")
    return dealt.join(dealt.groupBy("lead").count().where("count > 1"), "lead", "left_semi")


def _pieces(shared: DataFrame, orders: tuple[int, int], last: bool) -> DataFrame:
    """lead, piece, row and component: the sets to join, for leads whose sets aren't one component yet.

    Groups beyond ``TREE_SETS`` are cut into parts, each joined with the group's first set. The last turn compares every two
    parts of groups that are still not one component.
    """
    dealt = shared if last else shared.where(F.col("order").between(orders[0], orders[1] - 1))
    groups = (dealt.groupBy("lead").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("hub"), F.min("order").alias("order"),
                                        F.sum(F.xxhash64("row").cast("decimal(20,0)")).alias("members"),
                                        (F.min("component") < F.max("component")).alias("apart"))
              .where("apart"))
    if last:  # earlier turns compared the smaller groups of their orders in full
        groups = groups.where((F.col("order") >= orders[0]) | (F.col("n") > TREE_SETS))
    # Orders that bring the same sets together count once.
    groups = groups.groupBy("n", "hub", "members").agg(F.min("lead").alias("lead"))
    parts = F.ceil(F.col("n") / TREE_SETS).cast("int")
    members = dealt.join(groups.select("lead", "hub", parts.alias("parts")), "lead")
    part, every = F.pmod(F.xxhash64("row"), "parts").cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    if last:
        piece = F.transform(every, lambda other: F.least(part, other) * F.col("parts") + F.greatest(part, other))
    else:
        piece = F.when(F.col("row") == F.col("hub"), every).otherwise(F.array(part))
    return members.select("lead", "row", "component", F.explode(piece).alias("piece"))


def similar_documents(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                      percent: int = 80) -> DataFrame:
    """id, n_ngrams and component_id of each row of ``docs``.

    Two texts are linked when the n-grams they share are at least ``percent`` (80 or more) of all their distinct n-grams;
    ``component_id`` is the smallest id reachable over links, the row's own included. A text without words, or NULL, has no
    n-grams and is linked with nothing. Repeated rows give repeated rows; rows without an id link like others, and their
    component is NULL only where no linked row has an id. ``folder`` is a new shared folder for the sets.
    """
    spark = docs.sparkSession
    stored = _stored_sets(docs, f"{folder}/sets", id_col, text_col, size)
    # Equal sets are one from here on.
    (stored.where("size > 0").groupBy("key").agg(F.min(F.struct("row", "leads")).alias("first"), F.min("id").alias("first_id"))
     .select("key", "first.row", "first.leads", "first_id").write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")
    _shared_leads(distinct).write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")
    components = spark.createDataFrame([], "row long, component long")
    for turn, orders in enumerate(zip(TURNS, TURNS[1:], strict=False)):
        known = shared.join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
        _pieces(known, orders, orders[1] == ORDERS).write.parquet(f"{folder}/pieces-{turn}")
        pieces = bounded_broadcast(spark.read.parquet(f"{folder}/pieces-{turn}"), MOST_BROADCAST)
        _joined_pieces(stored.select("row", "ngrams").join(pieces, "row"), percent).write.parquet(f"{folder}/links-{turn}")
        links = spark.read.parquet(f"{folder}/links-{turn}").union(components.where("row != component"))
        components = connected_components(links).toDF("row", "component")
    grouped = distinct.select("key", "row", "first_id").join(components, "row", "left").withColumn("component", F.coalesce("component", "row"))
    smallest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = grouped.join(smallest, "component").select("key", "component_id")
    return (stored.select("id", "size", "key").join(labels, "key", "left")
            .select("id", F.col("size").alias("n_ngrams"), F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def similar_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """doc_id, n_shingles and component_id of every document, for 5-word shingles and 80 % in common."""
    found = similar_documents(read_table(spark, data_dir, "documents"), run_folder(spark, "ngram-sets"))
    return found.select(F.col("id").alias("doc_id"), F.col("n_ngrams").alias("n_shingles"), "component_id")

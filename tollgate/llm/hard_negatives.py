"""Hard negatives for contrastive training, found through an inverted multi-index.

For an anchor, its best rows of the same label are positives. A hard negative of a positive is a
row of another label that scores close to it, but not so close that it is probably a positive
without its label.

Vectors are cut into two halves, each with its own small codebook. A pair of half codes is a cell.
The score of a row is the sum of two half scores, and a half score is at most the
one of the code plus the anchor half's length times the code's radius. A heap visits the cells of
a task in order of this bound; the search of an anchor ends once no unseen cell can
change its result, so the result is exact.

All rows are indexed and searched. Rows are dealt at random to shards, anchors to groups, and each
pair of a shard and a group is one piece of work. Pieces return their best few rows, which are
then merged. The negatives take a second pass, since their windows follow from the positives.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CODES = 16  # codes in each half's codebook
SAMPLE_ROWS = 10_000  # rows that the codebooks are fitted on; any codebook gives the same result
SHARD_ROWS = 65_536
GROUP_ANCHORS = 16_384
ROWS_AT_ONCE = 512
NONE = np.iinfo(np.int64).min


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str, label_col: str, scale: int) -> DataFrame:
    """id, label and vector, whose components are ``floor(scale * x)``.

    Rows with a NULL id, label or vector or any NULL or non-finite component are left out. Of rows that share an
    id, the one with the smallest label and vector stays.
    """
    finite = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    used = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(finite)
    scaled = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return (used.select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), scaled.alias("vector")).alias("row"))
            .groupBy("id").agg(F.min("row").alias("row")).select("id", "row.label", "row.vector"))


def _nearest(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return ((codes * codes).sum(axis=1) - 2 * points @ codes.T).argmin(axis=1)


def fit_codebooks(sample: np.ndarray, codes: int = CODES, steps: int = 10) -> list[np.ndarray]:
    """k-means centres of each half of the sampled vectors."""
    middle, books = (sample.shape[1] + 1) // 2, []
    for half in (sample[:, :middle], sample[:, middle:]):
        centres = half[np.linspace(0, len(half) - 1, min(codes, len(half))).astype(int)]
        for _ in range(steps):
            nearest = _nearest(half, centres)
            centres = np.array([half[nearest == k].mean(axis=0) if (nearest == k).any() else c for k, c in enumerate(centres)])
        books.append(centres)
    return books


class MultiIndex:
    """The cells of one shard. Vectors hold whole numbers, so that scores are exact."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: list[np.ndarray]) -> None:
        self.books, self.middle = books, books[0].shape[1]
        halves = vectors[:, :self.middle], vectors[:, self.middle:]
        codes = [_nearest(half, book) for half, book in zip(halves, books, strict=True)]
        self.radii = []
        for half, book, code in zip(halves, books, codes, strict=True):
            radius = np.full(len(book), -np.inf)
            np.maximum.at(radius, code, np.linalg.norm(half - book[code], axis=1))
            self.radii.append(radius)
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vectors = ids[order], labels[order], vectors[order]
        self.light, self.longest = self.vectors.astype(np.float32), float(np.linalg.norm(vectors, axis=1).max(initial=0))
        self.ends = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """(bound, first row, end) of each cell with rows, the highest bound first."""
        bounds, orders = [], []
        for half, book, radius in zip((anchor[:self.middle], anchor[self.middle:]), self.books, self.radii, strict=True):
            used = np.flatnonzero(radius >= 0)
            bound = book[used] @ half + np.linalg.norm(half) * radius[used]
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            orders.append(used[order].tolist())
        (left, right), (codes, others) = bounds, orders
        heap = [(-left[0] - right[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            # Each pair is pushed once: along the first row, and down from every place.
            if i == 0 and j + 1 < len(right):
                heapq.heappush(heap, (-left[0] - right[j + 1], 0, j + 1))
            if i + 1 < len(left):
                heapq.heappush(heap, (-left[i + 1] - right[j], i + 1, j))
            cell = codes[i] * len(self.books[1]) + others[j]
            if self.ends[cell] < self.ends[cell + 1]:
                yield -bound, self.ends[cell], self.ends[cell + 1]

    def search(self, anchor: np.ndarray, wanted: list[tuple]) -> list[tuple[np.ndarray, np.ndarray]]:
        """(scores, ids) of the first ``count`` rows for each (count, rows allowed) in ``wanted``.

        The second part is a function of ids, labels and scores that returns which rows may be taken. Higher
        scores come first, then smaller ids.
        """
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        reach = float(np.linalg.norm(anchor)) * self.longest
        # Whole numbers below 2**24 are exact in 32 bits, and no partial sum of a score exceeds the reach.
        vectors = self.light if reach < 1 << 24 else self.vectors
        anchor_row = anchor.astype(vectors.dtype)
        waiting, size, at_once, open_ = [], 0, ROWS_AT_ONCE, list(range(len(wanted)))
        cells = self.cells(anchor)
        while open_:
            bound, low, high = next(cells, (-np.inf, 0, 0))
            if size >= at_once or bound == -np.inf:
                rows = np.concatenate([np.arange(a, b) for a, b in waiting]) if waiting else np.zeros(0, int)
                scores = np.rint(vectors[rows] @ anchor_row).astype(np.int64)
                ids, labels = self.ids[rows], self.labels[rows]
                for k in open_:
                    count, allowed = wanted[k]
                    own = np.flatnonzero(allowed(ids, labels, scores))
                    if len(own) > count:  # rows below the last place can't stay
                        own = own[scores[own] >= np.partition(scores[own], -count)[-count]]
                    all_scores, all_ids = np.r_[found[k][0], scores[own]], np.r_[found[k][1], ids[own]]
                    first = np.lexsort((all_ids, -all_scores))[:count]
                    found[k] = all_scores[first], all_ids[first]
                # A full list is certain once its last score lies above every bound that is left.
                open_ = [k for k in open_ if bound > -np.inf and (len(found[k][0]) < wanted[k][0] or found[k][0][-1] <= bound + 1e-9 * (1 + reach))]
                waiting, size, at_once = [], 0, 4 * at_once
            waiting.append((low, high))
            size += high - low
        return found


def _column_vectors(batch: pa.Table, name: str, width: int) -> np.ndarray:
    """The vectors of a column; shorter ones are filled up with zeros."""
    column = batch.column(name).combine_chunks()
    ends = np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))
    lengths = np.diff(np.r_[0, ends])
    out = np.zeros((len(lengths), width))
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out[rows, np.arange(len(rows)) - np.repeat(ends - lengths, lengths)] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _searched(anchors: DataFrame, rows: DataFrame, shards: int, groups: int, books: list[np.ndarray], width: int, wanted) -> DataFrame:
    """anchor_id, part, score and id: each shard's first rows for what ``wanted`` asks of an anchor.

    ``wanted`` turns an anchor's id, label and positive scores into the requests of a search; ``part`` is the
    number of the request.
    """
    schema = "anchor_id long, part int, score long, id long"
    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    group = F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")
    dealt_rows = rows.select("id", "label", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    dealt_anchors = anchors.select("id", "label", "vector", "scores", group.alias("group"),
                                   F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))

    def search(own: pa.Table, shard_rows: pa.Table) -> pa.Table:
        out = [np.zeros((0, 4), np.int64)]
        if own.num_rows and shard_rows.num_rows:
            index = MultiIndex(shard_rows.column("id").to_numpy(), shard_rows.column("label").to_numpy(),
                               _column_vectors(shard_rows, "vector", width), books)
            for key, label, scores, vector in zip(own.column("id").to_pylist(), own.column("label").to_pylist(), own.column("scores").to_pylist(),
                                                  _column_vectors(own, "vector", width), strict=True):
                for part, (found, ids) in enumerate(index.search(vector, wanted(key, label, scores))):
                    out.append(np.column_stack([np.full(len(ids), key), np.full(len(ids), part), found, ids]))
        columns = np.concatenate(out).T
        return pa.table({"anchor_id": columns[0], "part": columns[1].astype(np.int32), "score": columns[2], "id": columns[3]})

    return (dealt_anchors.groupBy("shard", "group").cogroup(dealt_rows.groupBy("shard", "group"))
            .applyInArrow(search, schema))


def _first(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` rows of each anchor and part, with their place from 1."""
    place = F.row_number().over(Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "id"))
    return found.withColumn("place", place).where(F.col("place") <= count)


def hard_negatives(rows: DataFrame, folder: str, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   anchor_step: int = 50, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95,
                   scale: int = 256) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Anchors are the rows whose id is divisible by ``anchor_step``. A score is the inner product of vectors of whole
    numbers, ``floor(scale * x)``. Higher scores come first, then smaller ids. The first ``positives`` other rows of
    the anchor's label are its positives; for each, the first ``negatives`` rows of other labels whose score is
    ``low_percent`` to ``high_percent`` of the positive's are returned, ``rank`` counting from 1. A positive whose
    score is negative has none.

    Rows that :func:`usable_vectors` leaves out take no part. Vectors shorter than the longest count as filled
    up with zeros. An empty table gives no rows. ``folder`` is a new shared folder for the scaled vectors.
    """
    spark = rows.sparkSession
    usable_vectors(rows, id_col, vector_col, label_col, scale).write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    total, width = stored.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not total:
        return spark.createDataFrame([], schema)
    sample = stored.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").toArrow()
    books = fit_codebooks(_column_vectors(sample, "vector", max(2, width)))
    # Small tables are cut further, so that all tasks have work.
    tasks, expected = int(spark.conf.get("spark.sql.shuffle.partitions")), total / anchor_step
    groups = max(ceil(expected / GROUP_ANCHORS), min(4, ceil(expected / 256)))
    shards = max(ceil(total / SHARD_ROWS), min(ceil(tasks / groups), ceil(total / 4096)))
    anchors = spark.read.parquet(f"{folder}/vectors").where(F.col("id") % anchor_step == 0)

    def same_label(key, label, scores):
        return [(positives, lambda ids, labels, found: (labels == label) & (ids != key))]

    def in_windows(key, label, scores):
        return [(negatives, lambda ids, labels, found, s=s: (labels != label) & (low_percent * s <= 100 * found) & (100 * found <= high_percent * s))
                for s in scores]

    _first(_searched(anchors.withColumn("scores", F.array().cast("array<long>")), stored, shards, groups, books, max(2, width), same_label),
           positives).write.parquet(f"{folder}/positives")
    best = spark.read.parquet(f"{folder}/positives")
    scores = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("place", "score"))).alias("best"))  # at most ``positives`` each
    windows = anchors.join(scores, anchors["id"] == scores["anchor_id"]).withColumn("scores", F.col("best.score"))
    found = _first(_searched(windows, stored, shards, groups, books, max(2, width), in_windows), negatives)
    paired = found.select("anchor_id", (F.col("part") + 1).alias("number"), F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                          F.col("score").alias("negative_score"))
    return (best.select("anchor_id", F.col("place").alias("number"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
            .join(paired, ["anchor_id", "number"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))

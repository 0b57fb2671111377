"""Benchmark decontamination: finding short test items inside long documents.

An item is contained in a document when at least ``threshold`` of its distinct
word shingles occur there, wherever they stand. An item of fewer words than a shingle is
one shingle of its own length, and in scripts without spaces each character counts as a word. Comparing whole sets by MinHash
fails here, as a document is many times larger than an item, so the
search is for containment and partitioned by the items' size: items of
similar shingle counts share one sketch length, long enough that a document which
contains the item must hold one of the item's smallest hashes. Documents pass that
filter in one scan without a shuffle, and no contained item is missed. The few
candidates are then compared shingle by shingle, as words.

The items reach the tasks in blocks of bounded size. A benchmark of several blocks takes a scan
for each, whose finds are stored before the next block is read.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.words import WORD_OR_CHARACTER, run_hashes, word_hashes
from tollgate.session import run_folder
from tollgate.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD = 0.8
CHARS_PER_BLOCK = 1 << 25  # of benchmark text that is sent to the executors at once
FILTER_BITS = 20  # at least; more for many hashes, so that few hashes pass by chance


def _shingles(words: list[str], size: int) -> Iterator[tuple[str, ...]]:
    return zip(*[words[k:] for k in range(size)], strict=False)


def sketch_length(shingles: int, threshold: float) -> int:
    """How many of an item's smallest hashes to look for.

    Sizes are partitioned by doubling. A document may lack ``n - ceil(threshold * n)``
    of n shingles, so one more than the largest size of the partition allows is always hit.
    """
    largest = (1 << shingles.bit_length()) - 1
    return min(shingles, largest - math.ceil(threshold * largest) + 1)


@dataclass(frozen=True)
class ItemIndex:
    """Sketches of a bounded block of test items, with the items' texts for the exact check."""

    ids: list
    texts: list[str]
    copies: list[int]  # how often the item's row is repeated
    hashes: np.ndarray  # sorted sketch hashes
    owners: np.ndarray  # the item of each hash
    sizes: tuple[int, ...]  # the lengths of shingles among the items
    shingle_words: int
    threshold: float

    @classmethod
    def build(cls, items: list[tuple], shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD) -> ItemIndex:
        """The index of items given as id, text and number of copies; those without a word are left out."""
        kept, hashes, owners, sizes = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], set()
        for item in items:
            words = word_hashes(item[1], cut_unspaced=True)
            if len(words):
                size = min(shingle_words, len(words))
                sizes.add(size)
                smallest = np.unique(run_hashes(words, size))
                smallest = smallest[:sketch_length(len(smallest), threshold)]
                hashes.append(smallest)
                owners.append(np.full(len(smallest), len(kept)))
                kept.append(item)
        hashes, owners = np.concatenate(hashes), np.concatenate(owners)
        order = np.argsort(hashes, kind="stable")
        ids, texts, copies = ([item[k] for item in kept] for k in range(3))
        return cls(ids, texts, copies, hashes[order], owners[order], tuple(sorted(sizes)), shingle_words, threshold)

    def filter(self) -> np.ndarray:
        """For each leading part of a hash whether a sketch hash has it."""
        bits = max(FILTER_BITS, len(self.hashes).bit_length() + 4)
        table = np.zeros(1 << bits, bool)
        table[self.hashes >> np.uint64(64 - bits)] = True
        return table

    def shingles(self, item: int) -> set[tuple[str, ...]]:
        words = WORD_OR_CHARACTER.findall(self.texts[item].lower())
        return set(_shingles(words, min(self.shingle_words, len(words))))

    def search(self, text: str | None, table: np.ndarray) -> list[tuple]:
        """The ids of the items that the text contains, each with its share of shingles found."""
        words = word_hashes(text, cut_unspaced=True)
        hashes = np.concatenate([np.zeros(0, np.uint64), *[run_hashes(words, size) for size in self.sizes]])
        hashes = np.unique(hashes[table[hashes >> np.uint64(65 - len(table).bit_length())]])
        low, high = np.searchsorted(self.hashes, hashes), np.searchsorted(self.hashes, hashes, side="right")
        candidates = {int(k) for a, b in zip(low, high, strict=True) for k in self.owners[a:b]}
        if not candidates:
            return []
        wanted, sizes = defaultdict(list), {}
        for k in candidates:
            shingles = self.shingles(k)
            sizes[k] = len(shingles)
            for shingle in shingles:
                wanted[shingle].append(k)
        found = dict.fromkeys(candidates, 0)
        written = WORD_OR_CHARACTER.findall(text.lower())
        for shingle in {s for size in self.sizes for s in _shingles(written, size) if s in wanted}:
            for k in wanted[shingle]:
                found[k] += 1
        shares = {k: n / sizes[k] for k, n in found.items()}
        return [(self.ids[k], share) for k, share in sorted(shares.items()) if share >= self.threshold
                for _ in range(self.copies[k])]


def item_blocks(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> list[DataFrame]:
    """id, text and copies of the test items, in blocks of about ``CHARS_PER_BLOCK`` characters.

    NULL texts cannot be found and are left out; repeated rows are counted.
    """
    items = (benchmark.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
             .groupBy("id", "text").agg(F.count(F.lit(1)).alias("copies")))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = total // CHARS_PER_BLOCK + 1
    return [items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k) for k in range(blocks)]


def _found_by_block(blocks: list[DataFrame], search: Callable[[ItemIndex], DataFrame]) -> DataFrame:
    """What ``search`` finds for every block; where there are several, the driver holds one at a time."""
    if len(blocks) == 1:
        return search(ItemIndex.build(blocks[0].collect()))
    spark = blocks[0].sparkSession
    folder = run_folder(spark, "test-items")
    for block in blocks:
        search(ItemIndex.build(block.collect())).write.mode("append").parquet(folder)
    return spark.read.parquet(folder)


def contained_items(text: str | Column, index: ItemIndex, id_type: str = "long") -> Column:
    """For each whole text an array of the items of ``index`` that it contains: item_id and containment."""
    @F.pandas_udf(f"array<struct<item_id: {id_type}, containment: double>>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = index.filter()
        for texts in batches:
            yield pd.Series([[{"item_id": i, "containment": share} for i, share in index.search(t, table)]
                             for t in texts], dtype=object)

    return search(text)


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """id, item_id and containment for each document and test item that it contains.

    Repeated documents or items repeat their rows, and a NULL id is passed on like any other.
    Documents without text, and empty tables, give no rows.
    """
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    found = _found_by_block(item_blocks(benchmark, item_id_col, item_text_col), lambda index: docs.select(
        F.col(id_col).alias("_id"), F.explode(contained_items(text_col, index, item_type)).alias("_item")))
    return found.select(F.col("_id").alias(id_col), "_item.item_id", "_item.containment")


def without_test_items(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text contains no test item."""
    item_type = benchmark.schema[item_id_col].dataType.simpleString()
    blocks = item_blocks(benchmark, item_id_col, item_text_col)
    if len(blocks) == 1:
        return docs.where(F.size(contained_items(docs[text_col], ItemIndex.build(blocks[0].collect()), item_type)) == 0)
    digest = F.sha2(docs[text_col], 256)
    found = _found_by_block(blocks, lambda index: docs.where(
        F.size(contained_items(docs[text_col], index, item_type)) > 0).select(digest.alias("_digest")).distinct())
    return docs.join(found, digest == found["_digest"], "left_anti")


def contaminated_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that contains a benchmark item, with the items."""
    return contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

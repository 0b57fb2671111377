"""Exact deduplication by sorting content.

Texts are equal when their UTF-8 bytes agree after lower-casing A-Z. Copies
within one Arrow batch are collapsed first, so a text that makes up a third of
the corpus reaches the sort as a few rows. The rest are range-partitioned by
sampled splitters and sorted externally by Spark; equal texts then lie side by
side, and each text is compared in full with its neighbour.

The sort key is the first ``HEAD_BYTES`` normalised bytes followed by the
digest of the whole text: its size is bounded, so the sampled splitters stay
small however long the texts are, and texts sharing a long opening still sort
apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tollgate.session import run_folder
from tollgate.sources.tables import read_table

HEAD_BYTES = 64


def _quoted(name: str) -> Column:
    """The column of this very name, dots and all."""
    return F.col("`" + name.replace("`", "``") + "`")


def _preferred_first(ids: list, rows: list[int], largest: bool) -> list[int]:
    """Row numbers with the preferred id first; rows without an id come last."""
    named = sorted((i for i in rows if ids[i] is not None), key=lambda i: ids[i], reverse=largest)
    return named + [i for i in rows if ids[i] is None]


def _sorted_texts(docs: DataFrame, id_col: str, text_col: str, payload: list[str], largest: bool) -> DataFrame:
    """One row per text and Arrow batch, range-partitioned and sorted so that equal texts are adjacent.

    Columns: head, digest, text (bytes as they came, NULL kept), ids (the copies
    in that batch, preferred one first) and row (the payload of the preferred one).
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"),
                         F.struct(F.lit(0).alias("_"), *[_quoted(c).alias(f"c{i}") for i, c in enumerate(payload)]).alias("row"))
    schema = T.StructType([T.StructField("head", T.BinaryType()), T.StructField("digest", T.BinaryType()),
                           source.schema["text"], T.StructField("ids", T.ArrayType(source.schema["id"].dataType)),
                           source.schema["row"]])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_pylist()
            groups: dict[bytes, list[int]] = {}
            for i, text in enumerate(batch.column("text").to_pylist()):
                groups.setdefault((text or b"").lower(), []).append(i)
            members = [_preferred_first(ids, rows, largest) for rows in groups.values()]
            first = pa.array([rows[0] for rows in members], pa.int64())
            id_type = batch.schema.field("id").type
            yield pa.RecordBatch.from_arrays([
                pa.array([text[:HEAD_BYTES] for text in groups], pa.binary()),
                pa.array([hashlib.sha256(text).digest() for text in groups], pa.binary()),
                batch.column("text").take(first),
                pa.array([[ids[i] for i in rows] for rows in members], pa.list_(id_type)),
                batch.column("row").take(first)], names=["head", "digest", "text", "ids", "row"])

    best = F.col("ids")[0]
    return (source.mapInArrow(collapse, schema).repartitionByRange("head", "digest")
            .sortWithinPartitions("head", "digest", best.desc_nulls_last() if largest else best.asc_nulls_last()))


class _Neighbours:
    """Compares each text of a sorted stream with the one before it, across batches."""

    def __init__(self) -> None:
        self.text: bytes | None = None
        self.digest: bytes | None = None
        self.variant = 0

    def starts_group(self, digest: bytes, text: bytes | None) -> bool:
        text = (text or b"").lower()
        if text == self.text:
            return False
        # Different texts with one digest would still be told apart, by their variant.
        self.variant = self.variant + 1 if digest == self.digest else 0
        self.text, self.digest = text, digest
        return True


def distinct_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       keep: str = "smallest") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns: one for each different text.

    ``keep`` names which id stays of equal texts, ``smallest`` or ``largest``; a
    row without an id stays only if none of its copies has one. NULL counts as
    the empty text. Repeated rows leave one row; an empty table stays empty.
    """
    others = [c for c in docs.columns if c != text_col]
    ordered = _sorted_texts(docs, id_col, text_col, others, keep == "largest")

    def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours = _Neighbours()
        for batch in batches:
            first = [neighbours.starts_group(d, t) for d, t in
                     zip(batch.column("digest").to_pylist(), batch.column("text").to_pylist(), strict=True)]
            yield batch.select(["text", "row"]).filter(pa.array(first, pa.bool_()))

    kept = ordered.select("digest", "text", "row").mapInArrow(heads, ordered.select("text", "row").schema)
    columns = {c: F.col(f"row.c{i}") for i, c in enumerate(others)} | {text_col: F.col("text").cast("string")}
    return kept.select(*[columns[c].alias(c) for c in docs.columns])


def exact_copies(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text",
                 keep: str = "smallest") -> DataFrame:
    """One row per document: its id, keep_id, group_size, kept and text_sha256.

    ``keep_id`` is the id that stays of the document's equal texts and ``kept``
    marks that row; of repeated rows with that id, one is marked. NULL counts as
    the empty text, and rows without an id belong to groups like any other.
    ``folder`` is a new shared folder for the sorted groups (ids and digests only).
    """
    ordered = _sorted_texts(docs, id_col, text_col, [], keep == "largest")
    id_type = ordered.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField("digest", T.BinaryType()), T.StructField("variant", T.IntegerType()),
                           T.StructField("head", T.BooleanType()), T.StructField("keep_id", id_type),
                           T.StructField("ids", T.ArrayType(id_type))])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        neighbours, keep_id = _Neighbours(), None
        for batch in batches:
            head, variant, keeper = [], [], []
            for digest, text, ids in zip(*[batch.column(c).to_pylist() for c in ("digest", "text", "ids")], strict=True):
                head.append(neighbours.starts_group(digest, text))
                keep_id = ids[0] if head[-1] else keep_id
                variant.append(neighbours.variant)
                keeper.append(keep_id)
            ids = batch.column("ids")
            yield pa.RecordBatch.from_arrays(
                [batch.column("digest"), pa.array(variant, pa.int32()), pa.array(head, pa.bool_()),
                 pa.array(keeper, ids.type.value_type), ids], names=schema.names)

    ordered.select("digest", "text", "ids").mapInArrow(label, schema).write.parquet(folder)
    groups = docs.sparkSession.read.schema(schema).parquet(folder)
    sizes = groups.groupBy("digest", "variant").agg(F.sum(F.size("ids")).cast("long").alias("group_size"))
    return (groups.join(sizes, ["digest", "variant"])
            .select("*", F.posexplode("ids").alias("place", "id"))
            .select(F.col("id").alias(id_col), "keep_id", "group_size",
                    (F.col("head") & (F.col("place") == 0)).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256")))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts among all documents; the largest id of each group stays."""
    return exact_copies(read_table(spark, data_dir, "documents"), run_folder(spark, "exact-copies"), keep="largest")

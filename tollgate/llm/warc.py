"""Fixity audit of WARC archives with Merkle trees.

Each record of an archive file is hashed, records are grouped by fixed byte ranges in the order
of their offsets, and ranges into wider ones, up to one root for each file. Two
replicas are compared from the roots: only branches whose hashes differ are opened, down to the records
that were altered or lost. Record contents are hashed where they are read; everything after
that, the shuffles included, handles hashes only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_BITS = 20  # the lowest ranges span 2**20 bytes
FAN_BITS = 4  # each wider range spans 2**4 ranges of the level below
VERSION = "WARC/1."  # every record starts with it


def response_record(url: str, body: str, record_id: str) -> Column:
    """The bytes of a WARC/1.1 response record for a page; NULL parts count as empty."""
    url, body, record_id = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (url, body, record_id))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:"), record_id,
                    F.lit(">\r\nWARC-Target-URI: "), url, F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
                    F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    return F.concat(head, body, F.lit("\r\n\r\n")).cast("binary")


def digest(content: Column | str) -> Column:
    """The SHA-256 hash of a record's bytes in hexadecimal digits; NULL counts as empty."""
    return F.sha2(F.coalesce(content, F.lit(b"")), 256)


def placed(records: DataFrame, *order: str, by: str = "file") -> DataFrame:
    """``records`` with their ``offset``, the summed ``length`` of those before them in their file."""
    before = Window.partitionBy(by).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0)))


def scan_archive(spark: SparkSession, path: str) -> DataFrame:
    """file, offset, length and digest of each record in the WARC files at ``path``, a folder or pattern.

    Large plain files are read in parts by several tasks, gzip files as a stream by one, and no task holds more
    than a few records. Offsets count uncompressed bytes. Files are known by their names without folders. A record whose
    content holds ``WARC/1.`` itself is hashed in parts, each at its own offset, and what precedes a file's
    first record is a part as well, with a hash that no record shares. Empty files have no rows.
    """
    parts = spark.read.option("lineSep", VERSION).text(path).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("number"),
        F.octet_length("value").alias("size"), digest(F.concat(F.lit(VERSION.encode()), F.col("value").cast("binary"))).alias("digest"))
    # The separator stands before each part but a file's first, whose length therefore lacks it.
    starts = placed(parts.withColumn("length", F.col("size") + len(VERSION)), "block", "number", by="path")
    first = F.col("offset") == 0
    return (starts.where(~first | (F.col("size") > 0))
            .select("file", F.when(first, 0).otherwise(F.col("offset") - len(VERSION)).alias("offset"),
                    F.when(first, F.col("size")).otherwise(F.col("length")).alias("length"),
                    F.when(first, F.sha2("digest", 256)).otherwise(F.col("digest")).alias("digest")))


def _parents(nodes: DataFrame, bits: int) -> DataFrame:
    """The next level: each node hashes its children's places and hashes in order."""
    children = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))),
                           lambda c: F.concat_ws(":", c["place"], c["digest"]))
    return (nodes.groupBy("replica", "file", F.shiftright("place", bits).alias("parent"))
            .agg(F.sha2(F.concat_ws(",", children), 256).alias("digest"))
            .select("replica", "file", F.col("parent").alias("place"), "digest"))


def _differing(nodes: DataFrame) -> DataFrame:
    """file and place of the nodes that the replicas don't share, with both sides' hashes."""
    side = [F.array_sort(F.collect_list(F.when(F.col("replica") == k, F.col("digest")))).alias(c)
            for k, c in enumerate(("expected", "found"))]
    return nodes.groupBy("file", "place").agg(*side).where(F.col("expected") != F.col("found"))


def audit_replica(archive: DataFrame, replica: DataFrame, folder: str) -> DataFrame:
    """``audit_digests`` of two replicas with the columns file, offset and content (a record's bytes)."""
    return audit_digests(*[r.select("file", "offset", digest("content").alias("digest")) for r in (archive, replica)], folder)


def audit_digests(archive: DataFrame, replica: DataFrame, folder: str) -> DataFrame:
    """file, offset, fault, expected and found for each record in which ``replica`` departs from ``archive``.

    Both have the columns file, offset and digest, as ``scan_archive`` returns them. ``fault`` is
    ``altered``, ``missing`` or ``unexpected``; ``expected`` and ``found`` are the
    hashes of the records at that offset, joined by commas where an offset repeats. NULL contents count as
    empty, and NULL files and offsets are places of their own. Equal replicas give
    no rows. ``folder`` is a new shared folder for the trees.
    """
    spark = archive.sparkSession
    both = [r.select(F.lit(k).alias("replica"), "file", F.col("offset").cast("long").alias("place"),
                     "digest") for k, r in enumerate((archive, replica))]
    both[0].unionAll(both[1]).write.parquet(f"{folder}/level-0")
    levels = [spark.read.parquet(f"{folder}/level-0")]
    last = levels[0].agg(F.max("place")).first()[0] or 0
    shifts = [RANGE_BITS]
    while last >> sum(shifts):
        shifts.append(FAN_BITS)
    for k, bits in enumerate(shifts, 1):
        _parents(levels[-1], bits).write.parquet(f"{folder}/level-{k}")
        levels.append(spark.read.parquet(f"{folder}/level-{k}"))

    wrong = _differing(levels.pop())
    while levels:
        opened = wrong.select(F.col("file").alias("_file"), F.col("place").alias("_place"))
        below = levels.pop()
        inside = below["file"].eqNullSafe(F.col("_file")) & F.shiftright(below["place"], shifts.pop()).eqNullSafe(F.col("_place"))
        wrong = _differing(below.join(opened, inside, "left_semi"))
    fault = (F.when(F.size("found") == 0, "missing").when(F.size("expected") == 0, "unexpected").otherwise("altered"))
    return wrong.select("file", F.col("place").alias("offset"), fault.alias("fault"),
                        F.array_join("expected", ",").alias("expected"), F.array_join("found", ",").alias("found"))

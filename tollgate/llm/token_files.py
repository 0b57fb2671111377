"""Counting documents and their tokens in flat token files that have no index.

Such a file is a plain run of fixed-width token ids, with an end-of-document id after each
document. Files are cut into blocks that tasks read on their own, each finding its separators
with one array comparison. A document may span any number of blocks, so a prefix scan
over the blocks' totals carries the last separator and the document number forward.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_BYTES = 1 << 24


def list_token_files(spark: SparkSession, path: str) -> DataFrame:
    """path and length (bytes) of the files in a folder or of a pattern; contents are not read."""
    return spark.read.format("binaryFile").load(path).select("path", "length")


def token_documents(files: DataFrame, separator: int, folder: str, token_type: str = "uint16",
                    block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """path, document, first_token, n_tokens and ended for each document of the files (path and length).

    Documents are numbered from 0 in each file; ``n_tokens`` leaves out the separator. A separator right after another
    ends an empty document. Tokens after the last separator are a document with ``ended`` false. Empty files have no
    documents, bytes too few for a last token are ignored, and a file listed twice counts once.
    ``folder`` is a new shared folder for the positions of the separators.
    """
    width = np.dtype(token_type).itemsize
    step = block_bytes // width
    sized = files.groupBy("path").agg(F.floor(F.max("length") / width).alias("tokens")).where("tokens > 0")
    blocks = (sized.select("path", "tokens", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / step))).alias("block"))
              .repartition("path", "block"))

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        for frame in frames:
            for path, tokens, block in frame[["path", "tokens", "block"]].itertuples(index=False):
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as f:
                    data = f.read_at(min(step, tokens - block * step) * width, block * step * width)
                ends = np.flatnonzero(np.frombuffer(data, token_type) == separator) + block * step
                yield pd.DataFrame({"path": [path], "tokens": [tokens], "block": [block], "ends": [ends]})

    blocks.mapInPandas(scan, "path string, tokens long, block long, ends array<long>").write.parquet(folder)
    scanned = files.sparkSession.read.parquet(folder)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("path", "block", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("document"),
        F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("before"))
    # The last block also ends what follows the file's last separator, if anything does.
    is_last = (F.col("block") + 1) * step >= F.col("tokens")
    previous = F.coalesce(F.array_max("ends"), F.col("before"))
    open_end = F.when(is_last & (previous < F.col("tokens") - 1), F.array("tokens")).otherwise(F.array().cast("array<long>"))
    stitched = scanned.join(carried, ["path", "block"]).withColumn("stops", F.concat("ends", open_end))
    starts = F.concat(F.array("before"), "stops")
    return (stitched.select("path", "tokens", "document", starts.alias("starts"), F.posexplode("stops").alias("k", "stop"))
            .select("path", (F.col("document") + F.col("k")).alias("document"),
                    (F.get("starts", F.col("k")) + 1).alias("first_token"),
                    (F.col("stop") - F.get("starts", F.col("k")) - 1).alias("n_tokens"),
                    (F.col("stop") < F.col("tokens")).alias("ended")))

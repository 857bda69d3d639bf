"""Plain text files as tables of lines, each with its number and byte position.

Spark reads a large file as many blocks at once.  Each task counts lines and bytes within its blocks; sums over the blocks before
then give every line its place in the whole file.  No text is shuffled to find it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyline.session import ship_code


def placed_in_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each line's number and first byte within its block; a task's rows come block by block, in order."""
    last, lines, size = None, 0, 0  # the block at the end of the batch before, and how much of it has passed
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        path, block = batch.column("path"), batch.column("block").to_numpy()
        new = np.append(True, (block[1:] != block[:-1]) | np.asarray(pc.not_equal(path.slice(1), path.slice(0, n - 1))))
        new[0] = last != (path[0].as_py(), int(block[0]))
        ends = np.cumsum(pc.binary_length(batch.column("line")).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        begins = np.append(0, ends[:-1])
        starts = np.flatnonzero(new)
        own = np.searchsorted(starts, np.arange(n), "right")  # 0: the block goes on from the batch before
        line_in = np.arange(n) - np.append(-lines, starts)[own]
        byte_in = begins - np.append(-size, begins[starts])[own]
        last, lines, size = (path[n - 1].as_py(), int(block[-1])), int(line_in[-1]) + 1, int(byte_in[-1] + ends[-1] - begins[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(line_in), pa.array(byte_in)], names=["path", "block", "line", "line_in", "byte_in"])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Rows (path, line_no, byte_pos, line) of all uncompressed UTF-8 files under ``path``.

    Lines are numbered from 1 and bytes from 0 within each file.  Only a newline ends a line, so carriage returns stay in the text; empty
    lines count, and nothing follows the last newline.  A byte order mark belongs to the first line.
    """
    ship_code(sys.modules[__name__])
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"),
                         F.col("_metadata.file_size").alias("size"))
    blocks = lines.groupBy("path", "block").agg(F.count("*").alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("size").alias("size"))
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    # The reader swallows a byte order mark: its three bytes are then missing, or two where the last line has no newline.
    mark = (F.col("size") - F.sum("bytes").over(Window.partitionBy("path"))).isin(2, 3)
    sofar = lambda c: F.coalesce(F.sum(c).over(before), F.lit(0))
    blocks = blocks.select("path", "block", sofar("lines").alias("lines"), sofar("bytes").alias("bytes"), mark.alias("mark"))
    placed = lines.select("path", "block", "line").mapInArrow(placed_in_block, "path string, block long, line string, line_in long, byte_in long")
    number, position = F.col("lines") + F.col("line_in") + 1, F.col("bytes") + F.col("byte_in")
    return placed.join(blocks, ["path", "block"]).select(
        "path", number.alias("line_no"), F.when(F.col("mark") & (number > 1), position + 3).otherwise(position).alias("byte_pos"),
        F.when(F.col("mark") & (number == 1), F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line")).alias("line"))

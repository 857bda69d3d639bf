"""Token-id tables in patched frame-of-reference blocks.

A segment holds the ids of some documents in blocks of 128.  A block stores its smallest id, the differences
to it packed at the width that nine tenths of them need, and the larger ones in an exception list.  An index of
block starts gives access to any block alone.  Segments are rows of a Parquet table, so
writes are committed as a whole and any store that Spark reaches will do.

Layout of a segment, all little-endian: number of ids and of blocks (u4 each); then per block its start in the
packed part (u4), its first exception (u4), smallest id (u4) and width (u1); the
exceptions' number (u4), places in the block (u1) and differences (u4); the packed part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyline.llm.common import slices
from keyline.llm.tokens import binaries, library_memo, with_end

BLOCK, FITTING = 128, 0.9


def pack(ids: np.ndarray) -> bytes:
    """A segment of unsigned 32-bit ids."""
    blocks = -(-len(ids) // BLOCK)
    full = np.resize(ids, blocks * BLOCK) if len(ids) else np.zeros(0, np.uint32)
    full[len(ids):] = ids[-1] if len(ids) else 0
    full = full.reshape(-1, BLOCK)
    least = full.min(axis=1, initial=2**32 - 1).astype("<u4")
    more = (full - least[:, None]).astype("<u4")
    typical = np.partition(more, int(BLOCK * FITTING), axis=1)[:, int(BLOCK * FITTING)] if blocks else np.zeros(0)
    width = np.ceil(np.log2(typical.astype(np.float64) + 1)).astype(np.uint8)
    row, place = np.nonzero(more >> width[:, None].astype(np.uint64))
    size = width.astype(np.int64) * (BLOCK // 8)
    starts = np.cumsum(size) - size
    packed = np.zeros(int(size.sum()), np.uint8)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(more[own].view(np.uint8).reshape(len(own), BLOCK, 4), axis=2, bitorder="little")[:, :, :w]
        packed[starts[own][:, None] + np.arange(int(w) * BLOCK // 8)] = np.packbits(bits.reshape(len(own), -1), axis=1, bitorder="little")
    head = np.array([len(ids), blocks], "<u4")
    return b"".join(x.tobytes() for x in (
        head, starts.astype("<u4"), np.searchsorted(row, np.arange(blocks)).astype("<u4"), least, width,
        np.array([len(row)], "<u4"), place.astype(np.uint8), more[row, place], packed))


def unpack(segment: bytes) -> np.ndarray:
    """The ids of a segment."""
    n, blocks = np.frombuffer(segment, "<u4", 2)
    n, blocks, at = int(n), int(blocks), 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(segment, kind, count, at)
        at += out.nbytes
        return out

    starts, first, least, width = take("<u4", blocks), take("<u4", blocks), take("<u4", blocks), take("u1", blocks)
    count = int(take("<u4", 1)[0])
    place, large = take("u1", count), take("<u4", count)
    packed = np.frombuffer(segment, np.uint8, -1, at)
    more = np.zeros((blocks, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]):
        own = np.flatnonzero(width == w)
        bits = np.unpackbits(packed[starts[own].astype(np.int64)[:, None] + np.arange(int(w) * BLOCK // 8)], axis=1, bitorder="little")
        wide = np.zeros((len(own), BLOCK, 32), np.uint8)
        wide[:, :, :w] = bits.reshape(len(own), BLOCK, w)
        more[own] = np.packbits(wide, axis=2, bitorder="little").view("<u4")[:, :, 0]
    more[np.searchsorted(first, np.arange(count), "right") - 1, place] = large
    return (more + least[:, None]).astype(np.uint32).ravel()[:n]


def segments(tokenizer: str, end: int):
    """Encode and pack the documents of a task in the order they come."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, part, start = library_memo(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, sizes = with_end(*memo.texts(batch.column("text").to_pylist()), end)
            yield pa.RecordBatch.from_arrays([
                pa.array([part]), pa.array([start]), pa.array([len(ids)]), pa.array([batch.column("id").to_pylist()], pa.list_(pa.int64())),
                pa.array([sizes]), pa.array([pack(ids)], pa.binary())], names=["part", "start", "n", "ids_of", "sizes", "segment"])
            start += len(ids)
    return run


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode all texts and write them to ``path`` in ascending order of id, ``end`` after each.

    Null texts have the end id alone.  Rows without an id come first; rows that repeat an id follow each other.  Texts are
    sorted before they are encoded, so ids never move between tasks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = max(1, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rows.repartitionByRange(parts, "id").sortWithinPartitions("id", F.crc32(F.col("text").cast("binary"))).mapInArrow(
        segments(tokenizer, end), "part long, start long, n long, ids_of array<long>, sizes array<long>, segment binary").write.parquet(path)


def unpacked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            sizes = np.array(row["sizes"], np.int64)
            yield pa.RecordBatch.from_arrays([
                pa.array(row["ids_of"], pa.int64()), pa.array(row["start"] + np.cumsum(sizes) - sizes), pa.array(sizes),
                binaries(unpack(row["segment"]), sizes)], names=["id", "start", "n_tokens", "ids"])


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of a token table: id, start (ids of all documents before it), n_tokens, and ids as little-endian u4 in a binary."""
    table = spark.read.parquet(path)
    parts = table.groupBy("part").agg(F.sum("n").alias("total"))  # a row for each task that wrote
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("part", F.coalesce(before, F.lit(0)).alias("base"))
    return table.join(F.broadcast(parts), "part").withColumn("start", F.col("start") + F.col("base")).select(
        "start", "ids_of", "sizes", "segment").mapInArrow(unpacked, "id long, start long, n_tokens long, ids binary").withColumnRenamed("id", id_col)

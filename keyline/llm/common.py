"""Helpers that the training-data operators share: scratch tables, row slices, components."""

from __future__ import annotations

import pickle
import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyline.session import scratch_path


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to the shared checkpoint folder and read back.

    Cuts the lineage: a lost executor re-reads the table instead of
    replaying what made it, and several branches share one computation.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a landing folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_small_batches(texts: DataFrame) -> DataFrame:
    """``texts``, which Spark then hands to Python workers 4 MB at a time instead of 10,000 rows, however long those are.

    A smaller bound in the session stays.
    """
    bound, size = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20
    own = texts.sparkSession.conf.get(bound)
    if not own.rstrip("bB").isdigit() or int(own.rstrip("bB")) > size:
        texts.sparkSession.conf.set(bound, str(size))
    return texts


def kept_by_worker(name: str) -> dict:
    """A dictionary that lives as long as the Python worker, for loaded vocabularies and memos.

    Worker code is shipped by value, so its own module globals start anew
    with every task; this one does not.
    """
    return sys.modules.setdefault(f"_keyline_{name}", types.ModuleType(name)).__dict__


def shared_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model with the code of its class, so that workers need no installation of this package; read it with ``opened``."""
    return spark.sparkContext.broadcast(cloudpickle.dumps(value))


def opened(shared: Broadcast) -> object:
    return pickle.loads(shared.value)


def slices(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = 500_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about ``max_bytes`` of text, one row at least.

    Bounds a worker's memory by the longest single text and not by the batch size.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.zeros(batch.num_rows, np.int64)
        lengths = pc.binary_length(batch.column(column)).fill_null(0)
        sizes[:] = lengths.to_numpy(zero_copy_only=False)
        block = np.cumsum(sizes) // max_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)


def runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key in turn, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts, cuts[1:]):
            held.append(batch.slice(a, b - a))
            if b < len(keys):
                yield pa.Table.from_batches(held)
                held = []
    if held:
        yield pa.Table.from_batches(held)


def numbered(df: DataFrame, by: list[str], key: list[str], name: str) -> DataFrame:
    """Number the rows of each ``by`` group from 0 in ``name``, without a gap.

    Rows are numbered within chunks of bounded size, which start where the chunks before them end; so a
    group of any size is spread over many tasks.  ``df`` is read twice, and should be a written table.
    """
    chunks = max(1, df.count() // 100_000)
    rows = df.withColumn("_chunk", F.pmod(F.xxhash64(*key), F.lit(chunks)))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy(*by, "_chunk").count().select(*by, "_chunk", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_base"))
    own = F.row_number().over(Window.partitionBy(*by, "_chunk").orderBy(*key)) - 1
    return rows.withColumn(name, own).join(bases, [*by, "_chunk"]).withColumn(name, F.col(name) + F.col("_base")).drop("_chunk", "_base")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (a, b): rows (id, component_id), the smallest id of each.

    Alternates large-star and small-star steps until the links stop
    changing.  Every step is a minimum per node and a join, so no
    component is ever gathered in one place.  Only nodes with a link appear.
    """
    pair = [F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")]
    links = written(edges.where("a <> b").select(*pair).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before, now = None, state(links)
    while before != now:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = written(small.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        before, now = now, state(links)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component_id")).union(
        links.select("b", "b").distinct())

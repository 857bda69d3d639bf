"""Near-duplicate embeddings: exact cosine links by tiled comparison in the order of principal axes.

Vectors are turned to principal axes, which keeps all products.  A tile multiplies the
leading coordinates first; what the others can add is at most the product of their norms, so most
pairs drop out before the rest is computed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import components, runs, written

#: Rows of one side of a tile, and coordinates that a step adds.
SIDE, STEP = 1024, 16


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of one width as rows scaled to length 1."""
    x = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def by_width(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    widths = batch.column("width").to_numpy()
    for width in np.unique(widths):
        yield int(width), batch.filter(pa.array(widths == width))


def moments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per width, the sum of the vectors' outer products."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for width, rows in by_width(batch):
            x = matrix(rows.column("vector"), width)
            total[width] = total.get(width, 0) + x.T @ x
    for width, m in total.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(width * width, width)), pa.array(np.arange(width * width)), pa.array(m.ravel())], names=["width", "cell", "total"])


def place(axes: dict[int, np.ndarray], reach: float):
    """The stripe of each vector along the first axis: linked vectors stand in the same or in neighbouring stripes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width, rows in by_width(batch):
                stripe = np.floor(matrix(rows.column("vector"), width) @ axes[width][:, 0] / reach).astype(np.int32)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(stripe)], names=[*rows.schema.names, "stripe"])
    return run


def close_pairs(x: np.ndarray, y: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of x and y (in principal order, length 1) whose product is at least ``least``."""
    rest = lambda z, k: np.sqrt(np.maximum((z[:, k:] ** 2).sum(axis=1), 0))
    k = min(STEP, x.shape[1])
    total = x[:, :k] @ y[:, :k].T
    i, j = np.nonzero(total + np.outer(rest(x, k), rest(y, k)) >= least - 1e-9)
    total = total[i, j]
    while k < x.shape[1]:
        after = min(k + STEP, x.shape[1])
        total += np.einsum("ij,ij->i", x[i, k:after], y[j, k:after])
        k = after
        keep = total + rest(x, k)[i] * rest(y, k)[j] >= least - 1e-9
        i, j, total = i[keep], j[keep], total[keep]
    keep = total >= least
    return i[keep], j[keep]


def compare(axes: dict[int, np.ndarray], least: float):
    """Per tile and vector: how many rows it links with, and the smallest id its links reach in the tile."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            width = tile.column("width")[0].as_py()
            ids, side, copies = (tile.column(c).to_numpy() for c in ("id", "side", "copies"))
            x = matrix(tile.column("vector").combine_chunks(), width) @ axes[width]
            if side[0] == 2:
                i, j = close_pairs(x, x, least)
                i, j = i[i < j], j[i < j]
            else:
                a, b = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
                i, j = close_pairs(x[a], x[b], least)
                i, j = a[i], b[j]
            if not len(i):
                continue
            links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
            reach, before = ids.copy(), None
            while before is None or (before != reach).any():
                before = reach.copy()
                low = np.minimum(reach[i], reach[j])
                np.minimum.at(reach, i, low)
                np.minimum.at(reach, j, low)
            some = links > 0
            yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(reach[some])], names=["id", "links", "reach"])
    return run


def near_vectors(vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Per vector: n_links (others of its label with cosine >= ``least``), component_id and kept.

    Equal vectors of a label collapse to one, which counts as often as it occurs.  Vectors that are null, empty or zero, that hold a null
    or non-finite number, or that have no label or id, link with nothing and are kept; vectors of different length never link.  Rows that
    repeat an id each get a row.  Other columns are not read.
    """
    bad = F.exists("vector", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.col(label_col).alias("label"))
    fit = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & ~bad & F.exists("vector", lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(fit, F.col("vector")))
    same = written(rows.where("vector is not null").groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).withColumn(
        "width", F.size("vector")), "vectors")
    cells = same.mapInArrow(moments, "width long, cell long, total double").groupBy("width", "cell").agg(F.sum("total").alias("total")).orderBy("width", "cell").toPandas()
    axes = {int(w): np.linalg.eigh(g["total"].to_numpy().reshape(w, w))[1][:, ::-1].copy() for w, g in cells.groupby("width")}

    placed = written(same.mapInArrow(place(axes, np.sqrt(2 - 2 * least) + 1e-9), same.withColumn("stripe", F.lit(0)).schema), "placed")
    group = ["label", "width", "stripe"]
    sizes = placed.groupBy(*group).agg(F.ceil(F.count("*") / SIDE).cast("int").alias("n"))
    after = sizes.select("label", "width", (F.col("stripe") - 1).alias("stripe"), F.col("n").alias("n_after"))
    before = sizes.select("label", "width", (F.col("stripe") + 1).alias("stripe"), F.col("n").alias("n_before"))
    sizes = sizes.join(after, group, "left").join(before, group, "left").na.fill(0, ["n_after", "n_before"])
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    tile = lambda stripe, step, x, y, side: F.struct(stripe.alias("stripe"), F.lit(step).alias("step"), x.alias("x"), y.alias("y"), side.alias("side"))
    upto = lambda n: F.filter(F.sequence(F.lit(0), F.greatest(F.col(n) - 1, F.lit(0))), lambda k: k < F.col(n))
    at = F.concat(
        F.transform(upto("n"), lambda k: tile(F.col("stripe"), 0, F.least(F.col("own"), k), F.greatest(F.col("own"), k),
                                              F.when(k == F.col("own"), 2).when(k > F.col("own"), 0).otherwise(1))),
        F.transform(upto("n_after"), lambda k: tile(F.col("stripe"), 1, F.col("own"), k, F.lit(0))),
        F.transform(upto("n_before"), lambda k: tile(F.col("stripe") - 1, 1, k, F.col("own"), F.lit(1))))
    tiles = placed.join(sizes, group).withColumn("own", own).withColumn("at", F.explode(at)).select(
        F.xxhash64("label", "width", "at.stripe", "at.step", "at.x", "at.y").alias("tile"), "id", "copies", "width", "vector", "at.side")
    found = written(tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(compare(axes, least), "id long, links long, reach long"), "vector-links")

    joined = components(found.select(F.col("id").alias("a"), F.col("reach").alias("b")))
    classes = same.select("label", "vector", "id", "copies").join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(joined, "id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return rows.join(classes, ["label", "vector"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))

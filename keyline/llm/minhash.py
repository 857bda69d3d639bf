"""Near-duplicate documents by circulant MinHash, banding and exact confirmation.

One permutation scatters a document's word shingles over a circle of 2**32
places.  A second permutation, read from a start that moves on by one place
per coordinate, orders them; the smallest of each order is the signature.
Bands of equal coordinates put likely pairs in one bucket.  Every link is then
confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyline.llm.common import components, in_small_batches, runs, slices, written
from keyline.llm.words import U64, hashed_words, mix

BANDS, ROWS, SHINGLE = 32, 4, 5
#: Of the 128 coordinates, pairs at the threshold agree on 96; 70 lies five deviations below.
LEAST_AGREED = 70
#: Rows of a bucket that one tile compares with as many others.
TILE = 512

SIGNED = "id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary"


def shingle_sets(column: pa.Array, width: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text, and where each text's begin, plus the end."""
    words = hashed_words(column)
    h, counts = words.hashes, words.counts
    factors = mix(np.arange(1, width + 1, dtype=U64)) | U64(1)
    last = np.maximum(counts - width + 1, np.minimum(counts, 1))
    rolled = np.zeros(len(h), U64)
    for k in range(width):
        rolled[:max(len(h) - k, 0)] += h[k:] * factors[k]
    out = []
    for a, n, m in zip(words.first, counts, last):
        own = rolled[a:a + m]
        if 0 < n < width:
            own = np.array([(h[a:a + n] * factors[:n]).sum() + U64(n)], U64)
        own = np.sort(own)
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    sets = mix(np.concatenate(out)) if out else np.zeros(0, U64)
    return sets, np.concatenate([[0], np.cumsum([len(x) for x in out], dtype=np.int64)])


def signatures(sets: np.ndarray, offsets: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """Circulant MinHash of non-empty sets: (number of sets, size) unsigned 32-bit numbers."""
    out = np.zeros((len(offsets) - 1, size), np.uint32)
    group = np.append(np.flatnonzero(np.diff(offsets[:-1] // 32_768, prepend=-1)), len(offsets) - 1)
    for a, b in zip(group, group[1:]):
        place = (sets[offsets[a]:offsets[b]] >> U64(32)).astype(np.uint32) * np.uint32(0x9E3779B1)
        x, y = np.empty_like(place), np.empty_like(place)
        for k in range(size):
            place += np.uint32(0x9E3779B1)  # the next place of the circle, times an odd number
            np.right_shift(place, 15, out=x)
            np.bitwise_xor(place, x, out=x)
            np.multiply(x, np.uint32(0x2C1B3C6D), out=x)
            np.right_shift(x, 12, out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(0x297A2D39), out=x)
            np.right_shift(x, 15, out=y)
            np.bitwise_xor(x, y, out=x)
            out[a:b, k] = np.minimum.reduceat(x, offsets[a:b] - offsets[a])
    return out


def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text: set size, a fingerprint of the set, band keys and one byte per coordinate."""
    for batch in slices(batches, "text"):
        sets, offsets = shingle_sets(batch.column("text"))
        sizes = np.diff(offsets)
        some = np.flatnonzero(sizes)
        totals = [np.zeros(len(sizes), U64) for _ in range(2)]
        bands = np.zeros((len(some), BANDS), U64)
        sketch = np.zeros((len(some), BANDS * ROWS), np.uint8)
        if len(some):
            starts = offsets[:-1][some]
            for k, total in enumerate(totals):
                total[some] = np.add.reduceat(mix(sets + U64(k + 1)), starts)
            own = signatures(sets, np.append(starts, offsets[-1]))
            sketch = own.astype(np.uint8)
            key = np.arange(BANDS, dtype=U64) * U64(0x9E3779B97F4A7C15)
            for r in range(ROWS):
                key = mix(key + own[:, r::ROWS].astype(U64))
            bands = key
        ends = np.zeros(len(sizes) + 1, np.int32)
        ends[1:] = np.cumsum(sizes > 0)
        yield pa.RecordBatch.from_arrays([
            batch.column("id"), pa.array(sizes), *(pa.array(t.view(np.int64)) for t in totals),
            pa.ListArray.from_arrays(ends * BANDS, pa.array(bands.reshape(-1).view(np.int64))),
            pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends * np.int32(BANDS * ROWS)), pa.py_buffer(np.ascontiguousarray(sketch))]),
        ], names=["id", "n_shingles", "set_a", "set_b", "bands", "sketch"])


def sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def alike(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs whose signatures agree on at least ``LEAST_AGREED`` coordinates."""
    for batch in batches:
        if batch.num_rows:
            agreed = (sketches(batch.column("sketch_a")) == sketches(batch.column("sketch_b"))).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array(agreed >= LEAST_AGREED))


def partners(i: int, comps: np.ndarray, side: np.ndarray) -> np.ndarray:
    """The rows of a tile that row ``i`` is compared with: of another component, and on the other side or further down."""
    return np.flatnonzero((comps != comps[i]) & ((side == 1) if side[i] == 0 else (np.arange(len(side)) > i)))


def pair_batch(x: np.ndarray, y: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], names=["a", "b"])


def join_likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In each tile, the best pairs that together join all components which likely pairs join."""
    for tile in runs(batches, "tile"):
        ids, comps, side = (tile.column(c).to_numpy() for c in ("id", "comp", "side"))
        marks = sketches(tile.column("data").combine_chunks())
        found = [np.zeros((3, 0), np.int64)]
        for i in np.flatnonzero(side != 1):
            others = partners(i, comps, side)
            agreed = (marks[others] == marks[i]).sum(axis=1)
            near = agreed >= LEAST_AGREED
            found.append(np.stack([np.full(near.sum(), i), others[near], agreed[near]]))
        i, j, agreed = np.concatenate(found, axis=1)
        keep, own = [], comps.copy()
        for k in np.argsort(-agreed, kind="stable"):
            x, y = own[i[k]], own[j[k]]
            if x != y:
                own[own == x] = y
                keep.append(k)
        if keep:
            yield pair_batch(ids[i[keep]], ids[j[keep]])


def join_exactly(percent: int):
    """In each tile, links between components, found on full shingle sets; components that a link has joined are not compared again."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in runs(batches, "tile"):
            ids, comps, side = (tile.column(c).to_numpy() for c in ("id", "comp", "side"))
            comps = comps.copy()
            sets, offsets = shingle_sets(tile.column("data").combine_chunks())
            kinds, place = np.unique(sets, return_inverse=True)
            sizes = np.diff(offsets)
            for i in np.flatnonzero(side != 1):
                own = np.zeros(len(kinds), bool)
                own[place[offsets[i]:offsets[i + 1]]] = True
                both = np.add.reduceat(np.append(own[place], False).astype(np.int64), offsets[:-1]) * (sizes > 0)
                linked = (both > 0) & (100 * both >= percent * (sizes + sizes[i] - both))
                while len(others := partners(i, comps, side)[linked[partners(i, comps, side)]]):
                    yield pair_batch(ids[[i]], ids[others[:1]])
                    comps[comps == comps[others[0]]] = comps[i]
    return run


def confirm(percent: int):
    """Keep pairs of texts with 100 * intersection >= percent * union of their shingle sets."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_set = None, None
        for batch in slices(batches, "text_a"):
            sets, offsets = shingle_sets(batch.column("text_a"))
            keep = []
            for k, b in enumerate(batch.column("b").to_pylist()):
                other = batch.column("text_b")[k].as_py()
                if hub != (b, other):
                    hub, hub_set = (b, other), shingle_sets(pa.array([other]))[0]
                own = sets[offsets[k]:offsets[k + 1]]
                both = len(np.intersect1d(own, hub_set, assume_unique=True))
                keep.append(100 * both >= percent * (len(own) + len(hub_set) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep))
    return run


def near_duplicates(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: n_shingles, component_id (the smallest id reachable by links) and kept.

    Documents link when their sets of distinct five-word shingles have a
    Jaccard similarity of ``percent`` or more.  Equal sets collapse to one class first.  Each
    document is first tried against one that leads several of its buckets; members of a
    bucket that this leaves in different components are then compared in tiles: first along the best pairs that
    join them; what is then still apart in a group of likely copies is compared on full sets.  So groups of any size are settled without
    a row for each of their pairs.

    Texts of under five words have one shingle, the whole sequence.  Null or
    blank texts, and rows without an id, link with nothing and are kept.
    Rows that repeat an id each get a row.  Other columns are left out, so their names do not matter.
    """
    texts = in_small_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    signed = written(texts.mapInArrow(sign, SIGNED), "signatures")
    classes = written(signed.where("n_shingles > 0 and id is not null").groupBy("set_a", "set_b").agg(
        F.min("id").alias("rep"), F.min_by(F.struct("bands", "sketch"), "id").alias("of")), "classes")
    members = classes.select("rep", F.explode("of.bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    members = written(members.join(shared, "bucket"), "buckets")
    marks = classes.select("rep", "of.sketch")

    def likely(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(marks.toDF(side, f"sketch_{side}"), side)
        return pairs.mapInArrow(alike, "a long, b long")

    def confirmed(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        own = written(texts.join(ids.hint("merge"), "id", "left_semi"), "candidates")  # the ids grow with the corpus: no broadcast
        both = pairs.join(own.toDF("a", "text_a"), "a").join(own.toDF("b", "text_b"), "b")
        return both.select("a", "b", "text_a", "text_b").mapInArrow(confirm(percent), "a long, b long")

    often = members.where("rep <> hub").groupBy("rep", "hub").count().withColumn("most", F.max("count").over(Window.partitionBy("rep")))
    stars = often.where("2 * count >= most").groupBy("rep").agg(F.min("hub").alias("b")).withColumnRenamed("rep", "a")
    tried = written(likely(stars), "tried")
    links = written(confirmed(tried), "confirmed")
    found = components(links)

    rest = tiles(members.join(found.withColumnRenamed("id", "rep"), "rep", "left").select(
        "bucket", "rep", F.coalesce("component_id", "rep").alias("comp")), marks.toDF("id", "data")).mapInArrow(join_likely, "a long, b long")
    rest = written(rest.distinct().join(tried, ["a", "b"], "left_anti"), "rest")
    links = written(links.union(confirmed(rest)), "confirmed")
    found = components(links)

    likely_groups = components(tried.union(rest)).withColumnRenamed("component_id", "bucket")
    apart = written(tiles(likely_groups.join(found, "id", "left").select(
        "bucket", F.col("id").alias("rep"), F.coalesce("component_id", "id").alias("comp")), None), "apart")
    own = texts.join(apart.select("id").distinct().hint("merge"), "id", "left_semi").withColumnRenamed("text", "data")
    links = links.union(in_order(apart.join(own, "id")).mapInArrow(join_exactly(percent), "a long, b long"))
    found = components(links).withColumnRenamed("id", "rep")

    settled = classes.select("set_a", "set_b", "rep").join(found, "rep", "left").select(
        "set_a", "set_b", F.coalesce("component_id", "rep").alias("component_id"))
    return signed.select("id", "n_shingles", "set_a", "set_b").join(settled, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"),
    ).withColumn("component_id", F.when(F.col(id_col).isNotNull(), F.col("component_id"))).withColumn(
        "kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))


def in_order(rows: DataFrame) -> DataFrame:
    """Brings the rows of each tile together, in the column order that the comparisons read."""
    return rows.select("tile", "id", "comp", "side", "data").repartition("tile").sortWithinPartitions("tile")


def tiles(placed: DataFrame, data: DataFrame | None) -> DataFrame:
    """Tiles that together hold every pair of a bucket's members from different components.

    The largest component stays in blocks of ``TILE`` rows; only the others
    are repeated, once per block, and are compared among themselves.  ``data`` (id, data) is joined to each row.
    """
    per_comp = placed.groupBy("bucket", "comp").agg(F.count("*").alias("n"))
    mixed = per_comp.groupBy("bucket").agg(
        F.max_by("comp", "n").alias("main"), F.max("n").alias("n_main"), (F.sum("n") - F.max("n")).alias("n_rest")).where("n_rest > 0")
    blocks = lambda n: F.greatest(F.lit(1), F.ceil(F.col(n) / TILE)).cast("int")
    chunk = lambda n: F.pmod(F.xxhash64("rep"), F.col(n)).cast("int")
    upto = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    tile = lambda kind, x, y, side: F.struct(F.lit(kind).alias("kind"), x.alias("x"), y.alias("y"), side.alias("side"))
    rows = placed.join(mixed, "bucket").withColumn("n_main", blocks("n_main")).withColumn("n_rest", blocks("n_rest"))
    main = rows.where("comp = main").withColumn("own", chunk("n_main")).withColumn(
        "at", F.explode(F.transform(upto("n_rest"), lambda j: tile(0, F.col("own"), j, F.lit(0)))))
    rest = rows.where("comp <> main").withColumn("own", chunk("n_rest")).withColumn("at", F.explode(F.concat(
        F.transform(upto("n_main"), lambda i: tile(0, i, F.col("own"), F.lit(1))),
        F.transform(upto("n_rest"), lambda j: tile(
            1, F.least(F.col("own"), j), F.greatest(F.col("own"), j),
            F.when(j == F.col("own"), 2).when(j > F.col("own"), 0).otherwise(1))))))
    placed = main.union(rest).select(
        F.xxhash64("bucket", "at.kind", "at.x", "at.y").alias("tile"), F.col("rep").alias("id"), "comp", "at.side")
    return placed if data is None else in_order(placed.join(data, "id"))

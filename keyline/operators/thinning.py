"""Thinning of tag histories: a sample stays when it has moved far enough from the last one that stayed.

Which samples stay depends on all before them.  A busy tag's history is therefore cut into segments of equally many samples that are thinned side by side, each
as if its first sample stayed.  Segments whose predecessor ended on another value than they assumed are thinned again, until
none is left.  Two thinnings that once keep the same sample agree from there on, so a second pass mostly
settles it; a tag of n segments needs n passes at worst, each over the unsettled segments alone.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyline.operators.scan import RunningSum, numeric_segment, ordered_scan
from keyline.session import scratch_path, ship_code
from keyline.sinks.tables import stored

PLACE = "name string, seg long, place long, recv_id long, tag_s long, value double"


def kept_places(values: np.ndarray, last: float | None, band: float) -> list[int]:
    """Where samples stay, if ``last`` is the value that stayed before them (None: there is none)."""
    nan, kept, at = np.isnan(values), [], 0
    while at < len(values):
        width = 64
        while last is not None and at < len(values):
            part = slice(at, at + width)
            with np.errstate(invalid="ignore"):
                moved = ~nan[part] if np.isnan(last) else nan[part] | (np.abs(values[part] - last) >= band)
            first = int(moved.argmax())
            if moved[first]:
                at += first
                break
            at, width = at + len(moved), min(2 * width, 65_536)
        if at < len(values):
            kept.append(at)
            last = float(values[at])
            at += 1
    return kept


def thin_segments(band: float):
    """Kept samples of sorted segments with their places, and one row per segment, without a recv_id, at the place behind its last sample.

    That row's value is the last one that stayed.
    """
    def table(key: tuple, places: list[int], ids: list, times: list, values: list) -> pa.RecordBatch:
        n = len(places)
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * n, pa.string()), pa.array([key[1]] * n, pa.int64()), pa.array(places, pa.int64()),
                                           pa.array(ids, pa.int64()), pa.array(times, pa.int64()), pa.array(values, pa.float64())],
                                          names=["name", "seg", "place", "recv_id", "tag_s", "value"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, last, before = None, None, 0
        for batch in batches:
            names, segments = batch.column("name").to_pylist(), batch.column("seg").to_pylist()
            values = batch.column("value").to_numpy(zero_copy_only=False)
            cuts = [0, *(k for k in range(1, len(names)) if names[k] != names[k - 1] or segments[k] != segments[k - 1]), len(names)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                if key != (names[a], segments[a]):
                    if key is not None:
                        yield table(key, [before], [None], [None], [last])
                    key, last, before = (names[a], segments[a]), batch.column("held")[a].as_py(), 0
                kept = kept_places(values[a:b], last, band)
                if kept:
                    rows = batch.slice(a, b - a).take(pa.array(kept))
                    last = float(values[a + kept[-1]])
                    yield table(key, [before + k for k in kept], rows.column("recv_id").to_pylist(), rows.column("tag_s").to_pylist(), rows.column("value").to_pylist())
                before += b - a
        if key is not None:
            yield table(key, [before], [None], [None], [last])
    return run


def thinned(samples: DataFrame, band: float = 1.0, segments: int | Sequence[int] = (), per_segment: int = 100_000) -> DataFrame:
    """The samples that stay, per name in the order of tag_s and recv_id, each with the number ``skipped`` before the next one.

    A sample stays when its value is ``band`` or more from the last that stayed, or when one of both is NaN and the other is not.
    ``segments`` cuts tag_s while samples are numbered, and ``per_segment`` the numbered history of a tag; both change the speed alone.
    """
    spark = samples.sparkSession
    root = scratch_path(spark, "thinned")
    part, order = ["name", "seg"], ["tag_s", "recv_id", "value"]
    numbered = ordered_scan(samples.select("name", *order), ["name"], [F.col(c) for c in order], numeric_segment(F.col("tag_s"), segments),
                            sums=[RunningSum("number", F.lit(1), inclusive=False)])
    rows = stored(numbered.select("name", F.floor(F.col("number") / F.lit(per_segment)).alias("seg"), *order), f"{root}/samples")

    def thin(chosen: DataFrame, number: int) -> DataFrame:
        ready = chosen.repartition(*part).sortWithinPartitions(*part, *order)
        return stored(ready.mapInArrow(thin_segments(band), PLACE), f"{root}/pass-{number}")

    by_name = Window.partitionBy("name").orderBy("seg")
    found, number = thin(rows.withColumn("held", F.lit(None).cast("double")), 0), 0
    assumed = found.where("recv_id is null").select(*part, F.lit(None).cast("double").alias("assumed"))
    while True:
        ends = found.where("recv_id is null").select(*part, F.lag("value").over(by_name).alias("held"))
        wrong = stored(ends.join(assumed, part).where(~F.col("held").eqNullSafe(F.col("assumed"))).select(*part, "held"), f"{root}/wrong-{number}")
        if wrong.isEmpty():
            break
        number += 1
        again = thin(rows.join(wrong, part), number)
        found = stored(found.join(wrong, part, "left_anti").unionByName(again), f"{root}/found-{number}")
        assumed = ends.withColumnRenamed("held", "assumed")

    # Places count from a segment's start.  The next sample that stays may lie segments ahead; only the segments' own rows are searched for it.
    firsts = found.groupBy(*part).agg(F.min(F.when(F.col("recv_id").isNotNull(), F.col("place"))).alias("first"), F.max(F.when(F.col("recv_id").isNull(), F.col("place"))).alias("size"))
    starts = firsts.withColumn("start", F.sum("size").over(by_name) - F.col("size")).withColumn("total", F.sum("size").over(Window.partitionBy("name")))
    later = Window.partitionBy("name").orderBy(F.desc("seg")).rowsBetween(Window.unboundedPreceding, -1)
    ahead = starts.select(*part, (F.coalesce(F.min(F.col("start") + F.col("first")).over(later), F.col("total")) - F.col("start")).alias("ahead"))
    following = F.lead("place").over(Window.partitionBy(*part).orderBy("place"))
    kept = found.where("recv_id is not null").withColumn("following", following).join(ahead, part)
    return kept.select("recv_id", "name", "tag_s", "value", (F.coalesce("following", "ahead") - F.col("place") - 1).alias("skipped"))


ship_code(sys.modules[__name__])

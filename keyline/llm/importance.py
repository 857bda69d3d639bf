"""Selects documents by importance resampling towards labelled target text.

Two generative models over hashed words and word pairs, one of the target and one of all text, give every document
the log ratio of its probabilities.  The documents with the largest ratio plus Gumbel noise are a sample without
replacement in proportion to the importance weights.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import slices, written
from keyline.llm.words import U64, hashed_words, mix

#: Hashed features: words and pairs of neighbouring words.
BUCKETS = 10_000


def features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and word pair, and the text each belongs to."""
    words = hashed_words(column)
    h, doc = words.hashes, np.repeat(np.arange(len(column)), words.counts)
    inner = doc[1:] == doc[:-1]
    pairs = mix(h[:-1] * U64(3) + h[1:])[inner]
    return (np.concatenate([h, pairs]) % U64(BUCKETS)).astype(np.int64), np.concatenate([doc, doc[1:][inner]])


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in slices(batches, "text"):
        bucket, doc = features(batch.column("text"))
        total[0] += np.bincount(bucket, minlength=BUCKETS)
        target = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        total[1] += np.bincount(bucket[target[doc]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], names=["bucket", "raw", "target"])


def weigh(ratio: np.ndarray):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bucket, doc = features(batch.column("text"))
            total = np.bincount(doc, ratio[bucket], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("noise"), pa.array(np.bincount(doc, minlength=batch.num_rows)), pa.array(total)],
                                             names=["id", "noise", "n_features", "log_ratio"])
    return run


def cut_at(scores: DataFrame, column: str, n: int) -> float:
    """The ``n``-th largest value of a column: narrows a histogram until its bin holds one value or few rows."""
    low, high, above = *scores.agg(F.min(column), F.max(column)).first(), 0
    while True:
        inside = scores.where(F.col(column).between(low, high))
        if high <= low or inside.count() <= 10_000:
            values = np.sort([r[0] for r in inside.select(column).limit(10_000).collect()])[::-1] if high > low else np.full(n, low)
            return float(values[min(n - above, len(values)) - 1])
        width = (high - low) / 1000
        bins = sorted(inside.groupBy(F.least(F.floor((F.col(column) - low) / width), F.lit(999)).alias("bin")).agg(
            F.count("*"), F.min(column), F.max(column)).collect(), reverse=True)
        for _, count, least, most in bins:
            if above + count >= n:
                low, high = least, most
                break
            above += count


def resample(docs: DataFrame, target: DataFrame, share: float, max_target: int = 20_000, seed: int = 11,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: n_features, log_ratio, noisy and kept; ``share`` of all rows is kept.

    ``target`` holds ids of target documents; about ``max_target`` of them, chosen by hash, train the target model.  The raw model
    counts every text.  Null and blank texts have no features and a ratio of 0.  Noise depends on the id, so rows that repeat one are kept or left
    together; so are ties at the border.  Other columns are not read.
    """
    ids = target.toDF("id").where("id is not null").distinct()
    part = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= int((1 << 20) * min(1, max_target / max(ids.count(), 1)))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marked = rows.join(F.broadcast(ids.where(part).withColumn("target", F.lit(True))), "id", "left").na.fill(False, ["target"])
    counts = marked.mapInArrow(count_features, "bucket long, raw long, target long").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target")).orderBy("bucket").toPandas()
    chance = [np.log((counts[c].to_numpy() + 1) / (counts[c].sum() + BUCKETS)) for c in ("target", "raw")]
    ratio = chance[0] - chance[1] if len(counts) else np.zeros(BUCKETS)
    even = (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = written(rows.withColumn("noise", -F.log(-F.log(F.coalesce(even, F.lit(0.5))))).mapInArrow(
        weigh(ratio), "id long, noise double, n_features long, log_ratio double").withColumn("noisy", F.col("log_ratio") + F.col("noise")).drop("noise"), "weights")
    n = round(share * scored.count())
    least = cut_at(scored, "noisy", n) if n else float("inf")
    return scored.withColumn("kept", F.col("noisy") >= least).withColumnRenamed("id", id_col)

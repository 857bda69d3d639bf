"""Packs tokenized documents into training sequences by column generation for the cutting-stock problem.

A histogram of piece lengths is all that the plan needs.  A linear program
chooses how often to use each pattern of lengths; a knapsack over the program's prices finds the next pattern
worth adding.  Rounded patterns are then filled with the pieces of each length in the order of their rank.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from keyline.llm.common import in_small_batches, numbered, slices
from keyline.llm.tokens import binaries, library_memo, with_end

#: Lengths are planned in units of so many tokens, rounded up.
UNIT = 8


def cut(docs: DataFrame, tokenizer: str, end: int, capacity: int = 2048, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: start, length, ids (little-endian u4 in a binary) and doc_tokens.

    Every document ends with the id ``end``, so null texts are one token long.  Long documents are cut into full pieces and a rest.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = library_memo(tokenizer)
        for batch in slices(batches, "text"):
            ids, sizes = with_end(*memo.texts(batch.column("text").to_pylist()), end)
            count = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), count)
            start = (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * capacity
            length = np.minimum(sizes[row] - start, capacity)
            yield pa.RecordBatch.from_arrays([
                batch.column("id").take(pa.array(row)), pa.array(start), pa.array(length), pa.array(sizes[row]), binaries(ids, length),
            ], names=["id", "start", "length", "doc_tokens", "ids"])
    rows = in_small_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInArrow(run, "id long, start long, length long, doc_tokens long, ids binary").withColumnRenamed("id", id_col)


def best_pattern(prices: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the counts of sizes that fit ``capacity`` and are worth most."""
    worth, last = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for c in range(1, capacity + 1):
        n = int(np.searchsorted(sizes, c, "right"))
        worth[c] = worth[c - 1]
        if n:
            options = worth[c - sizes[:n]] + prices[:n]
            k = int(np.argmax(options))
            if options[k] > worth[c] + 1e-12:
                worth[c], last[c] = options[k], k
    pattern, c = np.zeros(len(sizes)), capacity
    while c > 0:
        if last[c] < 0:
            c -= 1
        else:
            pattern[last[c]] += 1
            c -= sizes[last[c]]
    return worth[capacity], pattern


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int, steps: int = 2000) -> list[tuple[np.ndarray, int]]:
    """Patterns (pieces of each size) and how often to use each, which together hold exactly ``demand``.

    Solves the program's relaxation with a basis that starts with one size per pattern, rounds down, and
    fills further sequences with what is left, largest first.
    """
    basis = np.diag(capacity // sizes).astype(float)
    use = demand / np.diag(basis)
    inverse = np.diag(1 / np.diag(basis))
    for _ in range(steps):
        worth, column = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if worth <= 1 + 1e-7:
            break
        turn = inverse @ column
        ratio = np.where(turn > 1e-9, use / np.where(turn > 1e-9, turn, 1), np.inf)
        out = int(np.argmin(ratio))
        use -= ratio[out] * turn
        use[out] = ratio[out]
        basis[:, out] = column
        row = inverse[out] / turn[out]
        inverse -= np.outer(turn, row)
        inverse[out] = row
    rest, plan = demand.astype(np.int64).copy(), []
    for k in np.argsort(-use, kind="stable"):
        pattern = basis[:, k].astype(np.int64)
        some = pattern > 0
        times = min(int(use[k] + 1e-6), int((rest[some] // pattern[some]).min())) if some.any() else 0
        if times > 0:
            plan.append((pattern, times))
            rest -= pattern * times
    while rest.any():
        pattern, room = np.zeros(len(sizes), np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(rest[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        some = pattern > 0
        times = int((rest[some] // pattern[some]).min())
        plan.append((pattern, times))
        rest -= pattern * times
    return plan


def pack(pieces: DataFrame, capacity: int = 2048, key: tuple[str, ...] = ("doc_id", "start")) -> DataFrame:
    """Adds sequence_id and offset to a written table of pieces with a ``length`` from 1 to ``capacity``.

    Each sequence holds at most ``capacity`` tokens, without gaps; what is missing at its end is padding.  The plan's size depends on ``capacity`` alone.
    """
    unit = UNIT if capacity % UNIT == 0 else 1
    spark = pieces.sparkSession
    pieces = pieces.withColumn("_size", F.ceil(F.col("length") / unit).cast("int"))
    found = sorted((r["_size"], r["count"]) for r in pieces.groupBy("_size").count().collect())
    sizes, demand = (np.array([x[k] for x in found], np.int64) for k in (0, 1))
    runs, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in patterns(sizes, demand, capacity // unit) if found else []:
        for k in np.flatnonzero(pattern):
            runs.append((int(sizes[k]), int(taken[k]), int(pattern[k]), sequence))
            taken[k] += pattern[k] * times
        sequence += times
    plan = spark.createDataFrame(runs, "_size int, since long, each long, sequence long").groupBy("_size").agg(
        F.array_sort(F.collect_list(F.struct("since", "each", "sequence"))).alias("_runs"))
    run = F.element_at(F.filter("_runs", lambda r: r["since"] <= F.col("_rank")), -1)
    placed = numbered(pieces, ["_size"], list(key), "_rank").join(F.broadcast(plan), "_size").withColumn("_run", run).withColumn(
        "sequence_id", F.col("_run.sequence") + F.floor((F.col("_rank") - F.col("_run.since")) / F.col("_run.each")))
    order = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "_rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.withColumn("offset", F.sum("length").over(order) - F.col("length")).drop("_size", "_rank", "_runs", "_run")

"""Deadlines that one event arms and another cancels, replayed in order without ever holding a key in one task.

Whether a rise arms a deadline depends on the one before it, and so on back to the key's first row.  That chain is cut at segments
of the order:

1. each segment becomes a function from the deadline that is pending when it begins to the one pending when it ends.  It is a step
   function, with no more steps than the segment has events within one duration of its start;
2. per key, the functions are applied one after the other: one small row for each segment, however many events it has;
3. each segment, now told what was pending before it, lists the deadlines that fired inside it.

A key whose value never falls is thus folded by as many tasks as it has segments.
"""

from __future__ import annotations

import sys
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyline.session import ship_code

NONE = -(1 << 63)  # no deadline is pending
SAME = NONE + 1  # the deadline that was pending still is


def starts_of(table: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Where a new key begins, the first row included."""
    new = np.zeros(table.num_rows, bool)
    new[:1] = True
    for key in keys:
        column = table.column(key)
        new[1:] |= np.asarray(pc.not_equal(column.slice(1), column.slice(0, len(column) - 1)))
    return np.flatnonzero(new)


def whole_keys(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The rows in tables that never end inside a key, from batches in which equal keys follow each other."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = int(starts_of(batch, keys)[-1])
        if last or held and any(held[-1].column(key)[-1] != batch.column(key)[0] for key in keys):
            if done := [*held, batch.slice(0, last)] if last else held:
                yield pa.Table.from_batches(done)
            held = [batch.slice(last)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class Segments:
    """Events of many segments, one after the other: ascending times of rises and of cancelling rows.

    ``begin`` has the place of each segment's first event, and the number of all events.  A segment without events is allowed.
    """

    def __init__(self, times: np.ndarray, cancel: np.ndarray, begin: np.ndarray, duration: int):
        n = self.n = len(times)
        self.times, self.begin, self.duration = times, begin, duration
        end = np.repeat(begin[1:], np.diff(begin))
        # Gaps longer than the duration, and those between segments, count as just longer: sums stay small, and no deadline reaches over them.
        gaps = np.minimum(np.diff(times, prepend=0), duration + 1)
        gaps[begin[:-1][np.diff(begin) > 0]] = duration + 1
        self.clock = np.cumsum(gaps)
        places = np.arange(n)
        next_of = lambda kind: np.append(np.minimum.accumulate(np.where(kind, places, n)[::-1])[::-1], [n, n])
        self.rise_from, self.cancel_from = next_of(~cancel), next_of(cancel)
        passed = np.searchsorted(self.clock, self.clock + duration, "right")  # the first event after the deadline of a rise
        stop = self.cancel_from[places + 1]
        kept = stop >= passed
        self.open, self.fired = kept & (passed == end), kept & (passed < end)
        self.next = self.rise_within(np.where(kept, passed, stop + 1), end)

    def rise_within(self, place: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The first rise from ``place`` on before ``end``; the number of all events if there is none."""
        found = self.rise_from[np.minimum(place, self.n)]
        return np.where(found < end, found, self.n)

    def steps(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The step function of each segment, which has at least one event: from which pending deadline on, which one is pending at its end; where
        each function's steps begin; and what is pending at the end where nothing was before."""
        ends = np.append(np.where(self.open, np.arange(self.n), self.next), self.n)
        while ((further := ends[ends]) != ends).any():
            ends = further
        left = np.append(self.times + self.duration, NONE)[ends]
        first, end = self.begin[:-1], self.begin[1:]
        sizes = np.searchsorted(self.clock, self.clock[first] + self.duration, "right") - first + 1
        of = np.repeat(np.arange(len(first)), sizes)
        passed = np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[of]
        cancelled = self.cancel_from[first]
        after = np.where(passed > cancelled[of], left[self.rise_within(cancelled + 1, end)][of],
                         np.where(passed == end[of], SAME, left[self.rise_within(passed, end[of])]))
        change = np.append(True, (np.diff(after) != 0) | (np.diff(of) != 0))
        since = np.where(passed == first[of], NONE, self.times[np.maximum(passed - 1, 0)])
        return since[change], after[change], np.searchsorted(of[change], np.arange(len(first) + 1)), left[self.rise_within(first, end)]

    def alarms(self, pending: np.ndarray) -> tuple[list[int], list[int]]:
        """The deadlines that fire, given the one pending before each segment, and the segments in which they do."""
        out, where = [], []
        fired, following, due = self.fired.tolist(), np.where(self.open, self.n, self.next).tolist(), (self.times + self.duration).tolist()
        rise, cancel = self.rise_from.tolist(), self.cancel_from.tolist()
        begin = self.begin.tolist()
        for k, deadline in enumerate(pending.tolist()):
            at, end = begin[k], begin[k + 1]
            if deadline != NONE:
                passed = at + int(np.searchsorted(self.times[at:end], deadline, "right"))
                if cancel[at] < passed:
                    passed = cancel[at] + 1
                elif passed < end:
                    out.append(deadline)
                    where.append(k)
                at = passed
            at = rise[at]
            while at < end:
                if fired[at]:
                    out.append(due[at])
                    where.append(k)
                at = following[at]
        return out, where


def summarised(duration: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ["key", "seg"]):
            first = starts_of(table, ["key", "seg"])
            since, after, begin, fresh = Segments(table["t"].to_numpy(), table["cancel"].to_numpy(), np.append(first, table.num_rows), duration).steps()
            own = table.select(["key", "seg"]).take(first).combine_chunks().to_batches()[0]
            lists = [pa.ListArray.from_arrays(pa.array(begin, pa.int32()), pa.array(x)) for x in (since, after)]
            yield pa.RecordBatch.from_arrays([*own.columns, *lists, pa.array(fresh)], names=["key", "seg", "since", "after", "fresh"])
    return run


def carried(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is pending before each segment; a last row without a segment has what is pending at the end."""
    schema = pa.schema([("key", pa.string()), ("seg", pa.int64()), ("deadline", pa.int64())])
    last, pending = None, NONE
    for batch in batches:
        rows = []
        for key, seg, since, after, fresh in zip(*(column.to_pylist() for column in batch.columns)):
            if key != last:
                if last is not None:
                    rows.append((last, None, pending))
                last, pending = key, NONE
            rows.append((key, seg, pending))
            if pending == NONE:
                pending = fresh
            elif (then := after[bisect_right(since, pending) - 1]) != SAME:
                pending = then
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    if last is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((last, None, pending), schema)], schema=schema)


def fired(duration: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ["key", "seg"]):
            entry = np.asarray(table["cancel"].is_null())  # the first row of each segment
            first = np.flatnonzero(entry)
            times, cancel = table["t"].to_numpy(), np.asarray(table["cancel"].fill_null(False))
            begin = np.append(first, table.num_rows) - np.arange(len(first) + 1)
            out, where = Segments(times[~entry], cancel[~entry], begin, duration).alarms(times[first])
            keys = table["key"].take(pa.array(first[where], pa.int64())).combine_chunks()
            yield pa.RecordBatch.from_arrays([keys, pa.array(out, pa.int64())], names=["key", "deadline"])
    return run


def replay_deadlines(events: DataFrame, order: Sequence[str | Column], duration_us: int, pending: DataFrame | None = None) -> DataFrame:
    """Rows (key, deadline, fired): every deadline that fired, and with ``fired`` false the one still pending at the end of each key.

    ``events`` holds rises and cancelling rows: key (string), seg (does not decrease along ``order``), t (microseconds, does not
    decrease either) and cancel.  A rise arms t + ``duration_us`` where nothing is pending; a cancelling row clears a deadline that has not
    passed, one at exactly the deadline included.  ``pending`` (key, deadline) has what was pending before the first event.  ``events`` is read
    twice and should be checkpointed.
    """
    spans = events.repartition("key", "seg").sortWithinPartitions("key", "seg", *order).select("key", "seg", "t", "cancel").mapInArrow(
        summarised(duration_us), "key string, seg long, since array<long>, after array<long>, fresh long")
    if pending is not None:
        always = F.array(F.lit(NONE))
        spans = spans.union(pending.select("key", F.lit(NONE), always, F.array("deadline"), "deadline"))
    before = spans.repartition("key").sortWithinPartitions("key", "seg").mapInArrow(carried, "key string, seg long, deadline long").checkpoint()
    none = [F.lit(None).cast(events.select(c).schema[0].dataType).alias(f"_o{i}") for i, c in enumerate(order)]
    places = [F.col(f"_o{i}") for i in range(len(order))]
    entries = before.where(F.col("seg").isNotNull() & (F.col("seg") != NONE)).select("key", "seg", F.col("deadline").alias("t"), F.lit(None).cast("boolean").alias("cancel"), *none)
    inside = entries.union(events.select("key", "seg", "t", "cancel", *((c if isinstance(c, Column) else F.col(c)) for c in order)))
    inside = inside.repartition("key", "seg").sortWithinPartitions("key", "seg", F.col("cancel").isNotNull(), *places).select("key", "seg", "t", "cancel")
    open_ones = before.where(F.col("seg").isNull() & (F.col("deadline") != NONE)).select("key", "deadline", F.lit(False).alias("fired"))
    return inside.mapInArrow(fired(duration_us), "key string, deadline long").withColumn("fired", F.lit(True)).union(open_ones)


ship_code(sys.modules[__name__])

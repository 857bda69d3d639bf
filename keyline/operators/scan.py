"""Ordered per-key scans that never put one key into one task.

A per-key running result (position, running maximum, previous values) is
naturally a window partitioned by key.  When one key holds a large share of
the rows, that window runs in a single task.  Here each key's rows are cut
into contiguous *segments* of the order (a range of arrival time, of receive
ids, of line numbers), and:

1. rows are shuffled once by (key, segment) and sorted by the order;
2. one window pass computes in-segment results and marks each segment's tail;
3. per-segment summaries (sum, maximum, tail values) are aggregated on that
   same partitioning (no further exchange of the rows), then prefix-combined
   over segments with a window per key.  That table has one row per key and
   non-empty segment, so even a key holding a third of all rows contributes
   only as many rows as it has segments;
4. the carry is joined back on (key, segment) and combined with the
   in-segment results.

The result is identical for any segmentation, which the tests check by
comparing fine and coarse segments with a plain per-key window.

Most feeds have a few busy keys and very many quiet ones.  Cutting these into
segments of a few rows makes the carry table nearly as long as the feed, so
callers that know the busy keys (``busy_keys``) name them, and every other key
gets a plain window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Target number of rows in one segment if every row belonged to one key.
DEFAULT_ROWS_PER_SEGMENT = 2_000_000

# A key with more rows than this is spread over tasks.
BUSY_ROWS = 500_000

_SEG = "_seg"


@dataclass(frozen=True)
class RunningSum:
    """Running sum of ``value`` (use ``F.lit(1)`` for a 1-based position)."""
    name: str
    value: Column
    inclusive: bool = True


@dataclass(frozen=True)
class RunningExtreme:
    """Running maximum (or minimum) of an orderable value, structs included."""
    name: str
    value: Column
    inclusive: bool = True
    minimum: bool = False


@dataclass(frozen=True)
class Lookback:
    """Array of the values of up to ``limit`` earlier rows, oldest first."""
    name: str
    value: Column
    limit: int


def segment_bounds(df: DataFrame, position: Column, rows_per_segment: int = DEFAULT_ROWS_PER_SEGMENT,
                   min_segments: int | None = None) -> list[int]:
    """Positions (longs) at which ``df`` falls into segments of about equally many rows, at most ``rows_per_segment``.

    They are approximate quantiles, so neither a burst nor a single position
    far from all others makes a segment large.  Pass the raw table: this then
    costs a pruned scan of one column and no shuffle of rows.  There are at least
    ``min_segments`` segments (default: four per core of the session), so a
    scan over all rows in one order keeps every core busy.  The bounds only
    affect speed, never results.
    """
    if min_segments is None:
        min_segments = 4 * df.sparkSession.sparkContext.defaultParallelism
    segments = max(min_segments, math.ceil(df.count() / rows_per_segment))
    shares = [i / segments for i in range(1, segments)]
    if not shares:
        return []
    found = df.agg(F.percentile_approx(position, shares, 10 * segments)).first()[0]
    return sorted(set(found or []))


def busy_keys(df: DataFrame, key: str, rows: int = BUSY_ROWS) -> list[str]:
    """Keys with more than ``rows`` rows; there can only be few of them."""
    return [k for k, in df.groupBy(key).count().where(F.col("count") > rows).select(key).collect()]


def numeric_segment(position: Column, by: int | Sequence[int]) -> Column:
    """Segment id of a long position: ``floor(position / by)`` for a width, the number of bounds up to it for bounds.

    Null positions come first, as in an ascending order.
    """
    if isinstance(by, int):
        return F.coalesce(F.floor(position / F.lit(by)).cast("bigint"), F.lit(-2**63))
    if not by:
        return F.lit(0).cast("bigint")
    # A binary search: each step moves on if the bound that far ahead is not beyond the position.
    bounds = F.split(F.lit(",".join(map(str, by))), ",").cast("array<bigint>")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(by).bit_length()))])
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) <= position, at + step).otherwise(at))
    return F.coalesce(found, F.lit(0)).cast("bigint")


def time_segment(ts: Column, by_us: int | Sequence[int]) -> Column:
    return numeric_segment(F.unix_micros(ts), by_us)


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 segment: Column, sums: Sequence[RunningSum] = (),
                 extremes: Sequence[RunningExtreme] = (),
                 lookbacks: Sequence[Lookback] = (),
                 drop_copies: Sequence[str] = (), keep_segment: bool = False,
                 busy: Sequence[str] | None = None) -> DataFrame:
    """Add running sums, running extremes and lookback arrays per key.

    ``segment`` must not decrease along ``order`` within a key; ``order``
    must be unique within a key apart from identical copies.  An empty
    ``keys`` scans the whole table in one order, with the same bounded carry
    table (one row per segment).

    With ``drop_copies`` (columns identifying a message), rows equal to the
    previous row in those columns are dropped first.  Identical copies are
    adjacent once sorted, so this replaces a separate de-duplication
    shuffle with a comparison inside the scan's own sort.

    With ``keep_segment`` the output keeps the ``_seg`` column; a following
    scan over the same keys given ``segment=F.col("_seg")`` then reuses this
    scan's partitioning instead of shuffling the rows again.

    ``busy`` names the values of the only key that need more than one task;
    the others are one segment each.  It affects speed, never results.
    """
    keys = list(keys)
    if busy is not None and len(keys) == 1 and not drop_copies:
        key = F.col(keys[0])
        quiet = window_scan(df.where(key.isNotNull() & ~key.isin(*busy)) if busy else df.where(key.isNotNull()), keys, order, sums, extremes, lookbacks)
        quiet = quiet.withColumn(_SEG, F.lit(0).cast("bigint")) if keep_segment else quiet
        if not busy:
            return quiet
        return quiet.unionByName(ordered_scan(df.where(key.isin(*busy)), keys, order, segment, sums, extremes, lookbacks, keep_segment=keep_segment))
    part = [*keys, _SEG]
    # Keys and segments are never null here.  Saying so up front gives every
    # branch below the same filters (the join would otherwise infer them for
    # some branches only), so Spark reuses the shuffled rows across branches.
    rows = df.withColumn(_SEG, segment)
    rows = rows.filter(_all_not_null([*keys, _SEG]))

    w = Window.partitionBy(*part).orderBy(*order)
    if drop_copies:
        ident = F.struct(*[F.col(c) for c in drop_copies])
        rows = (rows.withColumn("_copy", F.coalesce(F.lag(ident).over(w) == ident, F.lit(False)))
                .filter(~F.col("_copy")).drop("_copy"))
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    in_cols: list[Column] = []
    for s in sums:
        in_cols.append(F.coalesce(F.sum(s.value).over(run if s.inclusive else before),
                                  F.lit(0)).alias(f"_in_{s.name}"))
        in_cols.append(s.value.alias(f"_v_{s.name}"))
    for e in extremes:
        agg = F.min if e.minimum else F.max
        in_cols.append(agg(e.value).over(run if e.inclusive else before).alias(f"_in_{e.name}"))
        in_cols.append(e.value.alias(f"_v_{e.name}"))
    tail_len = max((lb.limit for lb in lookbacks), default=0)
    for lb in lookbacks:
        in_cols.append(F.collect_list(lb.value).over(w.rowsBetween(-lb.limit, -1))
                       .alias(f"_in_{lb.name}"))
        in_cols.append(lb.value.alias(f"_v_{lb.name}"))
    if tail_len:
        in_cols.append(F.row_number().over(w).alias("_rn"))
        in_cols.append(F.count(F.lit(1)).over(whole).alias("_cnt"))

    scanned = rows.select("*", *in_cols)

    # Per-segment summaries, on the (key, segment) partitioning of `scanned`.  Without keys there are so few
    # segments that the rows shrink to them before any shuffle.
    early = not keys and not tail_len and not drop_copies
    seg_aggs: list[Column] = []
    for s in sums:
        seg_aggs.append(F.sum(s.value if early else F.col(f"_v_{s.name}")).alias(f"_seg_{s.name}"))
    for e in extremes:
        agg = F.min if e.minimum else F.max
        seg_aggs.append(agg(e.value if early else F.col(f"_v_{e.name}")).alias(f"_seg_{e.name}"))
    if tail_len:
        tail_item = F.struct(F.col("_rn"), *[F.col(f"_v_{lb.name}").alias(lb.name) for lb in lookbacks])
        seg_aggs.append(F.sort_array(F.collect_list(
            F.when(F.col("_rn") > F.col("_cnt") - tail_len, tail_item))).alias("_seg_tail"))
    if not seg_aggs:
        return rows if keep_segment else rows.drop(_SEG)
    seg_stats = (rows if early else scanned).groupBy(*part).agg(*seg_aggs)

    wk = Window.partitionBy(*keys).orderBy(_SEG) if keys else Window.orderBy(_SEG)
    earlier = wk.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols: list[Column] = []
    for s in sums:
        carry_cols.append(F.coalesce(F.sum(f"_seg_{s.name}").over(earlier), F.lit(0))
                          .alias(f"_carry_{s.name}"))
    for e in extremes:
        agg = F.min if e.minimum else F.max
        carry_cols.append(agg(f"_seg_{e.name}").over(earlier).alias(f"_carry_{e.name}"))
    if tail_len:
        # Every non-empty segment holds at least one row, so the last
        # `tail_len` segments always hold the last `tail_len` earlier rows.
        carry_cols.append(F.flatten(F.collect_list("_seg_tail").over(
            wk.rowsBetween(-tail_len, -1))).alias("_carry_tail"))
    carry = seg_stats.select(*part, *carry_cols)

    joined = scanned.join(carry if keys else F.broadcast(carry), on=part, how="inner")

    out: list[Column] = []
    for s in sums:
        out.append((F.col(f"_carry_{s.name}") + F.col(f"_in_{s.name}")).alias(s.name))
    for e in extremes:
        pick = F.least if e.minimum else F.greatest
        out.append(pick(F.col(f"_carry_{e.name}"), F.col(f"_in_{e.name}")).alias(e.name))
    for lb in lookbacks:
        carried = F.transform(F.col("_carry_tail"), _field_getter(lb.name))
        merged = F.concat(carried, F.col(f"_in_{lb.name}"))
        out.append(last_n(merged, lb.limit).alias(lb.name))
    drop = [c for c in joined.columns if c.startswith("_") and c not in df.columns
            and not (keep_segment and c == _SEG)]
    return joined.select(*[c for c in joined.columns if c not in drop], *out)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def _field_getter(name: str):
    return lambda x: x[name]


def last_n(arr: Column, n: int) -> Column:
    """The last ``n`` elements of an array (all of them when it is shorter)."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(n - 1), F.lit(1)), n)


def window_scan(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                sums: Sequence[RunningSum] = (), extremes: Sequence[RunningExtreme] = (),
                lookbacks: Sequence[Lookback] = ()) -> DataFrame:
    """The same results from one plain window per key.

    A reference for tests and for data whose keys are known to be small; it
    puts each key in one task.
    """
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(*order)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    cols = []
    for s in sums:
        cols.append(F.coalesce(F.sum(s.value).over(run if s.inclusive else before), F.lit(0)).alias(s.name))
    for e in extremes:
        agg = F.min if e.minimum else F.max
        cols.append(agg(e.value).over(run if e.inclusive else before).alias(e.name))
    for lb in lookbacks:
        last = F.array_compact(F.array(F.lag(lb.value).over(w)))  # one earlier row needs no list of rows
        cols.append((last if lb.limit == 1 else F.collect_list(lb.value).over(w.rowsBetween(-lb.limit, -1))).alias(lb.name))
    return df.select("*", *cols)

"""Shards of near-equal bytes by best-fit decreasing.

Documents with equal texts form a group that stays together.  Groups enter the fullest
shard that still has room, largest first.  Groups of one size are alike, so the assignment runs over a histogram of sizes: a shard takes as many
groups of a size as fit before the next one is looked up.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import numbered, written

#: Bytes a document takes besides its text.
OVERHEAD = 16


class Rooms:
    """A balanced search tree of (room, shard) pairs: sorted leaves that split when full, under a sorted root."""

    LEAF = 512

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.tops: list[tuple[int, int]] = []  # the last pair of every leaf but the last

    def add(self, pair: tuple[int, int]) -> None:
        k = bisect_left(self.tops, pair)
        leaf = self.leaves[k]
        insort(leaf, pair)
        if len(leaf) > self.LEAF:
            self.leaves[k:k + 1] = leaf[:self.LEAF // 2], leaf[self.LEAF // 2:]
            self.tops.insert(k, leaf[self.LEAF // 2 - 1])

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the pair with the least room of at least ``size``."""
        k = bisect_left(self.tops, (size, -1))
        while k < len(self.leaves):
            leaf = self.leaves[k]
            if (at := bisect_left(leaf, (size, -1))) < len(leaf):
                return leaf.pop(at)
            k += 1
        return None


def best_fit(sizes: list[tuple[int, int]], capacity: int) -> tuple[list[tuple[int, int, int]], int]:
    """Best-fit decreasing over (size, count): runs (size, count, shard), and the number of shards used."""
    rooms, runs, shards = Rooms(), [], 0
    for size, count in sorted(sizes, reverse=True):
        while count:
            found = rooms.take(size)
            if found is None:
                found, shards = (capacity, shards), shards + 1
            room, shard = found
            n = min(count, room // size)
            runs.append((size, n, shard))
            count -= n
            rooms.add((room - n * size, shard))
    return runs, shards


def least_capacity(sizes: list[tuple[int, int]], shards: int) -> int:
    """A capacity at which ``shards`` shards suffice, close to the least one."""
    total = sum(s * n for s, n in sizes)
    share = max(-(-total // shards), max((s for s, _ in sizes), default=1))
    low, slack = -1, 0
    while best_fit(sizes, share + slack)[1] > shards:
        low, slack = slack, max(2 * slack, share // 10_000 + 1)
    while slack - low > share // 10_000 + 1:
        middle = (low + slack) // 2
        low, slack = (low, middle) if best_fit(sizes, share + middle)[1] <= shards else (middle, slack)
    return share + slack


def assign(sizes: list[tuple[int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Runs (size, count, shard), the largest first, that fill all shards about equally.

    A unit above an equal share of what is left gets a shard of its own, and the others share the rest.
    """
    left, total, runs, shard = sorted(sizes, reverse=True), sum(s * n for s, n in sizes), [], 0
    while left and shard < shards - 1 and left[0][0] * (shards - shard) > total:
        size, count = left[0]
        runs.append((size, 1, shard))
        left[:1] = [(size, count - 1)] if count > 1 else []
        total, shard = total - size, shard + 1
    if left:
        runs += [(size, n, shard + k) for size, n, k in best_fit(left, least_capacity(left, shards - shard))[0]]
    return sorted(none_empty(runs, shards), key=lambda run: -run[0])


def none_empty(runs: list[tuple[int, int, int]], shards: int) -> list[tuple[int, int, int]]:
    """Gives shards that best fit left empty about half of the fullest shard that has more than one unit."""
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for size, n, shard in runs:
        held[shard].append((size, n))
    load = lambda k: sum(s * n for s, n in held[k])
    for empty in [k for k in range(shards) if not held[k]]:
        several = [k for k in range(shards) if sum(n for _, n in held[k]) > 1]
        if not several:
            break
        full = max(several, key=load)
        room, kept = load(full) // 2, []
        for size, n in held[full]:
            moved = min(n, room // size)
            room -= moved * size
            held[empty] += [(size, moved)] if moved else []
            kept += [(size, n - moved)] if n > moved else []
        if not held[empty]:  # two units, the larger one first
            size, n = kept.pop()
            held[empty], kept = [(size, 1)], kept + ([(size, n - 1)] if n > 1 else [])
        held[full] = kept
    return [(size, n, k) for k, own in enumerate(held) for size, n in own]


def shard_documents(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: size (UTF-8 bytes of the text and 16), text_crc32, shard (from 0) and slot (its place in the shard).

    Documents with equal texts share a shard, unless all copies together are larger than an equal share: their
    copies are then placed one by one.  Null texts form a group like any other.  Rows that repeat an id are separate rows.
    Other columns are not read.
    """
    raw = F.coalesce(F.col(text_col).cast("binary"), F.lit("").cast("binary"))
    rows = written(docs.select(
        F.col(id_col).cast("long").alias("id"), (F.length(raw) + OVERHEAD).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"),
        F.xxhash64(text_col).alias("hash")), "sizes")
    same = ["size", "text_crc32", "hash"]
    share = (rows.agg(F.sum("size")).first()[0] or 0) / shards
    groups = rows.groupBy(*same).agg(F.count("*").alias("copies"))
    large = F.col("copies") * F.col("size") > share
    groups = written(groups.withColumn("unit", F.when(large, F.col("size")).otherwise(F.col("copies") * F.col("size"))).withColumn("large", large), "groups")
    single = rows.join(F.broadcast(groups.where("large").select(*same, "unit", "large")), same)  # fewer than ``shards`` groups
    units = written(groups.where("not large").select(*same, "unit", "large", F.lit(None).cast("long").alias("id")).union(
        single.select(*same, "unit", "large", "id")), "units")

    sizes = [(r["unit"], r["count"]) for r in units.groupBy("unit").count().collect()]  # at most sqrt(2 * bytes) sizes
    runs, since, seen = [], 0, None
    for size, count, shard in assign(sizes, shards):
        since = since if size == seen else 0
        runs.append((size, since, shard))
        since, seen = since + count, size
    plan = docs.sparkSession.createDataFrame(runs, "unit long, since long, shard int").groupBy("unit").agg(
        F.array_sort(F.collect_list(F.struct("since", "shard"))).alias("runs"))
    shard = F.element_at(F.filter("runs", lambda r: r["since"] <= F.col("rank")), -1)["shard"]
    placed = written(numbered(units, ["unit"], [*same, "id"], "rank").join(plan, "unit").select("id", *same, "large", shard.alias("shard")), "placed")
    whole = rows.join(placed.where("not large").select(*same, "shard"), same).select("id", *same, "shard")
    sharded = written(whole.union(placed.where("large").select("id", *same, "shard")), "sharded")
    return numbered(sharded, ["shard"], ["id", "text_crc32", "hash"], "slot").select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))

"""Repairs the turn structure of conversations at least cost.

A repaired conversation is empty or reads: perhaps a system turn, then user and assistant in turn.  Each turn becomes
one letter: who speaks and what is wrong with it.  What the rest of a conversation costs depends on that rest alone, so
conversations that end alike share an automaton's nodes: their letters are sorted from the end, and every node, with its cost and
best edit in each state of the grammar, is computed once for all conversations that pass through it.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import in_small_batches, runs, written

BLANKS = " \t\n\x0b\x0c\r"
#: Grammar states: nothing yet, after a system, a user, an assistant turn.  The role that may follow each, and the state it leads to.
NEXT_ROLE, NEXT_STATE, COMPLETE = "uuau", (2, 2, 3, 2), (True, False, False, True)
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, UNFINISHED = 2, 5, 1, 5
GONE = "x"  # a turn that has to be deleted
NO_ID = -(1 << 63)  # stands for a missing conv_id while turns are grouped


def nothing_left() -> tuple[list[int], bytes]:
    """Costs and first edits at the end of a conversation, by state."""
    return inserted([(0, ".") if done else (1 << 60, "~") for done in COMPLETE])


def inserted(own: list[tuple[int, str]]) -> tuple[list[int], bytes]:
    """The best of each state's own choice and of inserting the turn that may follow there; of equal costs the first letter wins."""
    best = [min(own[s], (INSERT + own[NEXT_STATE[s]][0], "I")) for s in (2, 3)]
    best = [min(own[s], (INSERT + best[0][0], "I")) for s in (0, 1)] + best
    return [c for c, _ in best], "".join(e for _, e in best).encode()


def before(turn: str, rest: list[int]) -> tuple[list[int], bytes]:
    """Costs and first edits of ``turn`` and what follows it, given the costs of what follows."""
    own = []
    for state in range(4):
        choices = [(DELETE + rest[state], "D")]
        if turn != GONE:
            role, more = turn.lower(), UNFINISHED if turn.isupper() else 0
            if role == NEXT_ROLE[state]:
                choices.append((more + rest[NEXT_STATE[state]], "K"))
            else:
                choices.append((more + REROLE + rest[NEXT_STATE[state]], "R"))
                if role == "s" and state == 0:
                    choices.append((more + rest[1], "K"))
        own.append(min(choices))
    return inserted(own)


def cheapest_edits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the cost and the edits to conversations, whose turns are spelled from the last to the first and sorted.

    Only the nodes of the latest conversation are kept, 36 bytes a turn; those it shares with the next one are not computed again.
    """
    costs, edits = nothing_left()
    costs, edits, last, found = array("q", costs), bytearray(edits), "", None
    for batch in batches:
        cost, audit = [], []
        for turns in batch.column("turns").to_pylist():
            if found is None or turns != last:
                shared = len(commonprefix((last, turns))) + 1
                del costs[4 * shared:], edits[4 * shared:]
                for turn in turns[shared - 1:]:
                    more, first = before(turn, costs[-4:])
                    costs.extend(more)
                    edits.extend(first)
                last, found = turns, (costs[-4], walk(turns, edits))
            cost.append(found[0])
            audit.append(found[1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cost, pa.int64()), pa.array(audit, pa.string())],
                                         names=[*batch.schema.names, "cost", "audit"])


def walk(turns: str, edits: bytearray) -> str:
    """The edits of a conversation, read from its first turn's node down to its end."""
    out, node, state = bytearray(), len(turns), 0
    while (edit := edits[4 * node + state]) != 46:
        out.append(edit)
        if edit != 73:
            node -= 1
        if edit != 68:
            kept_system = edit == 75 and state == 0 and turns[node] in "sS"
            state = 1 if kept_system else NEXT_STATE[state]
    return out.decode()


def described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation: what is wrong with it, and its turns as letters from the last to the first."""
    for table in runs(batches, "conv_id"):
        turn = table.column("turn").drop_null().to_numpy()
        gaps = int(turn[-1] - turn[0]) - np.count_nonzero(np.diff(turn)) if len(turn) else 0
        fault = table.column("fault").to_numpy()
        who = table.column("who").to_numpy().astype(np.uint8)
        pair = who[:-1].astype(int) * 256 + who[1:]
        legal = [ord(a) * 256 + ord(b) for a, b in ("su", "ua", "au")]
        letters = np.where(fault == 3, who - 32, np.where(fault > 0, ord(GONE), who)).astype(np.uint8)
        yield pa.RecordBatch.from_pylist([{
            "conv_id": table.column("conv_id")[0].as_py(), "gaps": gaps, **{name: int((fault == k).sum()) for k, name in enumerate(("blank", "duplicate", "truncated"), 1)},
            "illegal": int((~np.isin(pair, legal)).sum()), "turns": letters[::-1].tobytes().decode()}], schema=pa.schema(
                [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal")] + [("turns", pa.string())]))


def joined(batches: Iterable[pa.RecordBatch], size: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in fewer batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if len(held) == size:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def turns_of(rows: DataFrame, id_col: str) -> DataFrame:
    """conv_id, turn, role and text; a missing role or text counts as one space."""
    blank = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c)
    return rows.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("conv_id"), F.col("turn").cast("long").alias("turn"), blank("role"), blank("text"))


def with_id(found: DataFrame, id_col: str) -> DataFrame:
    """Gives the conversations their ids back."""
    return found.select(F.nullif(F.col("conv_id"), F.lit(NO_ID)).alias(id_col), *(c for c in found.columns if c != "conv_id"))


def faults(turns: DataFrame) -> DataFrame:
    """Adds ``who`` (the role's first letter as a number; o for roles other than system, user and assistant) and ``fault``:
    1 blank, 2 a repeat of an earlier turn, 3 without a closing mark, 0 none."""
    said: Column = F.rtrim("text", F.lit(BLANKS))
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    first = F.left("role", F.lit(1))
    return turns.withColumns({
        "who": F.ascii(F.when(first.isin("s", "u", "a"), first).otherwise("o")),
        "fault": F.when(said == "", 1).when(F.row_number().over(copies) > 1, 2).when(~F.right(said, F.lit(1)).isin(".", "!", "?"), 3).otherwise(0)})


def audit(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation of ``rows`` (conv_id, turn, role, text): its faults, and the cheapest edits that mend it.

    Turns are read in the order of turn, role and text; those without a number come first.  Columns: gaps (numbers missing between the first and
    last turn), blank, duplicate and truncated turns (each counted under its first fault), illegal (neighbours that may not follow each other),
    cost, and audit: D(elete), I(nsert), K(eep) and R(erole) in order, the first by letters among equally cheap ones.  Rows
    without a conv_id form one conversation.  Other columns are not read.

    Conversations are dealt out again by their endings and ids, so even one form that a third of them share is spread over tasks.
    """
    turns = faults(turns_of(rows, id_col).repartition("conv_id")).sortWithinPartitions("conv_id", "turn", "role", "text")
    found = written(turns.select("conv_id", "turn", "who", "fault").mapInArrow(
        lambda batches: joined(described(batches)),
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, turns string"), "conversations")
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = found.repartitionByRange(parts, "turns", "conv_id").sortWithinPartitions("turns")
    return ordered.mapInArrow(cheapest_edits, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, turns string, "
                              "cost long, audit string").drop("turns").transform(with_id, id_col)


def edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, str | None, str]]:
    """The turns of repaired conversations as (conv_id, role, text), from rows in which a conversation's edits precede its turns.

    A conversation begins with a role of None.
    """
    conv, left, state = None, iter(()), 0

    def until_next_turn() -> Iterator[tuple[str, str | None]]:
        """Inserted turns, then the edit of the next turn, if any is left."""
        for edit in left:
            yield edit
            if edit != "I":
                return

    def follow(edit: str, role: str, text: str) -> tuple[int | None, str, str]:
        nonlocal state
        keeps_system = edit == "K" and role[:1] == "s"
        role = role if edit == "K" else ROLES[NEXT_ROLE[state]]
        state = 1 if keeps_system else NEXT_STATE[state]
        return conv, role, text

    for batch in batches:
        for own, edits, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "edits", "role", "text"))):
            if edits is not None:
                yield from (follow(e, "", "") for e in left)  # insertions after the last turn
                conv, left, state = own, iter(edits), 0
                yield conv, None, ""
                continue
            for edit in until_next_turn():
                if edit != "D":
                    yield follow(edit, role, "" if edit == "I" else text)
    yield from (follow(e, "", "") for e in left)


def as_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out, place, size = [], 0, 0
    names = ["conv_id", "place", "role", "text"]
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    for conv, role, text in edited(batches):
        if role is None:
            place = 0
            continue
        out.append((conv, place, role, text))
        place, size = place + 1, size + len(text)
        if len(out) == 5000 or size > 1_000_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], names=names)
            out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], names=names)


def as_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Feeds each turn to its conversation's digest as it comes, so no conversation is ever held."""
    out: list[tuple] = []
    digest, conv, between = None, None, ""

    def flushed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([c for c, _ in out], pa.int64()), pa.array([d for _, d in out], pa.string())], names=["conv_id", "sha256"])

    for own, role, text in edited(batches):
        if role is None:
            if digest:
                out.append((conv, digest.hexdigest()))
                if len(out) == 10_000:
                    yield flushed()
                    out = []
            digest, conv, between = sha256(), own, ""
        else:
            digest.update(f"{between}{role}:{text}".encode())
            between = "\n"
    if digest:
        out.append((conv, digest.hexdigest()))
    yield flushed()


def with_edits(rows: DataFrame, audits: DataFrame, id_col: str) -> DataFrame:
    """Each conversation's edits, then its turns in order, in one task."""
    edits = audits.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("conv_id"), F.col("audit").alias("edits"), F.lit(None).cast("long").alias("turn"),
                          F.lit("").alias("role"), F.lit("").alias("text"))
    turns = turns_of(rows, id_col).select("conv_id", F.lit(None).cast("string").alias("edits"), "turn", "role", "text")
    return in_small_batches(edits.union(turns).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("edits").isNull(), "turn", "role", "text").select("conv_id", "edits", "role", "text"))


def repair(rows: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The repaired conversations: conv_id, place (from 0), role and text of every turn, after the edits that ``audit`` found for ``rows``.

    Inserted turns have an empty text.  A conversation of which nothing is left has no rows.
    """
    return with_edits(rows, audits, id_col).mapInArrow(as_rows, "conv_id long, place long, role string, text string").transform(with_id, id_col)


def digests(rows: DataFrame, audits: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation: the sha256 of its repaired turns, written role:text and joined by line ends."""
    return with_edits(rows, audits, id_col).mapInArrow(as_digests, "conv_id long, sha256 string").transform(with_id, id_col)

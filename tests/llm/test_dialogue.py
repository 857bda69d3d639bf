"""Conversation repair on invented turns, against every possible edit of short conversations."""

import itertools
import random
import re
from hashlib import sha256

from keyline.llm import dialogue

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
ROLE = {"u": "user", "a": "assistant"}


def repairs(turns):
    """Every way to edit (role, text, fault) turns with up to two insertions: (cost, edits, repaired turns)."""
    n = len(turns)
    gaps = [g for k in range(3) for g in itertools.combinations_with_replacement(range(n + 1), k)]
    for edits in itertools.product("DKua", repeat=n):
        if any(f in ("blank", "duplicate") and e != "D" for (_, _, f), e in zip(turns, edits)):
            continue
        for where in gaps:
            for roles in itertools.product("ua", repeat=len(where)):
                cost, audit, out = 0, "", []
                for i in range(n + 1):
                    for g, r in zip(where, roles):
                        if g == i:
                            cost, audit = cost + 5, audit + "I"
                            out.append((ROLE[r], ""))
                    if i < n:
                        role, text, fault = turns[i]
                        e = edits[i]
                        cost += {"D": 2, "K": 0}.get(e, 1) + (5 if e != "D" and fault == "truncated" else 0)
                        audit += e if e in "DK" else "R"
                        if e != "D":
                            out.append((role if e == "K" else ROLE[e], text))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
                    yield cost, audit, out


def read(rows):
    """Turns in order with their first fault."""
    turns, seen = [], set()
    for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or " ", r[2] or " ")):
        role, text = " " if role is None else role, " " if text is None else text
        body = text.rstrip(" \t\n\x0b\x0c\r")
        fault = "blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else ""
        seen.add((role, text))
        turns.append((role, text, fault))
    return turns


def invented(n, seed=4):
    """Made-up conversations with every kind of fault."""
    rng = random.Random(seed)
    roles, texts = ["user", "assistant", "system", "tool", None], ["Yes.", "No!", "Why", "", None, " \n", "So. ", " "]
    for i in range(n):
        size = rng.choice([1, 2, 3, 3, 4, 4])
        yield i, [(rng.choice([None, 0, 1, 2, 3, 7]), rng.choice(roles[:3] if rng.random() < 0.8 else roles), rng.choice(texts)) for _ in range(size)]


def table(spark, conversations):
    return spark.createDataFrame([(i, *row, "x") for i, rows in conversations for row in rows], SCHEMA)


def test_repairs_are_the_cheapest_of_all(spark):
    conversations = list(invented(150)) + [(None, [(0, "user", "Hi.")])]
    rows = table(spark, conversations)
    audits = dialogue.audit(rows)
    got = {r["conv_id"]: r for r in audits.collect()}
    lines = {i: [] for i, _ in conversations}
    for r in sorted(dialogue.repair(rows, audits).collect(), key=lambda r: r["place"]):
        lines[r["conv_id"]].append((r["role"], r["text"]))
    digests = {r["conv_id"]: r["sha256"] for r in dialogue.digests(rows, audits).collect()}
    assert len(got) == len(digests) == len(conversations)
    for i, own in conversations:
        turns = read(own)
        cost, audit, out = min(repairs(turns), key=lambda x: x[:2])
        assert (got[i]["cost"], got[i]["audit"], lines[i]) == (cost, audit, out), turns
        assert digests[i] == sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()
        assert [got[i][f] for f in ("blank", "duplicate", "truncated")] == [sum(t[2] == f for t in turns) for f in ("blank", "duplicate", "truncated")]
        numbers = {r[0] for r in own} - {None}
        assert got[i]["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert got[i]["illegal"] == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))


def test_long_and_missing_conversations(spark):
    long = [(k, "ua"[k % 2] == "u" and "user" or "assistant", f"Turn {k}. " + "x" * (k == 3) * 3_000_000 + ".") for k in range(3000)]
    rows = table(spark, [(1, long)])
    audits = dialogue.audit(rows)
    assert audits.first()["audit"] == "K" * 3000
    assert dialogue.digests(rows, audits).first()["sha256"] == sha256("\n".join(f"{r}:{t}" for _, r, t in long).encode()).hexdigest()
    nothing = rows.where("false")
    assert dialogue.audit(nothing).count() == 0 and dialogue.repair(nothing, dialogue.audit(nothing)).count() == 0
    assert dialogue.digests(nothing, dialogue.audit(nothing)).count() == 0

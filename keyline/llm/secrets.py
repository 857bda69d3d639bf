"""Finds secrets in texts: keys of known forms, and strings too random to be words.

A candidate is a run of the characters that a kind of key is made of.  A window slides over it; counts of its characters follow by
one in, one out, and give its Shannon entropy at every place.  Windows above their kind's limit make a finding, unless the string is
on the allow-list.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import in_small_batches, slices

#: Keys of known forms: pattern, the group that is measured, and its least length.  Letters of the names count in either case.
KNOWN = {
    "assign": (re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 1, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
#: Without one of these, in lower case, a text holds no assignment.
NAMES = ("passw", "secret", "token", "apikey", "api_key")


@dataclass(frozen=True)
class Alphabet:
    """Characters that a kind of key is made of, the window in characters, and the least entropy in bits a character."""

    kind: str
    characters: str
    window: int
    bits: float


#: Twenty random characters have about 3.3 bits each as hex digits and 4.0 as letters of both cases and digits.
ALPHABETS = (
    Alphabet("random_hex", "0-9A-Fa-f", 20, 2.9),
    Alphabet("random_text", "A-Za-z0-9+/_=-", 20, 3.7),
)
#: A word, also in camel case or capitals, with a number behind it, or a number.
PLAIN_WORD = r"(?:[A-Z]?[a-z]+(?:[A-Z][a-z]+)*[0-9]*|[A-Z]+[0-9]*|[0-9]+)"
#: Harmless strings: plain words joined by marks (paths, names, dates), runs of marks, and universally unique ids.
ALLOWED = (
    rf"[+/_=-]*(?:{PLAIN_WORD}(?:[+/_=-]+{PLAIN_WORD})*[+/_=-]*)?",
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
)
FINE = 1 << 20  # entropies are summed in whole parts of a bit, so one character in and out leave no rounding behind


def known_keys(text: str) -> list[tuple[int, int, str]]:
    """Keys of known forms as (start, place in ``KNOWN``, end, kind): the leftmost matches of each kind that are long enough."""
    found = []
    lower = text.lower()
    for k, (kind, (pattern, group, least)) in enumerate(KNOWN.items()):
        if kind == "assign" and not any(name in lower for name in NAMES) or kind == "access" and "AKIA" not in text:
            continue
        found += [(m.start(), k, m.end(), kind) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return found


def random_windows(text: str, window: int, bits: float) -> list[tuple[int, int]]:
    """Where windows of ``text`` have at least ``bits`` of entropy a character: the ranges that they cover together."""
    weight = [0] + [round(FINE * c * log2(c)) for c in range(1, window + 1)]
    most = FINE * window * (log2(window) - bits)
    counts: dict[str, int] = {}
    total, out = 0, []
    for i, new in enumerate(text):
        n = counts.get(new, 0)
        if i >= window:
            old = text[i - window]
            m = counts[old]
            counts[old] = m - 1
            total += weight[m - 1] - weight[m]
            n -= old == new
        counts[new] = n + 1
        total += weight[n + 1] - weight[n]
        if i + 1 >= window and total <= most:
            start = i + 1 - window
            if out and start <= out[-1][1]:
                out[-1] = out[-1][0], i + 1
            else:
                out.append((start, i + 1))
    return out


class Scanner:
    """Scans texts with compiled patterns."""

    def __init__(self, alphabets: tuple[Alphabet, ...], allowed: tuple[str, ...]):
        self.candidates = [(a, re.compile(rf"(?<![{a.characters}])[{a.characters}]{{{a.window},}}")) for a in alphabets]
        self.allowed = re.compile("|".join(f"(?:{p})" for p in allowed)) if allowed else None

    def scan(self, text: str) -> list[dict]:
        """All findings by start; random strings that touch a finding of an earlier kind are left out."""
        found = known_keys(text)
        for k, (alphabet, pattern) in enumerate(self.candidates, len(KNOWN)):
            for m in pattern.finditer(text):
                if self.allowed and self.allowed.fullmatch(m[0]):
                    continue
                for a, b in random_windows(m[0], alphabet.window, alphabet.bits):
                    a, b = a + m.start(), b + m.start()
                    if not any(start < b and a < end for start, _, end, _ in found):
                        found.append((a, k, b, alphabet.kind))
        return [{"kind": kind, "start": a, "end": b} for a, _, b, kind in sorted(found)]


def find_secrets(docs: DataFrame, alphabets: tuple[Alphabet, ...] = ALPHABETS, allowed: tuple[str, ...] = ALLOWED,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``secrets``, the findings (kind, start, end) by start.

    Places count characters (code points); the end is exclusive.  ``allowed`` are patterns of whole candidates that are no secrets; they
    never hide a key of a known form.  Null and empty texts have no findings.  Rows that repeat an id each get a row.  Other columns are not read.
    """
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(alphabets, allowed)
        for batch in slices(batches, "text", 4_000_000):
            found = [scanner.scan(text) if text else [] for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, kinds)], names=["id", "secrets"])
    rows = in_small_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInArrow(run, "id long, secrets array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_col)

"""Word use of sources, compared word by word with plain dictionaries."""

import random
import re
from collections import Counter

import pytest

from keyline.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string"


def brute_force(docs, least, top):
    """Every pair of sources over every kept word."""
    out = {}
    texts = [(t or "", lang or "", source or "") for t, lang, source in docs]
    for lang in {x[1] for x in texts}:
        words = {s: Counter() for _, own, s in texts if own == lang}
        held = Counter()
        for t, own, s in texts:
            if own == lang:
                found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", t)]
                words[s].update(found)
                held.update(set(found))
        kept = [w for w in held if held[w] >= least]

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 1_000_000_000 * (count[w] + 5) // total for w in kept}
        p, q = {s: shares(c) for s, c in words.items()}, shares(sum(words.values(), Counter()))
        for s in words:
            pairs = [(sum(abs(p[s][w] - p[o][w]) for w in kept), o) for o in words if o != s]
            terms = [(p[s][w] - q[w], w) for w in kept if words[s][w] and p[s][w] > q[w]]
            for part, own in (("pair", pairs), ("term", terms)):
                for k, (value, item) in enumerate(sorted(own, key=lambda x: (-x[0], x[1].encode()))[:top if part == "term" else None], 1):
                    out[lang, s, part, k] = item, value
    return out


@pytest.mark.parametrize("cell", [500_000, 40])
def test_sources_match_brute_force(spark, monkeypatch, cell):
    monkeypatch.setattr(divergence, "CELL", cell)
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéßЖ", k=rng.randint(1, 3))) for _ in range(60)] + ["It's", "x9y", "UP", "É", "a\x00b"]
    docs = [(" ".join(rng.choices(words, k=rng.randint(1, 60))), rng.choice(["en", "de", None]), rng.choice(["a", "b", "é", "z9", None])) for _ in range(400)]
    docs += [(None, "en", "silent"), ("", "rare", "r1"), ("once", "rare", "r2"), ("w " * 20_000, "de", "a"), *docs[:5]]
    got = divergence.audit(spark.createDataFrame([(i, *d, "x") for i, d in enumerate(docs)], SCHEMA), 20, 7).collect()
    assert {(r["lang"], r["source"], r["part"], r["rank"]): (r["item"], r["value"]) for r in got} == brute_force(docs, 20, 7)


def test_no_documents(spark):
    assert divergence.audit(spark.createDataFrame([], SCHEMA)).count() == 0

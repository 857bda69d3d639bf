"""Scores texts with a class-based bigram model (Brown classes) learned from a corpus.

Exchange clustering moves words between classes for as long as the likelihood of class pairs rises.  It starts on the driver with
the most frequent words and the endings of all others.  Then every word above a fixed count moves on its own: Spark
counts the classes around each word as sparse rows, and each word goes where these are likeliest.  A word's probability is that of its class after
the class before it, times that of the word within its class.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import opened, shared_value, slices, written
from keyline.llm.words import U64, hashed_words
from keyline.operators.deadlines import whole_keys

#: Frequent words with a unit of their own when clustering starts, and units of endings; unit 0 is the end of a text.
ALONE, ENDINGS = 511, 256
UNITS = 1 + ALONE + ENDINGS
#: Words that occur so often choose their own class.  Their number sets that of the classes, within these bounds.
OFTEN, CLASSES = 20, (48, 240)
#: How often all words choose again.
ROUNDS = 2
#: Words whose counts and classes every task holds (18 bytes each).  The counts of all rarer words are joined; their class is that of their ending.
HELD = 400_000
END = np.zeros(1, U64)


class Lookup:
    """Positions of 64-bit hashes in a sorted table, through an index on their leading bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys, U64(2**64 - 1))
        self.bits = max(1, int(len(keys)).bit_length())
        lead = (keys >> U64(64 - self.bits)).astype(np.int64)
        counts = np.bincount(lead, minlength=1 << self.bits)
        self.start = np.concatenate([[0], np.cumsum(counts)[:-1]])
        self.most = int(counts.max(initial=0))

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The position of each hash, or -1."""
        out = np.full(len(hashes), -1)
        at = self.start[(hashes >> U64(64 - self.bits)).astype(np.int64)]
        rest = np.arange(len(hashes))
        for _ in range(self.most):
            own = self.keys[at]
            same = own == hashes[rest]
            out[rest[same]] = at[same]
            more = own < hashes[rest]
            rest, at = rest[more], at[more] + 1
            if not len(rest):
                break
        return out


def endings(words) -> np.ndarray:
    """A number below ``ENDINGS`` for the last three bytes of each word."""
    return (words.hash_span(np.maximum(words.ends - 3, words.starts), words.ends) % U64(ENDINGS)).astype(np.int16)


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of the texts with their ending and count, merged over many texts before they move."""
    held: list[tuple] = []
    size = 0

    def merged():
        h, e, c = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(h, kind="stable")
        h, e, c = h[order], e[order], c[order]
        first = np.flatnonzero(np.append(True, h[1:] != h[:-1]))
        return h[first], e[first], np.add.reduceat(c, first)

    for batch in slices(batches, "text"):
        words = hashed_words(batch.column("text"))
        h, at, c = np.unique(words.hashes, return_index=True, return_counts=True)
        held.append((np.append(h, END), np.append(endings(words)[at], np.int16(-1)), np.append(c, batch.num_rows)))
        size += len(h)
        if size > 3_000_000:
            held = [merged()]
            size = 2 * len(held[0][0])
            if size > 3_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(held[0][0].view(np.int64)), *map(pa.array, held[0][1:])], names=["h", "ending", "n"])
                held, size = [], 0
    if held:
        h, e, c = merged()
        yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(e), pa.array(c)], names=["h", "ending", "n"])


@dataclass
class Model:
    """Held words with their counts and classes, classes of endings, and what scoring needs of the corpus."""

    lookup: Lookup
    counts: np.ndarray
    tokens: int
    end_count: int
    distinct: int
    own: np.ndarray  # per held word: its unit while clustering starts, then its class; -1 where the ending decides
    endings: np.ndarray
    follow: np.ndarray | None = None  # log10 chance of a class after a class
    within: np.ndarray | None = None  # log10 of each class's mass: its tokens, distinct words and one unseen word

    def read(self, words) -> tuple[np.ndarray, np.ndarray]:
        """The position of every word among the held ones, and its unit or class."""
        at = self.lookup.find(words.hashes)
        own = np.where(at >= 0, self.own[at], -1)
        return at, np.where(own >= 0, own, self.endings[endings(words)])


def with_ends(unit: np.ndarray, words) -> tuple[np.ndarray, np.ndarray]:
    """Units with an end after every text, and the same moved on by one: what stands before each."""
    full = np.insert(unit, words.first[1:], 0)
    return full, np.append(0, full[:-1])


def count_pairs(shared, kinds: int):
    """How often each of ``kinds`` units or classes follows each other."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, total = opened(shared), np.zeros(kinds * kinds, np.int64)
        for batch in slices(batches, "text"):
            words = hashed_words(batch.column("text"))
            unit, before = with_ends(model.read(words)[1], words)
            total += np.bincount(before.astype(np.int64) * kinds + unit, minlength=kinds * kinds)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])
    return run


def count_neighbours(shared, classes: int):
    """Per held word that occurs often: the classes before it (from 0) and after it (from ``classes``), merged over many texts before they move.

    ``place`` is the word's position times twice the number of classes, plus the class.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, held, size = opened(shared), [], 0

        def merged() -> tuple[np.ndarray, np.ndarray]:
            keys, n = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(keys, kind="stable")
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            return keys[first], np.add.reduceat(n, first)

        def rows(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["place", "n"])
        for batch in slices(batches, "text"):
            words = hashed_words(batch.column("text"))
            at, own = model.read(words)
            full, before = with_ends(own, words)
            word = np.insert(at, words.first[1:], -1)
            some = np.flatnonzero(model.counts[word] * (word >= 0) >= OFTEN)
            place = word[some].astype(np.int64) * 2 * classes
            held.append(np.unique(np.concatenate([place + before[some], place + classes + full[some + 1]]), return_counts=True))
            size += len(held[-1][0])
            if size > 3_000_000:
                held = [merged()]
                size = 2 * len(held[0][0])
                if size > 3_000_000:
                    yield rows(*held[0])
                    held, size = [], 0
        if held:
            yield rows(*merged())
    return run


def choose_classes(pairs: np.ndarray):
    """The class in which each word's neighbours are likeliest, given how often classes follow each other; class 0 is for ends alone."""
    classes = len(pairs)
    seen = np.log(pairs + 0.5)
    size = np.log(pairs.sum(axis=1) + 0.5 * classes) + np.log(pairs.sum(axis=0) + 0.5 * classes)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches, ["word"]):
            word, near, n = (table[c].to_numpy() for c in ("word", "near", "n"))
            names, place = np.unique(word, return_inverse=True)
            for k in range(0, len(names), 5000):
                some = (place >= k) & (place < k + 5000)
                count = min(5000, len(names) - k)
                around = np.bincount((place[some] - k) * 2 * classes + near[some], n[some], count * 2 * classes).reshape(count, 2 * classes)
                gain = around[:, :classes] @ seen + around[:, classes:] @ seen.T - around[:, :classes].sum(axis=1, keepdims=True) * size
                yield pa.RecordBatch.from_arrays([pa.array(names[k:k + count]), pa.array((1 + np.argmax(gain[:, 1:], axis=1)).astype(np.int16))], names=["word", "class"])
    return run


def likelihood(pairs: np.ndarray) -> float:
    """How well classes foretell each other: the part of the corpus's log likelihood that depends on the classes."""
    f = lambda x: float((x * np.log(np.maximum(x, 1))).sum())
    return f(pairs) - f(pairs.sum(axis=0)) - f(pairs.sum(axis=1))


def exchange(pairs: np.ndarray, classes: int = CLASSES[0], sweeps: int = 6) -> np.ndarray:
    """The class of each unit: every unit moves to the class where the pair counts' likelihood is highest, until none does.

    Unit 0, the end of a text, keeps class 0 to itself.
    """
    f = lambda x: x * np.log(np.maximum(x, 1))
    n = len(pairs)
    order = np.argsort(-pairs.sum(axis=0), kind="stable")
    own = np.zeros(n, np.int64)
    own[order] = 1 + np.arange(n) % (classes - 1)
    own[0] = 0
    one = np.eye(classes)[own]
    m = one.T @ pairs @ one
    for _ in range(sweeps):
        moved = 0
        for w in order[order > 0]:
            a, s = own[w], pairs[w, w]
            out, back = np.bincount(own, pairs[w], classes), np.bincount(own, pairs[:, w], classes)
            out[a] -= s
            back[a] -= s
            m[a] -= out
            m[:, a] -= back
            m[a, a] -= s
            rows, cols = m.sum(axis=1), m.sum(axis=0)
            fm, d = f(m), np.diag(m)
            gain = (f(m + out) - fm).sum(axis=1) + (f(m + back[:, None]) - fm).sum(axis=0)
            gain += f(d + out + back + s) - f(d + out) - f(d + back) + f(d)
            gain -= f(rows + out.sum() + s) - f(rows) + f(cols + back.sum() + s) - f(cols)
            b = 1 + int(np.argmax(gain[1:]))
            m[b] += out
            m[:, b] += back
            m[b, b] += s
            own[w] = b
            moved += a != b
        if not moved:
            break
    return own


def learn(docs: DataFrame) -> tuple[Model, DataFrame]:
    """The model of all ``docs`` (text), and the table of every rarer word's count: (h, ending, n).

    Counts cover every word of every text.  What the session gathers has a fixed bound: counts and classes of ``HELD`` words, and pairs of
    units and classes.
    """
    texts = docs.select("text")
    words = written(texts.mapInArrow(count_words, "h long, ending short, n long").groupBy("h", "ending").agg(F.sum("n").alias("n")), "words")
    tokens, distinct, often = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") >= OFTEN, 1))).first()
    classes = int(np.clip(np.sqrt(often) / 3, *CLASSES))
    ends = texts.count()
    level = F.floor(F.log2("n") * 8).cast("int")
    levels = sorted(((r[0], r[1]) for r in words.groupBy(level).count().collect()), reverse=True)
    sizes = np.cumsum([c for _, c in levels])
    fits = int(np.searchsorted(sizes, HELD, "right"))
    least = levels[fits - 1][0] if fits else 1 << 30
    held = words.where(level >= least).toArrow()
    h = held.column("h").to_numpy().view(U64)
    order = np.argsort(h)
    h, count, ending = h[order], held.column("n").to_numpy()[order], held.column("ending").to_numpy()[order].astype(int)
    units = np.full(len(h) + 1, -1)
    ranked = np.lexsort((h, -count))
    top = ranked[h[ranked] != END[0]][:ALONE]
    units[top] = 1 + np.arange(len(top))
    model = Model(Lookup(h), np.append(count, 0), tokens, ends, distinct, units, 1 + ALONE + np.arange(ENDINGS))

    def pairs_of(kinds: int) -> np.ndarray:
        counted = texts.mapInArrow(count_pairs(shared_value(docs.sparkSession, model), kinds), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
        pairs = np.zeros(kinds * kinds)
        pairs[counted.column("pair").to_numpy()] = counted.column("n").to_numpy()
        return pairs.reshape(kinds, kinds)

    pairs = pairs_of(UNITS)
    of_unit = exchange(pairs, classes)
    one = np.eye(classes)[of_unit]
    pairs = one.T @ pairs @ one
    model.own = np.where(units >= 0, of_unit[units], -1)
    model.endings = of_unit[1 + ALONE:]
    for _ in range(ROUNDS):
        around = texts.mapInArrow(count_neighbours(shared_value(docs.sparkSession, model), classes), "place long, n long")
        chosen = around.groupBy("place").agg(F.sum("n").alias("n")).select(
            F.expr(f"cast(place div {2 * classes} as int)").alias("word"), (F.col("place") % (2 * classes)).cast("short").alias("near"), "n").repartition("word").sortWithinPartitions("word").mapInArrow(
            choose_classes(pairs), "word int, class short").toArrow()
        before = model.own
        model.own = before.copy()
        model.own[chosen.column("word").to_numpy()] = chosen.column("class").to_numpy()
        moved = pairs_of(classes)
        if likelihood(moved) <= likelihood(pairs):
            model.own = before
            break
        pairs = moved

    model.follow = np.log10((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 0.5 * classes))
    kinds = np.zeros(classes)
    for r in words.where("ending >= 0").groupBy("ending").count().collect():
        kinds[model.endings[r["ending"]]] += r["count"]
    alone = np.flatnonzero((model.own[:-1] >= 0) & (ending >= 0))
    np.subtract.at(kinds, model.endings[ending[alone]], 1)
    np.add.at(kinds, model.own[alone], 1)
    kinds[0] = 1
    model.within = np.log10(pairs.sum(axis=0) + kinds + 1)
    return model, words.where(level < least)


def score_texts(shared):
    """Per text: what the held words give, and the hashes of all other words."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, row = opened(shared), TaskContext.get().partitionId() << 36
        for batch in slices(batches, "text"):
            words = hashed_words(batch.column("text"))
            at, own = model.read(words)
            full, before = with_ends(own, words)
            seen = np.insert(np.where(at >= 0, np.log10(model.counts[at] + 1.0), 0), words.first[1:], np.log10(model.end_count + 1.0))
            first = words.first + np.arange(len(words.first))
            per_text = lambda x: np.add.reduceat(x, first[:-1])
            n = np.diff(first)
            rare = np.flatnonzero(at < 0)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(row + np.arange(len(n))), pa.array(n),
                pa.array(per_text(np.insert((at >= 0).astype(np.int64), words.first[1:], int(model.end_count > 0)))),
                pa.array(per_text(seen) - n * np.log10(model.tokens + model.distinct + 1)),
                pa.array(per_text(seen + model.follow[before, full] - model.within[full])),
                pa.ListArray.from_arrays(pa.array(np.searchsorted(rare, words.first).astype(np.int32)), pa.array(words.hashes[rare].view(np.int64))),
            ], names=["id", "row", "n_tokens", "n_known", "base_score", "score", "rare"])
            row += len(n)
    return run


def score(docs: DataFrame, model: Model, rarer: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: n_tokens, n_known, base_score, score (log10 probabilities) and perplexity.

    ``base_score`` is an add-one unigram model of the same corpus, ``score`` the class model.  Every text ends with an end token,
    so null and blank texts have one token.  Rows that repeat an id each get a row; other columns are not read.
    """
    shared = shared_value(docs.sparkSession, model)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scored = written(rows.mapInArrow(
        score_texts(shared), "id long, row long, n_tokens long, n_known long, base_score double, score double, rare array<long>"), "scored")
    more = scored.select("row", F.explode("rare").alias("h")).join(rarer, "h").groupBy("row").agg(
        F.sum(F.log10(F.col("n") + 1)).alias("gain"), F.count("*").alias("known"))
    return scored.join(more, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        *((F.col(c) + F.coalesce("gain", F.lit(0.0))).alias(c) for c in ("base_score", "score")),
    ).withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))

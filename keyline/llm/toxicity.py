"""Toxic spans and document scores from a linear-chain conditional random field.

Token labels come from document labels: three quarters of a bounded training
sample measure how much more often a word, or its beginning, stands in toxic documents;
in the rest, tokens of toxic documents with strong evidence count as
toxic and all others as clean.  The field learns from these labelled tokens.  Its
forward-backward marginals give the spans, and their sum gives the score.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyline.llm.common import in_small_batches, opened, shared_value, slices
from keyline.llm.words import U64, hashed_words, texts_of

SLOTS = 1 << 18
#: Features of a token: the whole word without its trailing marks, and beginnings of so many bytes.
BEGINNINGS = (4, 5, 6)
EDGES = np.array([-1.0, 0.5, 1.0, 2.0, 3.0, 4.0, 5.0])
BINS = len(EDGES) + 1
STRONG = 3.0
LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def token_slots(column: pa.Array):
    """Words of the texts and, per token, a table slot for each feature."""
    words = hashed_words(column)
    place = np.where(LETTER[words.data], np.arange(len(words.data)), -1)
    last = np.maximum.accumulate(place)[words.ends - 1] + 1 if len(words.ends) else words.ends
    ends = np.where(last > words.starts, last, words.ends)
    spans = [ends, *(np.minimum(ends, words.starts + k) for k in BEGINNINGS)]
    slots = [(words.hash_span(words.starts, e) % U64(SLOTS)).astype(np.int32) for e in spans]
    return words, np.array(slots).reshape(len(spans), len(words.starts)), ends


def sample_slots(texts: pa.Array, run: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per text, and every token's slots; reads ``run`` texts at a time, so only the slots of all texts are held."""
    counts, slots = [], []
    for k in range(0, max(len(texts), 1), run):
        words, own, _ = token_slots(texts.slice(k, run))
        counts.append(words.counts)
        slots.append(own)
    return np.concatenate(counts), np.concatenate(slots, axis=1)


def evidence(slots: np.ndarray, doc: np.ndarray, toxic: np.ndarray, used: np.ndarray) -> np.ndarray:
    """Log odds of standing in a toxic document, per feature and slot; 0 where under three documents have it.

    ``used`` marks the documents that ``doc`` refers to.
    """
    out = np.zeros((len(slots), SLOTS), np.float32)
    n1, n0 = (toxic & used).sum(), (~toxic & used).sum()
    for k, own in enumerate(slots):
        pairs = np.unique(doc.astype(np.int64) * SLOTS + own)
        bad = toxic[pairs // SLOTS]
        t, c = (np.bincount(pairs[x] % SLOTS, minlength=SLOTS) for x in (bad, ~bad))
        out[k] = np.where(t + c >= 3, np.log((t + 0.5) / (n1 + 1)) - np.log((c + 0.5) / (n0 + 1)), 0)
    return out


def prefix_products(m: np.ndarray, block: int = 64) -> np.ndarray:
    """Running products m[0], m[0] m[1], ... of 2 x 2 matrices (n, 2, 2), each scaled to sum 1.

    Runs over all blocks at once, then carries the product of the earlier blocks into each.
    """
    n = len(m)
    rows = -(-n // block)
    out = np.zeros((rows * block, 2, 2))
    out[:n], out[n:] = m, np.eye(2)
    out = out.reshape(rows, block, 2, 2).transpose(1, 2, 3, 0).copy()
    for k in range(block):
        x = out[k] if k == 0 else np.stack([[out[k - 1][i, 0] * out[k][0, j] + out[k - 1][i, 1] * out[k][1, j] for j in (0, 1)] for i in (0, 1)])
        out[k] = x / x.sum(axis=(0, 1))
    if rows > 1:
        before = np.concatenate([np.eye(2)[None], prefix_products(out[-1].transpose(2, 0, 1), block)[:-1]]).transpose(1, 2, 0)
        out = np.stack([[before[i, 0] * out[:, 0, j] + before[i, 1] * out[:, 1, j] for j in (0, 1)] for i in (0, 1)]).transpose(2, 0, 1, 3)
        out /= out.sum(axis=(1, 2), keepdims=True)
    return out.transpose(3, 0, 1, 2).reshape(-1, 2, 2)[:n]


def marginals(emit: np.ndarray, first: np.ndarray, trans: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance that each token is toxic, and the chances of (previous state, state).

    ``emit``: score of the toxic state per token; ``first``: whether a token begins a document;
    ``trans``: scores of state pairs, whose row 0 also serves as the start.  A document's first matrix has equal
    rows, which makes it independent of what stands before, so all documents form one chain.
    """
    if not len(emit):
        return np.zeros(0), np.zeros((0, 2, 2))
    m = np.exp(np.where(first[:, None, None], trans[:1], trans)[:, :, :])
    m[:, :, 1] *= np.exp(np.clip(emit, -30, 30))[:, None]
    m /= m.sum(axis=(1, 2), keepdims=True)
    alpha = prefix_products(m)[:, 0]
    back = prefix_products(m[::-1].transpose(0, 2, 1))[::-1].transpose(0, 2, 1)
    beta = np.ones_like(alpha)
    beta[:-1] = back[1:].sum(axis=2)
    p = alpha * beta
    before = np.zeros_like(alpha)
    before[1:] = alpha[:-1]
    before[first] = (1, 0)
    pair = before[:, :, None] * m * beta[:, None, :]
    return p[:, 1] / p.sum(axis=1), pair / pair.sum(axis=(1, 2), keepdims=True)


@dataclass
class Field:
    """A trained field: evidence per slot, weights per evidence bin, state pairs, and the document score."""

    odds: np.ndarray
    weights: np.ndarray
    trans: np.ndarray
    document: np.ndarray

    def bins(self, slots: np.ndarray) -> np.ndarray:
        return np.stack([np.digitize(self.odds[k][own], EDGES) + k * BINS for k, own in enumerate(slots)])


def document_inputs(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document: 1, the expected number of toxic tokens on a log scale, and its square root."""
    total = np.concatenate([[0], np.cumsum(p)])
    expected = np.maximum(total[first[1:]] - total[first[:-1]], 0)
    return np.stack([np.ones(len(expected)), np.log(expected + 0.05), np.sqrt(expected)], axis=1)


def fit(texts: pa.Array, toxic: np.ndarray, log_odds: float = 0.0, steps: int = 15) -> Field:
    """Train on labelled texts; where a label is missing, every text scores low.

    ``log_odds`` of a toxic document among all labelled ones, less that of the sample: corrects the score for
    a sample with more toxic documents than there are.
    """
    counts, slots = sample_slots(texts)
    doc = np.repeat(np.arange(len(toxic)), counts)
    half = np.arange(len(toxic)) % 4 != 0
    own = half[doc]
    field = Field(evidence(slots[:, own], doc[own], toxic, half), np.zeros(len(slots) * BINS), np.zeros((2, 2)),
                  np.array([-4.0, 0.0, 0.0]))
    if not (toxic & ~half).any() or (toxic | half).all():
        return field
    slots, doc = slots[:, ~own], doc[~own]
    counts = counts[~half]
    first_of = np.concatenate([[0], np.cumsum(counts)])
    first = np.zeros(len(doc), bool)
    first[first_of[:-1][counts > 0]] = True
    bins = field.bins(slots)
    strongest = np.max([field.odds[k][s] for k, s in enumerate(slots)], axis=0)
    label = toxic[doc] & (strongest >= STRONG)
    prev = np.where(first, 0, np.append(0, label[:-1])).astype(int)
    seen = np.bincount(bins.ravel(), np.tile(label, len(bins)), len(field.weights))
    pairs = np.bincount(prev * 2 + label, minlength=4).reshape(2, 2)
    often = np.bincount(bins.ravel(), minlength=len(field.weights)) + 10.0
    field.trans = np.log((pairs + 1) / (pairs + 1).sum(axis=1, keepdims=True))
    for _ in range(steps):
        p, pair = marginals(field.weights[bins].sum(axis=0), first, field.trans)
        spread = np.bincount(bins.ravel(), np.tile(p * (1 - p), len(bins)), len(field.weights))
        miss = seen - np.bincount(bins.ravel(), np.tile(p, len(bins)), len(field.weights)) - 0.01 * field.weights
        field.weights += np.clip(miss / (len(bins) * spread + 1e-4 * often), -1, 1)
        field.trans += np.clip((pairs - pair.sum(axis=0)) / (pairs.sum(axis=1, keepdims=True) * 0.25 + 10), -0.5, 0.5)
    p, _ = marginals(field.weights[bins].sum(axis=0), first, field.trans)
    x, y = document_inputs(p, first_of), toxic[~half].astype(float)
    for _ in range(50):
        q = 1 / (1 + np.exp(-np.clip(x @ field.document, -30, 30)))
        step = np.linalg.solve((x * (q * (1 - q))[:, None]).T @ x + 0.5 * np.eye(3), x.T @ (y - q) - 0.5 * field.document)
        field.document += step / max(1, np.abs(step).max())
    field.document[0] += log_odds
    return field


def sample_of(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` ids, chosen by their hash, in an order that does not depend on the partitioning."""
    n = labelled.count()
    share = F.pmod(F.xxhash64("id", F.lit(7)), F.lit(1 << 20)) < int((1 << 20) * min(1, 0.95 * rows / max(n, 1))) + 1
    return labelled.where(share).orderBy(F.xxhash64("id"), "id").limit(rows)


def train(docs: DataFrame, labels: DataFrame, max_toxic: int = 1500, max_clean: int = 2500, max_chars: int = 20_000) -> Field:
    """Fit on a bounded sample of labelled documents: ``docs`` (id, text), ``labels`` (id, toxic).

    At most ``max_toxic`` and ``max_clean`` documents of up to ``max_chars`` characters each, so the
    sample has a fixed size bound.  Scoring has no such limits.
    """
    known = labels.where("id is not null and toxic is not null").groupBy("id").agg((F.max("toxic") > 0).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    ids = sample_of(known.where("toxic"), max_toxic).union(sample_of(known.where("not toxic"), max_clean))
    rows = docs.where(F.length("text") <= max_chars).join(F.broadcast(ids), "id").dropDuplicates(["id"]).orderBy(F.xxhash64("id")).toArrow()
    toxic = rows.column("toxic").to_numpy().astype(bool)
    both = toxic.any() and not toxic.all()
    shift = np.log(counts[True] / counts[False]) - np.log(toxic.sum() / (~toxic).sum()) if both else 0.0
    return fit(rows.column("text").combine_chunks(), toxic, shift)


def scorer(shared):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        field = opened(shared)
        for batch in slices(batches, "text"):
            words, slots, ends = token_slots(batch.column("text"))
            first = np.zeros(len(words.hashes), bool)
            first[words.first[:-1][words.counts > 0]] = True
            p, _ = marginals(field.weights[field.bins(slots)].sum(axis=0), first, field.trans)
            score = 1 / (1 + np.exp(-np.clip(document_inputs(p, words.first) @ field.document, -30, 30)))
            hit = np.flatnonzero(p >= 0.5)
            begin = np.searchsorted(hit, words.first).astype(np.int32)
            _, offsets = texts_of(batch.column("text"))
            origin = offsets[:-1][np.searchsorted(words.first[1:], hit, "right")]
            spans = pa.StructArray.from_arrays(
                [pa.array(words.starts[hit] - origin), pa.array(ends[hit] - origin), pa.array(p[hit])], names=["start", "end", "chance"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(score), pa.ListArray.from_arrays(pa.array(begin), spans)], names=["id", "score", "spans"])
    return run


def toxicity(docs: DataFrame, field: Field, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id, a score from 0 to 1, and the toxic spans.

    Spans are UTF-8 byte ranges of the text with the chance that the token there is toxic.
    Null and blank texts get the score of a text without toxic tokens, and no spans.  Rows that repeat an id
    each get a row.  Other columns are not read, so their names do not matter.
    """
    shared = shared_value(docs.sparkSession, field)
    rows = in_small_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInArrow(scorer(shared), "id long, score double, spans array<struct<start: long, end: long, chance: double>>"
                           ).withColumnRenamed("id", id_col)

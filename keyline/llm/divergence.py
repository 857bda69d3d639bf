"""Audits how far the sources of each language differ in their use of words.

Every source's smoothed word shares are compared with those of every other source, word by word.  Most sources lack most words, so the
sum runs over what is there: a source's words lead through an index by word to the sources that share them, and what they add goes to one
running total for each of these (the row-wise product of sparse matrices).  What absent words contribute is known from the
sources' sizes alone and is put right at the end.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.llm.common import in_small_batches, runs, slices, written
from keyline.llm.words import U64, hashed_words, mix, texts_of

#: Letters A to Z in lower case, a to z and all bytes beyond ASCII make words; every other byte becomes a space.
FOLD = np.full(256, 0x20, np.uint8)
FOLD[128:] = np.arange(128, 256)
FOLD[97:123] = FOLD[65:91] = np.arange(97, 123)
#: Shares are whole parts of a thousand million, after this many extra occurrences of every word.
PARTS, EXTRA = 1_000_000_000, 5
#: Counts of words by source that one task compares at a time, about.
CELL = 500_000


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte ranges of ``data`` as strings."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    own = data[np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])]
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own))


def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of a run of texts by language and source: occurrences, and texts that hold them."""
    for batch in slices(batches, "text", 2_000_000):
        data, offsets = texts_of(batch.column("text"))
        data = FOLD[data]
        words = hashed_words(pa.LargeStringArray.from_buffers(batch.num_rows, pa.py_buffer(offsets), pa.py_buffer(data)), fold=False)
        lang, source = (batch.column(c).dictionary_encode() for c in ("lang", "source"))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        text = np.repeat(np.arange(batch.num_rows), words.counts)
        _, at, n = np.unique(words.hashes ^ mix(text.astype(U64) + U64(1)), return_index=True, return_counts=True)
        _, first, same = np.unique(words.hashes[at] ^ mix(group[text[at]].astype(U64) + U64(1)), return_index=True, return_inverse=True)
        own = at[first]
        yield pa.RecordBatch.from_arrays([
            batch.column("lang").take(pa.array(text[own])), batch.column("source").take(pa.array(text[own])),
            spelled(data, words.starts[own], words.ends[own]), pa.array(np.bincount(same, n, len(first)).astype(np.int64)),
            pa.array(np.bincount(same, minlength=len(first)))], names=["lang", "source", "term", "n", "texts"])


def share(n: Column | str, total: str, terms: str = "terms") -> Column:
    """The smoothed share of a word with ``n`` of ``total`` occurrences among ``terms`` words: exact at any size; 0 where there are no words."""
    n = F.col(n) if isinstance(n, str) else n
    whole = lambda c: c.cast("decimal(20,0)")
    top = F.lit(PARTS).cast("decimal(10,0)") * whole(n + EXTRA)
    found = F.call_function("div", top, whole(F.col(total) + F.col(terms) * EXTRA))
    return F.when(F.col(terms) > 0, found + 1).otherwise(0)


def distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """For each point, the sum of its distances from all values."""
    values = np.sort(values)
    below = np.searchsorted(values, points)
    total = np.concatenate([[0], np.cumsum(values)])
    return points * (2 * below - len(values)) + total[-1] - 2 * total[below]


def compare(cells: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the words of each cell add to the difference of every two sources of a language.

    A cell holds every source once without a word: the share of a word that it lacks, and how many words there are to start from.
    """
    for table in runs(cells, "cell"):
        table = table.combine_chunks()
        bare = pc.is_null(table.column("term"))
        sources, postings = table.filter(bare), table.filter(pc.invert(bare))
        names, lacking = sources.column("source").combine_chunks(), sources.column("p").to_numpy()
        start = sources.column("terms").to_numpy()
        term = postings.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(term, kind="stable")
        term, p = term[order], postings.column("p").to_numpy()[order]
        who = pc.index_in(postings.column("source").combine_chunks(), value_set=names).to_numpy()[order]
        first = np.searchsorted(term, np.arange(len(order) + 1))
        by_source = np.argsort(who, kind="stable")
        begin = np.searchsorted(who[by_source], np.arange(len(names) + 1))
        lang = pa.array([table.column("lang")[0].as_py()] * len(names), pa.string())
        for g in range(len(names)):
            own = by_source[begin[g]:begin[g + 1]]
            apart = np.abs(lacking[g] - lacking)
            alone = distances(p[own], lacking) - len(own) * apart  # as if no other source had these words
            sizes = first[term[own] + 1] - first[term[own]]
            ends = np.cumsum(sizes)
            met = np.repeat(first[term[own]] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
            mine, other = np.repeat(p[own], sizes), who[met]
            total = alone + start * apart
            np.add.at(total, other, np.abs(mine - p[met]) - np.abs(mine - lacking[other]) - np.abs(lacking[g] - p[met]) + apart[other])
            me = pa.array([names[g].as_py()] * len(names), pa.string())
            yield pa.RecordBatch.from_arrays([lang, me, names, pa.array(total)], names=["lang", "source", "item", "value"])
            yield pa.RecordBatch.from_arrays([lang, names, me, pa.array(alone)], names=["lang", "source", "item", "value"])


def ranked(rows: DataFrame) -> DataFrame:
    """Numbers the rows of each source from 1, the largest value first, then by item."""
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))


def audit(docs: DataFrame, least_texts: int = 30, top: int = 50, text_col: str = "text", lang_col: str = "lang", source_col: str = "source") -> DataFrame:
    """Per language and source of ``docs``: its distance from every other source, and the words that set it apart.

    Columns: lang, source, part, item, value, rank.  Rows of part ``pair`` name another source of the language, with the sum of the
    differences in share over all words that at least ``least_texts`` texts of the language hold.  Rows of part ``term`` name the ``top`` words
    whose share is furthest above the language's.  Shares are parts of a thousand million.  Missing texts, languages and sources
    count as empty ones; a source without words still has its rows.  Repeated rows count each.  Other columns are not read.
    """
    text = lambda c, name: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
    rows = in_small_batches(docs.select(text(lang_col, "lang"), text(source_col, "source"), text(text_col, "text")))
    counts = written(rows.mapInArrow(count_words, "lang string, source string, term string, n long, texts long").groupBy(
        "lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts")), "word-counts")
    kept = written(counts.groupBy("lang", "term").agg(F.sum("n").alias("of_lang"), F.sum("texts").alias("texts")).where(
        F.col("texts") >= least_texts).drop("texts"), "kept-words")
    counted = written(counts.drop("texts").join(kept, ["lang", "term"]), "postings")
    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("of_lang").alias("lang_total"))
    none = F.lit(0).cast("long")
    sources = written(
        rows.select("lang", "source").distinct().join(counted.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(languages, "lang", "left").select("lang", "source", *(F.coalesce(c, none).alias(c) for c in ("total", "terms", "lang_total"))), "sources")

    postings = counted.join(sources, ["lang", "source"]).select("lang", "source", "term", share("n", "total").alias("p"), share("of_lang", "lang_total").alias("q"))
    terms = ranked(postings.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))).where(F.col("rank") <= top)

    cells = -(-counted.count() // CELL) or 1
    cell = lambda k: F.concat_ws(":", k, F.col("lang")).alias("cell")
    lacking = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), share(none, "total").alias("p"), "terms",
                             F.explode(F.sequence(F.lit(0), F.lit(cells - 1))).alias("k"))
    lacking = lacking.select(cell(F.col("k")), "lang", "source", "term", "p", F.when(F.col("k") == 0, F.col("terms")).otherwise(none).alias("terms"))
    split = postings.select(cell(F.pmod(F.xxhash64("term"), F.lit(cells))), "lang", "source", "term", "p", none.alias("terms")).union(lacking)
    pairs = split.repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "lang string, source string, item string, value long").where(
        "source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return ranked(pairs).select(*columns("pair")).union(terms.select(*columns("term")))

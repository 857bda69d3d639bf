"""Word counts over text lines.

Words are the pieces between single spaces (U+0020 only), compared as exact
strings.  The batch count is a partial aggregate, so a heavily skewed
vocabulary (one word a large share of all tokens) is reduced on the map
side.  The running count uses the segmented ordered scan keyed by word, with
segments of line ranges, so the hottest word is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyline.functions.text import split_fields
from keyline.operators.scan import RunningSum, ordered_scan


def tokenize(lines: DataFrame) -> DataFrame:
    """One row per word with its 0-based position in the line."""
    return lines.select("path", "line_no",
                        F.posexplode(split_fields(F.col("line"), " ")).alias("pos", "word"))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences of each exact word."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def line_segment(lines_per_segment: int = 10_000) -> Column:
    """Segments of consecutive lines of a file; ordered like (path, line_no)."""
    return F.struct(F.col("path"), F.floor(F.col("line_no") / F.lit(lines_per_segment)).alias("block"))


def running_word_count(words: DataFrame, lines_per_segment: int = 10_000, counted: DataFrame | None = None) -> DataFrame:
    """The k-th occurrence of a word, in (path, line_no, pos) order, emits k.

    ``counted`` (word, n) continues earlier lines: each of its rows goes before the word's first line and weighs as much as
    all that it stands for, so no word is joined with its count.
    """
    rows = words.select("path", "line_no", "pos", "word", F.lit(1).cast("long").alias("_weight"))
    if counted is not None:
        rows = rows.union(counted.select(F.lit(""), F.lit(-1).cast("long"), F.lit(-1), "word", "n"))
    out = ordered_scan(rows, ["word"], [F.col("path"), F.col("line_no"), F.col("pos")],
                       line_segment(lines_per_segment), sums=[RunningSum("n", F.col("_weight"))])
    return out.where("pos >= 0").select("path", "line_no", "pos", "word", "n")


def approx_top_words(words: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words, or all if there are fewer.

    Counts are exact: partial counts spill to disk where the vocabulary
    outgrows memory, so a flat vocabulary loses no word.
    """
    top = word_count(words).orderBy(F.desc("n"), F.asc("word")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("n"), F.asc("word")))
                      .cast("int").alias("rank"), "word", "n")

"""Prepares documents for training: drops toxic and low-quality ones and near copies, then packs the rest.

    from corpus_pipeline import run
    run(spark, "/data/landing").write.parquet("/data/out/sequences")

Each stage takes (spark, documents, landing folder).  All but the last return documents; each stage's
result is written as Parquet and read back, so that a lost executor never repeats an earlier stage.  Rows without an id cannot be
told apart and stay; rows that repeat an id stay or go together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import minhash, packing, rules, toxicity
from keyline.llm.common import read_table, written
from keyline.llm.queries import tokenizer_file


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``rejected``."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the labelled examples do not mark as toxic."""
    texts = read_table(spark, folder, "documents").select(F.col("doc_id").alias("id"), "text")
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), "toxic")
    scores = toxicity.toxicity(docs, toxicity.train(texts, labels))
    return without(docs, scores.where("score >= 0.5"))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return without(docs, rules.judge(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    return without(docs, minhash.near_duplicates(docs).where("not kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document: its token ids (little-endian u4 in a binary), training sequence and offset.

    The plan needs lengths alone, so the ids join their places at the end, by a number that also tells pieces of repeated or missing ids apart.
    """
    pieces = written(packing.cut(docs, tokenizer_file(), end=1).withColumn("piece", F.monotonically_increasing_id()), "pieces")
    return packing.pack(pieces.drop("ids")).join(pieces.select("piece", "ids"), "piece").drop("piece")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a landing folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Jobs over landed tables: each reads ``<folder>/<table>.parquet`` and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.llm import class_lm, divergence, embeddings, importance, minhash, packing, rules, secrets, sharding, token_files, trie_bpe
from keyline.llm import toxicity as toxic
from keyline.llm.common import read_table, written
from keyline.session import scratch_path


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(folds: int, id_col: str = "doc_id") -> Column:
    """The fold of a document: crc32 of its id as text, modulo ``folds``; rows without an id have none."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of near copies it belongs to, and whether it stands for the group."""
    return minhash.near_duplicates(read_table(spark, folder, "documents"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with a toxicity score learned from four fifths of the labels, and the toxic spans."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").where(fold(5) != 0).select(F.col("doc_id").alias("id"), "toxic")
    field = toxic.train(docs.select(F.col("doc_id").alias("id"), "text"), labels)
    return toxic.toxicity(docs, field).select(
        "doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under word classes learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold(7) == 2, F.lit(False))
    model, rarer = class_lm.learn(docs.where(~held_out))
    return class_lm.score(docs, model, rarer).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "perplexity")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding with its number of near copies under the same label, and the group they form."""
    return embeddings.near_vectors(read_table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal bytes."""
    return sharding.shard_documents(read_table(spark, folder, "documents"), 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality counts and verdict."""
    return rules.judge(read_table(spark, folder, "documents"))


def token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as a table of packed token ids, reads it back, and reports each document's place and checksum."""
    path = scratch_path(spark, "token-table")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer_file(), end=2)
    return token_files.read_tokens(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Resamples all documents towards those labelled as good; keeps the share of good labels."""
    labels = read_table(spark, folder, "labels").where("quality is not null")
    share = labels.agg(F.avg((F.col("quality") > 0).cast("double"))).first()[0]
    return importance.resample(read_table(spark, folder, "documents"), labels.where("quality > 0").select("doc_id"), share or 0.0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document; reports digests of the ids and of the decoded text."""
    path = tokenizer_file()
    both = trie_bpe.decode(trie_bpe.encode(read_table(spark, folder, "documents"), path), path)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Packs all documents into sequences of 2,048 tokens; reports each piece's place and checksum."""
    pieces = packing.cut(read_table(spark, folder, "documents"), tokenizer_file(), end=1)
    return packing.pack(written(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language differ in their use of words, and the words that set each apart."""
    return divergence.audit(read_table(spark, folder, "documents"), 30, 50)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, a digest of their places, and the places of all findings."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    known = F.filter("secrets", lambda s: s["kind"].isin(*secrets.KNOWN))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    places = lambda some: F.array_join(F.transform(some, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select("doc_id", *map(count, secrets.KNOWN), F.sha2(places(known), 256).alias("base_sha256"), places("secrets").alias("spans"))

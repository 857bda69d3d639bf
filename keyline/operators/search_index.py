"""A stored full-text index that is kept current by adding to it.

Entries (term, document, count) lie in folders by a hash of the term and sorted by term, so a search reads those of its own terms only.  Writes add
a version with the changed documents' new entries; an older entry of a document that a later version names is void.  Corpus totals are stored
with each version, so no search counts documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyline.operators import search

ENTRY = "term string, doc_id string, tf bigint, doc_len bigint, version int, bucket int"
DOCUMENT = "doc_id string, doc_len bigint, version int"
BUCKETS = 64


def bucket_of(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(BUCKETS)).cast("int")


class SearchIndex:
    """The index stored under ``path``, which must be a new folder or hold an index."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _read(self, part: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.path}/{part}")

    def _void(self, entries: DataFrame) -> DataFrame:
        """Entries without those of documents that a later version has written again."""
        later = self._read("documents", DOCUMENT).where("version > 0").select("doc_id", F.col("version").alias("_later"))
        newest = later.groupBy("doc_id").agg(F.max("_later").alias("_later"))
        return entries.join(newest, "doc_id", "left").where("_later is null or _later <= version").drop("_later")

    def add(self, docs: DataFrame, version: int) -> None:
        """Store documents (doc_id, text) as a version: 0 for the first, then one more each time.  Null texts take a document out of the index.

        A version that failed half way is written again as a whole.
        """
        tokens = F.coalesce(search.tokens(F.col("text")), F.array().cast("array<string>"))
        split = docs.select("doc_id", tokens.alias("tokens"))
        terms = split.select("doc_id", F.size("tokens").cast("long").alias("doc_len"), F.explode("tokens").alias("term"))
        entries = terms.groupBy("term", "doc_id", "doc_len").agg(F.count("*").alias("tf")).select("term", "doc_id", "tf", "doc_len", bucket_of(F.col("term")).alias("bucket"))
        entries.repartitionByRange("bucket", "term", "doc_id").sortWithinPartitions("bucket", "term", "doc_id").write.mode("overwrite").partitionBy(
            "bucket").parquet(f"{self.path}/entries/version={version}")
        split.select("doc_id", F.size("tokens").cast("long").alias("doc_len")).write.mode("overwrite").parquet(f"{self.path}/documents/version={version}")

        lengths = self._read("documents", DOCUMENT).where(F.col("version") <= version)
        changed = lengths.where(F.col("version") == version).select("doc_id")
        old = lengths.where(F.col("version") < version).join(changed, "doc_id", "left_semi").groupBy("doc_id").agg(F.max_by("doc_len", "version").alias("doc_len"))
        change = lengths.where(F.col("version") == version).select("doc_len", F.lit(1).alias("sign")).union(old.select("doc_len", F.lit(-1))).where("doc_len > 0")
        totals = change.agg(F.coalesce(F.sum("sign"), F.lit(0)).alias("docs"), F.coalesce(F.sum(F.col("sign") * F.col("doc_len")), F.lit(0)).alias("tokens"))
        if version:
            totals = totals.union(self.spark.read.parquet(f"{self.path}/totals/version={version - 1}")).agg(F.sum("docs").alias("docs"), F.sum("tokens").alias("tokens"))
        totals.write.mode("overwrite").parquet(f"{self.path}/totals/version={version}")

    def entries(self) -> DataFrame:
        """The current entries: term, doc_id, tf and doc_len (tokens of the whole text, repeats included)."""
        return self._void(self._read("entries", ENTRY)).select("term", "doc_id", "tf", "doc_len")

    def matches(self, terms: list[str]) -> DataFrame:
        """The current entries of these terms; reads no others."""
        own = self._read("entries", ENTRY).where(F.col("bucket").isin([bucket_of(F.lit(t)) for t in terms]) & F.col("term").isin(terms))
        return self._void(own)

    def search(self, query: str, k: int = 10) -> DataFrame:
        """The ``k`` best documents, ranked as ``keyline.operators.search`` does."""
        terms = search.query_terms(query)
        totals = self.spark.read.parquet(f"{self.path}/totals").orderBy(F.desc("version")).first()
        found = self.matches(terms).groupBy("doc_id", "doc_len").agg(
            *(F.coalesce(F.sum(F.when(F.col("term") == t, F.col("tf"))), F.lit(0)).alias(f"tf{i}") for i, t in enumerate(terms)))
        return search.ranked(found.withColumnRenamed("doc_len", "dl"), terms, F.lit(totals["docs"]), F.lit(totals["tokens"] / max(totals["docs"], 1)), k)

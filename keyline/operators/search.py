"""Ranked full-text match (BM25) over a text field of keyed documents.

Tokens are maximal runs of Unicode letters and digits, lower-cased.  Term
frequencies are computed per document with array functions (no explode of
the corpus); the corpus statistics (document count, mean length, document
frequency of each query term) are one global aggregate consumed as scalar
subqueries, so nothing passes through the driver.  The top ``k`` is a
per-partition top-k merged once (``TakeOrderedAndProject``).
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TOKEN = r"[\p{L}\p{N}]+"
K1 = 1.2
B = 0.75


def tokens(text: Column) -> Column:
    return F.transform(F.regexp_extract_all(text, F.lit(TOKEN), 0), lambda t: F.lower(t))


def _equals(term: str):
    return lambda t: t == F.lit(term)


def query_terms(query: str) -> list[str]:
    """Distinct lower-cased query terms, in order of first appearance."""
    seen: list[str] = []
    for t in re.findall(r"[^\W_]+", query):
        t = t.lower()
        if t not in seen:
            seen.append(t)
    return seen


def bm25_search(docs: DataFrame, id_col: str, text_col: str, query: str, k: int = 10) -> DataFrame:
    """The ``k`` best documents with a positive score: rank, id, score.

    Ties on the score rounded to 6 decimals are broken by id ascending.
    """
    terms = query_terms(query)
    tok = docs.select(F.col(id_col).alias("doc_id"), tokens(F.col(text_col)).alias("tok"))
    tf_cols = [F.size(F.filter("tok", _equals(q))).alias(f"tf{i}")
               for i, q in enumerate(terms)]
    per_doc = tok.select("doc_id", F.size("tok").alias("dl"), *tf_cols).filter(F.col("dl") > 0)

    stats = per_doc.agg(F.count(F.lit(1)).alias("n_docs"), F.avg("dl").alias("avgdl"))
    return ranked(per_doc, terms, stats.select("n_docs").scalar(), stats.select("avgdl").scalar(), k)


def ranked(per_doc: DataFrame, terms: list[str], n_docs: Column, avgdl: Column, k: int) -> DataFrame:
    """The ``k`` best of documents with their length ``dl`` and a count ``tf<i>`` of each term, in a corpus of ``n_docs`` of mean length ``avgdl``."""
    held = per_doc.agg(*[F.count(F.when(F.col(f"tf{i}") > 0, 1)).alias(f"df{i}") for i in range(len(terms))])
    score = F.lit(0.0)
    for i in range(len(terms)):
        df_i = held.select(f"df{i}").scalar()
        idf = F.log(F.lit(1.0) + (n_docs - df_i + F.lit(0.5)) / (df_i + F.lit(0.5)))
        tf = F.col(f"tf{i}")
        norm = tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / avgdl)
        score = score + idf * tf * F.lit(K1 + 1) / norm
    scored = per_doc.select("doc_id", score.alias("score"), F.round(score, 6).alias("rounded"))
    top = scored.filter(F.col("score") > 0).orderBy(F.desc("rounded"), F.asc("doc_id")).limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("rounded"), F.asc("doc_id")))
                      .cast("int").alias("rank"), "doc_id", "score")


def string_field(body: Column, name: str) -> Column:
    """A JSON string field of an object body; null when absent or of another type."""
    doc = F.try_parse_json(body)
    value = F.variant_get(doc, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == "STRING", F.variant_get(doc, f"$.{name}", "string"))


def address_search(docs: DataFrame, query: str = "mill lane", k: int = 10) -> DataFrame:
    """BM25 over the ``address`` of JSON documents that are objects with a string address."""
    with_text = (docs.select("doc_id", string_field(F.col("body"), "address").alias("address"))
                 .filter(F.col("address").isNotNull()))
    return bm25_search(with_text, "doc_id", "address", query, k)

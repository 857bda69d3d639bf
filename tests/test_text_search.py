"""Approximate top words against exact counts; BM25 against hand-computed scores."""

import pytest
from pyspark.sql import functions as F

from keyline.operators import search, text
from keyline.plans import feeds
from keyline.sources.tables import read_table
from oracle import data_dir


def test_top_words_of_a_flat_vocabulary(spark):
    words = spark.range(60_000).select(F.concat(F.lit("w"), F.lpad("id", 5, "0")).alias("word"))
    top = text.approx_top_words(words, 100).collect()
    assert [(r.rank, r.word, r.n) for r in top] == [(k + 1, f"w{k:05}", 1) for k in range(100)]


def test_approx_top_words_meets_its_promises(spark):
    base = data_dir("sf0.01")
    exact = {r.word: r.n for r in feeds.text_word_count(spark, base).collect()}
    total = sum(exact.values())
    approx = feeds.approx_top_words(spark, base).collect()
    assert len(approx) == min(100, len(exact))
    assert all(abs(exact[r.word] - r.n) <= 0.001 * total for r in approx)
    c100 = sorted(exact.values(), reverse=True)[99]
    reported = {r.word for r in approx}
    assert all(w in reported for w, n in exact.items() if n > c100 + 0.002 * total)


def test_approx_top_words_query_is_exact_on_small_vocabulary(spark):
    base = data_dir("sf0.001")
    exact = {r.word: r.n for r in feeds.text_word_count(spark, base).collect()}
    for r in feeds.approx_top_words(spark, base).collect():
        assert r.n == exact[r.word]


def test_bm25_hand_computed(spark):
    docs = spark.createDataFrame([("1", "12 Mill Lane"), ("2", "7 Mill Road"), ("3", "40 Oak Lane"),
                                  ("4", "3 Elm Street"), ("5", "9 Old Windmill Lane")], "doc_id string, address string")
    out = search.bm25_search(docs, "doc_id", "address", "mill lane", 10).collect()
    assert [r.doc_id for r in out] == ["1", "2", "3", "5"]
    assert [round(r.score, 6) for r in out] == pytest.approx([1.451579, 0.898440, 0.553139, 0.488987])
    assert [r.rank for r in out] == [1, 2, 3, 4]


def test_search_ignores_non_string_addresses(spark):
    docs = spark.createDataFrame([("1", '{"address": "Mill Lane"}'), ("2", '{"address": 5}'),
                                  ("3", "not json"), ("4", '{"address": null}'), ("5", '["Mill"]')],
                                 "doc_id string, body string")
    out = search.address_search(docs, "mill lane", 10).collect()
    assert [r.doc_id for r in out] == ["1"]

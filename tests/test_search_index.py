"""The stored index against a scan of all documents, over several rounds of writes."""

import random

from keyline.operators.search import bm25_search
from keyline.operators.search_index import SearchIndex
from keyline.plans import feeds
from keyline.session import scratch_path
from oracle import data_dir


def test_search_equals_a_scan_after_writes(spark):
    rng = random.Random(3)
    words = "mill lane oak road elm street Été MILL 12".split()
    index, now = SearchIndex(spark, scratch_path(spark, "index")), {}
    for version in range(4):
        writes = {f"d{rng.randrange(60)}": rng.choice([None, "", " ".join(rng.choices(words, k=rng.randint(1, 9)))]) for _ in range(60 if not version else 15)}
        now |= writes
        index.add(spark.createDataFrame(list(writes.items()), "doc_id string, text string"), version)
        docs = spark.createDataFrame([x for x in now.items() if x[1]], "doc_id string, text string")
        for query in ("mill lane", "été", "nowhere"):
            found, expected = (df.collect() for df in (index.search(query, 10), bm25_search(docs, "doc_id", "text", query, 10)))
            assert [(r["rank"], r["doc_id"], round(r["score"], 9)) for r in found] == [(r["rank"], r["doc_id"], round(r["score"], 9)) for r in expected]
    assert {r["doc_id"] for r in index.entries().collect()} == {d for d, t in now.items() if t}


def test_search_reads_only_its_terms(spark):
    index = SearchIndex(spark, scratch_path(spark, "index"))
    index.add(spark.createDataFrame([(f"d{k}", f"mill w{k} x{k}") for k in range(300)], "doc_id string, text string"), 0)
    files = index.matches(["mill"]).inputFiles()
    plan = index.matches(["mill"])._jdf.queryExecution().executedPlan().toString()
    assert len(files) > 30 and "PartitionFilters: [" in plan and "bucket" in plan.split("PartitionFilters: [")[1].split("]")[0]


def test_student_search(spark):
    base = data_dir("sf0.001")
    found, expected = (f(spark, base).collect() for f in (feeds.indexed_address_search, feeds.search_after_upsert))
    assert [(r["rank"], r["doc_id"]) for r in found] == [(r["rank"], r["doc_id"]) for r in expected] and found

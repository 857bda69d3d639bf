"""Student document checks, upserts and lookups on made-up documents."""

import datetime as dt

from keyline.operators import documents

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_document_problems(spark):
    docs = spark.createDataFrame([
        ("1", '{"id": 1, "name": "A", "age": 3, "address": "x"}'),
        ("2", '{"id": 2, "name": null, "age": "3", "address": "x", "extra": 1}'),
        ("3", '{"name": "B"}'),
        ("4", "[1, 2]"),
        ("5", '{"id": 5, "name": "C", "age": 3'),
    ], "doc_id string, body string")
    got = sorted((r.doc_id, r.problem) for r in documents.document_problems(docs).collect())
    assert got == [("2", "age_not_number"), ("2", "name_missing"), ("3", "address_missing"),
                   ("3", "age_missing"), ("3", "id_missing"), ("4", "not_object"), ("5", "not_object")]


def test_apply_writes_is_idempotent(spark):
    docs = spark.createDataFrame([("1", '{"a": 1}', T0), ("2", '{"a": 2}', T0)],
                                 "doc_id string, body string, indexed_at timestamp")
    t1, t2 = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(hours=2)
    updates = spark.createDataFrame([
        (1, "1", '{"a": 10}', t1), (2, "1", '{"a": 11}', t2), (3, "1", None, t2), (4, "3", "{}", t1),
        (5, "2", '{"a": 20', t2), (6, "1", '{"a": 12}', t2)], "update_id long, doc_id string, body string, sent_at timestamp")
    first = documents.apply_writes(docs, updates)
    got = {r.doc_id: (r.body, r.origin) for r in first.collect()}
    assert got == {"1": ('{"a": 12}', "replaced"), "2": ('{"a": 2}', "kept"), "3": ("{}", "inserted")}
    again = documents.apply_writes(first, updates)
    assert {r.doc_id: r.body for r in again.collect()} == {k: v[0] for k, v in got.items()}
    rejects = sorted((r.update_id, r.reason) for r in documents.update_rejects(updates).collect())
    assert rejects == [(3, "null_body"), (5, "malformed")]


def test_write_snapshot_requires_existing_index(spark, scratch):
    import pytest
    updates = spark.createDataFrame([(1, "1", "{}", T0)], "update_id long, doc_id string, body string, sent_at timestamp")
    with pytest.raises(FileNotFoundError):
        documents.write_snapshot(spark, f"{scratch}/missing", updates, f"{scratch}/snap")

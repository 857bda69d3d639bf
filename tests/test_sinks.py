"""Sink writers with an in-process SQL database and a fake key-value client."""

import sqlite3

from helpers import readings
from keyline.sinks import payloads, writers


def test_hash_payload_and_writer(spark, tmp_path):
    df = readings(spark, [("a", 1, 35.0), ("b", 2, 1e7), ("a", 3, 38.4), ("b", 4, float("nan"))])
    payload = payloads.hash_payload(df)
    assert sorted((r.field, r.value) for r in payload.collect()) == [("a", "38.4"), ("b", "NaN")]
    path = str(tmp_path / "store.txt")

    # Stand-in for a key-value client that appends HSET commands to a file; it is
    # defined here so that it reaches the Python workers by value.
    class FileHashClient:
        def __init__(self):
            self.pending = []

        def pipeline(self):
            return self

        def hset(self, name, key, value):
            self.pending.append((name, key, value))

        def execute(self):
            with open(path, "a") as f:
                for name, key, value in self.pending:
                    f.write(f"{name}\t{key}\t{value}\n")
            self.pending = []

    for _ in range(2):
        writers.write_hash(payload, FileHashClient)
    final = {}
    for line in open(path):
        name, key, value = line.rstrip("\n").split("\t")
        final[(name, key)] = value
    assert final == {("sensor_temp", "a"): "38.4", ("sensor_temp", "b"): "NaN"}


def test_upsert_rows_replay_leaves_table_unchanged(spark, tmp_path):
    db = str(tmp_path / "target.db")
    with sqlite3.connect(db) as conn:
        conn.execute("CREATE TABLE readings (id TEXT PRIMARY KEY, val REAL)")
        conn.execute("INSERT INTO readings VALUES ('a', 1.0), ('z', 9.0)")
    df = readings(spark, [("a", 1, 30.0), ("b", 2, 20.0), ("a", 3, 31.0)])
    payload = payloads.jdbc_payload(df)
    for _ in range(2):
        writers.upsert_rows(payload, lambda: sqlite3.connect(db), "readings", ["id"])
    with sqlite3.connect(db) as conn:
        assert sorted(conn.execute("SELECT id, val FROM readings").fetchall()) == [
            ("a", 31.0), ("b", 20.0), ("z", 9.0)]


def test_document_payload_ids_and_text(spark, tmp_path):
    import json
    df = readings(spark, [("a", 1, 35.0, 1000), ("b", 2, 1e7, 2000)])
    docs = sorted(payloads.document_payload(df).collect(), key=lambda r: r.doc_id)
    assert [d.doc_id for d in docs] == ["0-0", "0-1"]
    assert json.loads(docs[1].body) == {"id": "b", "time": "2000", "val": "1.0E7"}
    writers.write_documents_jsonl(payloads.document_payload(df), str(tmp_path / "docs"))
    lines = [json.loads(x) for f in (tmp_path / "docs").glob("part-*") for x in open(f)]
    assert sorted(x["doc_id"] for x in lines) == ["0-0", "0-1"]


def test_day_partitions_replaced_only_where_touched(spark, tmp_path):
    day = 86_400_000
    first = payloads.readings_by_day(readings(spark, [("a", 1, 1.0, 0), ("a", 2, 2.0, day)]))
    path = str(tmp_path / "by_day")
    writers.write_partitioned_by_day(first, path)
    second = payloads.readings_by_day(readings(spark, [("a", 3, 3.0, day + 5)]))
    writers.write_partitioned_by_day(second, path)
    writers.write_partitioned_by_day(second, path)
    got = sorted((str(r.day), r.value) for r in spark.read.parquet(path).collect())
    assert got == [("1970-01-01", 1.0), ("1970-01-02", 3.0)]


def test_message_text_renders_like_the_jvm(spark):
    df = readings(spark, [("sensor_1", 1, 35.0, 1629267025569), ("s", 2, 0.0001, 5), ("s", 3, float("nan"), 6)])
    got = sorted(r.value for r in payloads.message_payload(df).collect())
    assert got == ["Sensor(id=s, timestamp=5, value=1.0E-4)", "Sensor(id=s, timestamp=6, value=NaN)",
                   "Sensor(id=sensor_1, timestamp=1629267025569, value=35.0)"]


def test_upserts_in_other_dialects():
    assert writers.upsert_statement("t", ["id", "val"], ["id"], "mysql") == "INSERT INTO t (id, val) VALUES (%s, %s) ON DUPLICATE KEY UPDATE val = VALUES(val)"


def test_every_row_is_printed(spark, capsys):
    writers.print_rows(spark.range(50), "n")
    assert sorted(capsys.readouterr().out.split("\n")) == sorted([f'n> {{"id":{k}}}' for k in range(50)] + [""])

"""Writers for message, key-value, document, relational and file stores.

Writers take the payload from ``keyline.sinks.payloads`` and a client or
connection *factory*: it is called once per partition on the executors, so
no client object travels through the driver.  Client libraries are optional;
anything with the small interface used here works (tests pass fakes or the
standard library's sqlite3).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import Any

from pyspark.sql import DataFrame


def write_kafka(payload: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Write a ``value`` (and optional ``key``) column as messages with Spark's Kafka sink.

    Producer settings pass through as ``kafka.*`` options (for example
    ``kafka.acks``, ``kafka.linger.ms``, ``kafka.batch.size``).  Needs the
    Kafka connector on the classpath.
    """
    writer = payload.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
    for key, value in (options or {}).items():
        writer = writer.option(key, value)
    writer.save()


def write_hash(payload: DataFrame, client_factory: Callable[[], Any], batch: int = 500) -> None:
    """``HSET hash field value`` for every payload row, pipelined per partition.

    ``client_factory()`` returns an object with ``pipeline()`` whose result
    has ``hset(name, key, value)`` and ``execute()`` (a Redis client fits).
    Writing the same payload twice leaves the same hash.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        pipe = client.pipeline()
        pending = 0
        for row in rows:
            pipe.hset(row["hash"], row["field"], row["value"])
            pending += 1
            if pending >= batch:
                pipe.execute()
                pending = 0
        if pending:
            pipe.execute()
    payload.foreachPartition(send)


def write_documents_jsonl(payload: DataFrame, path: str) -> None:
    """Documents as JSON-lines files, one object per line with its index and id."""
    from pyspark.sql import functions as F
    payload.select(F.to_json(F.struct("index", "doc_id", F.parse_json("body").alias("body"))).alias("value")) \
        .write.mode("overwrite").text(path)


def write_documents_bulk(payload: DataFrame, client_factory: Callable[[], Any], batch: int = 500) -> None:
    """Index documents through a bulk client; ``index(index, doc_id, body)`` per row, ``flush()`` per batch.

    The document id is fixed by the payload, so a replay overwrites.
    """
    def send(rows: Iterable) -> None:
        client = client_factory()
        n = 0
        for row in rows:
            client.index(row["index"], row["doc_id"], row["body"])
            n += 1
            if n % batch == 0:
                client.flush()
        client.flush()
    payload.foreachPartition(send)


def upsert_statement(table: str, columns: list[str], keys: list[str], dialect: str = "standard") -> str:
    """An insert that updates the row of equal keys: ``standard`` for PostgreSQL and SQLite, ``mysql`` for MySQL and MariaDB."""
    others = [c for c in columns if c not in keys] or keys
    insert = f"INSERT INTO {table} ({', '.join(columns)}) VALUES "
    if dialect == "mysql":
        return insert + f"({', '.join('%s' for _ in columns)}) ON DUPLICATE KEY UPDATE {', '.join(f'{c} = VALUES({c})' for c in others)}"
    return insert + f"({', '.join('?' for _ in columns)}) ON CONFLICT ({', '.join(keys)}) DO UPDATE SET {', '.join(f'{c} = excluded.{c}' for c in others)}"


def upsert_rows(payload: DataFrame, connect: Callable[[], Any], table: str, keys: list[str],
                batch: int = 1000, dialect: str = "standard") -> None:
    """Insert or update rows of a relational table by ``keys`` (DB-API connection per partition).

    The payload holds one row per key, so the statement of ``upsert_statement`` is
    idempotent and a replayed batch changes nothing.
    """
    cols = payload.columns
    sql = upsert_statement(table, cols, keys, dialect)

    def send(rows: Iterable) -> None:
        conn = connect()
        try:
            cur = conn.cursor()
            chunk = []
            for row in rows:
                chunk.append(tuple(row[c] for c in cols))
                if len(chunk) >= batch:
                    cur.executemany(sql, chunk)
                    chunk = []
            if chunk:
                cur.executemany(sql, chunk)
            conn.commit()
        finally:
            conn.close()
    payload.foreachPartition(send)


def write_partitioned_by_day(rows: DataFrame, path: str) -> None:
    """Write a table partitioned by ``day``, replacing only the days present in ``rows``.

    Dynamic partition overwrite keeps other days untouched; rerunning with
    the same rows leaves the same table.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def write_json_lines(payload: DataFrame, path: str, column: str = "body") -> None:
    """One JSON document per line (for example log events from ``logs.log_event_export``)."""
    payload.select(payload[column].alias("value")).write.mode("overwrite").text(path)


def print_rows(df: DataFrame, label: str | None = None, n: int | None = None) -> None:
    """Print rows for inspection behind an optional label (console sink on streams).

    On a batch table this prints every row, or the first ``n``, one partition at a time, so the
    driver never holds the table; on a stream it starts a console query and returns it.
    """
    from pyspark.sql import functions as F
    row = F.to_json(F.struct(*df.columns))
    shown = df.select((F.concat(F.lit(f"{label}> "), row) if label else row).alias("row"))
    if df.isStreaming:
        return shown.writeStream.format("console").option("truncate", "false").start()
    for r in (shown if n is None else shown.limit(n)).toLocalIterator():
        print(r["row"])
    return None

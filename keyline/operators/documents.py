"""Keyed JSON documents: validation, upserts, lookups.

Documents are JSON text keyed by an id column.  JSON is read with Spark's
variant type (``try_parse_json``), which keeps the JSON types, so a number
stored as text is told apart from a number.  Applying writes is a
"last write wins" aggregate per id (partial, so popular ids are reduced
before the shuffle) followed by a full outer join with the current
snapshot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from keyline.operators.scan import Lookback, RunningSum, numeric_segment, ordered_scan
from keyline.session import checkpoint_root

SNAPSHOT_SCHEMA = "doc_id string, body string, indexed_at timestamp"

NUMBER_TYPES = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$"


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one JSON object (``{}`` included) and nothing else.

    The parser stops after the first value, so the text is read as the only
    item of a list and as the only field of an object: no text that goes on
    after its first value is valid in both.
    """
    item = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.variant_get(F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}"))), "$.x", "variant")
    return F.coalesce(item.isNotNull() & F.schema_of_variant(field).startswith("OBJECT"), F.lit(False))


def _field(doc: Column, name: str) -> Column:
    return F.variant_get(doc, f"$.{name}", "variant")


def document_problems(docs: DataFrame, id_col: str = "doc_id", body_col: str = "body") -> DataFrame:
    """One row per document and shape problem of a student document.

    Expected: an object with ``id`` a number, ``name`` a non-null string,
    ``age`` a number and ``address`` a string.  A body that is not an object
    reports only ``not_object``.
    """
    doc = F.try_parse_json(F.col(body_col))
    obj = is_json_object(F.col(body_col))

    def kind(name: str) -> Column:
        return F.schema_of_variant(_field(doc, name))

    present = {n: _field(doc, n).isNotNull() for n in ("id", "name", "age", "address")}
    checks = [
        ("not_object", ~obj),
        ("id_missing", obj & ~present["id"]),
        ("name_missing", obj & (~present["name"] | (kind("name") == "VOID"))),
        ("age_missing", obj & ~present["age"]),
        ("age_not_number", obj & present["age"] & ~kind("age").rlike(NUMBER_TYPES)),
        ("address_missing", obj & ~present["address"]),
    ]
    problems = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                        lambda x: x.isNotNull())
    return docs.select(F.col(id_col).alias("doc_id"), F.explode(problems).alias("problem"))


def update_rejects(updates: DataFrame) -> DataFrame:
    """Writes whose body is not a JSON object: ``null_body`` or ``malformed``."""
    body = F.col("body")
    reason = F.when(body.isNull(), F.lit("null_body")).when(~is_json_object(body), F.lit("malformed"))
    return (updates.select("update_id", "doc_id", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def latest_writes(updates: DataFrame) -> DataFrame:
    """The applying write per id: last by (sent_at, update_id) among object bodies."""
    valid = updates.filter(F.col("body").isNotNull() & is_json_object(F.col("body")))
    last = valid.groupBy("doc_id").agg(
        F.max_by(F.struct("body", "sent_at"), F.struct("sent_at", "update_id")).alias("w"))
    return last.select("doc_id", F.col("w.body").alias("body"), F.col("w.sent_at").alias("sent_at"),
                       F.lit(True).alias("written"))


def apply_writes(docs: DataFrame, updates: DataFrame) -> DataFrame:
    """The index after the writes: replaced, inserted or kept documents.

    Each id appears once; applying the same writes again yields the same
    bodies (origin then reads ``replaced`` for every written id).
    """
    latest = latest_writes(updates).alias("u")
    current = docs.select("doc_id", "body", "indexed_at").alias("d")
    joined = current.join(latest, on="doc_id", how="full_outer")
    written = F.coalesce(F.col("u.written"), F.lit(False))
    origin = (F.when(written & F.col("d.indexed_at").isNotNull(), F.lit("replaced"))
              .when(written, F.lit("inserted")).otherwise(F.lit("kept")))
    return joined.select(
        "doc_id",
        F.when(written, F.col("u.body")).otherwise(F.col("d.body")).alias("body"),
        F.when(written, F.col("u.sent_at")).otherwise(F.col("d.indexed_at")).alias("indexed_at"),
        origin.alias("origin"))


def change_history(docs: DataFrame, updates: DataFrame, segments: Sequence[int]) -> DataFrame:
    """Every version of every document, with the time span in which it was current.

    A document's exported row comes first, then its applying updates by (sent_at, update_id); a write that repeats the body before it, such as a retry,
    makes no version.  ``segments`` cuts ``sent_at`` (microseconds), so a document that takes a large share of all updates is spread over tasks.
    """
    applying = updates.where(is_json_object(F.col("body")))
    writes = docs.select("doc_id", F.lit(None).cast("bigint").alias("update_id"), "body", F.col("indexed_at").alias("valid_from"), F.lit(None).cast("bigint").alias("at")).union(
        applying.select("doc_id", "update_id", "body", "sent_at", F.unix_micros("sent_at")))
    order = [F.col("at"), F.col("update_id")]  # the export has neither and sorts first
    compared = ordered_scan(writes, ["doc_id"], order, numeric_segment(F.col("at"), segments), lookbacks=[Lookback("_before", F.col("body"), 1)], keep_segment=True)
    changed = compared.where(~F.get("_before", 0).eqNullSafe(F.col("body"))).drop("_before")
    checkpoint_root(docs.sparkSession)
    versions = ordered_scan(changed, ["doc_id"], order, F.col("_seg"), sums=[RunningSum("version", F.lit(1))]).select(
        "doc_id", F.col("version").cast("int").alias("version"), "update_id", "body", "valid_from").checkpoint()
    following = versions.select("doc_id", (F.col("version") - 1).alias("version"), F.col("valid_from").alias("valid_to"))
    return versions.join(following, ["doc_id", "version"], "left")


def lookup(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per request: whether the exact id exists and its body.

    Only documents that some request names are joined back to the requests, so
    the index's bodies are filtered before any shuffle wherever the ids are few.
    """
    asked = requests.select(F.col("doc_id").alias("_id")).distinct()
    found = docs.select(F.col("doc_id").alias("_id"), F.col("body")).join(asked, "_id", "left_semi")
    joined = requests.join(found, requests["doc_id"] == found["_id"], "left")
    return joined.select("request_id", requests["doc_id"],
                         F.col("_id").isNotNull().alias("found"), "body")


def ensure_table(spark: SparkSession, path: str) -> None:
    """Fail early when the target index snapshot does not exist."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as err:
        raise FileNotFoundError(f"index snapshot {path} does not exist") from err


def write_snapshot(spark: SparkSession, target: str, updates: DataFrame, snapshot: str,
                   rejects: str | None = None) -> DataFrame:
    """Apply writes to the index at ``target`` and write the result as a new snapshot.

    The target must exist.  Rejected writes go to ``rejects`` with their
    update id when given.  Returns the new snapshot as read back.
    """
    ensure_table(spark, target)
    docs = spark.read.schema(SNAPSHOT_SCHEMA).parquet(target)
    apply_writes(docs, updates).write.mode("overwrite").parquet(snapshot)
    if rejects:
        update_rejects(updates).write.mode("overwrite").parquet(rejects)
    return spark.read.parquet(snapshot)

"""Session helpers: building a session and locating shared scratch storage."""

from __future__ import annotations

import os
import uuid
from types import ModuleType

from pyspark import cloudpickle
from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "keyline",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session configured for the library.

    Adaptive execution is on so that shuffle partition counts, skewed joins
    and broadcast decisions are re-planned from runtime sizes.  The session
    time zone is UTC; the library's time arithmetic does not depend on it,
    but printed timestamps read the same everywhere.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be storage every executor and the driver can
    reach, and it must be set; only a local-mode session without one uses
    a folder beside the session's own warehouse tables.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before running stateful jobs")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession, local_root: str) -> str:
    """Set ``spark.checkpoint.dir`` only when the session has none (tests, laptops)."""
    current = spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    os.makedirs(local_root, exist_ok=True)
    spark.conf.set("spark.checkpoint.dir", local_root)
    spark.sparkContext.setCheckpointDir(local_root)
    return local_root


def ship_code(*modules: ModuleType) -> None:
    """Send these modules' code along with the functions and classes Spark pickles.

    Stateful processors and other Python that runs in workers (including
    the driver-side runner that validates a stateful processor) then need
    no ``keyline`` installation: cloudpickle serialises the module's
    classes and functions by value instead of by import path.
    """
    for module in modules:
        cloudpickle.register_pickle_by_value(module)

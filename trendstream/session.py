"""Session construction and shared-folder resolution.

Jobs run either locally (``local[*]``) or on a cluster (master supplied by
``spark-submit``).  Output tables and stream checkpoints live under the shared
folder the cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder by the library itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

MODES = ("local", "cluster")

# Settings every job wants: UTC times, adaptive execution (coalescing and skew
# splitting of shuffles at run time), no web UI, and stream state on disk.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(name: str, mode: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) the session for job ``name`` in ``mode`` ('local' or 'cluster')."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, got {mode!r}")
    builder = SparkSession.builder.appName(name)
    if mode == "local":
        builder = builder.master("local[*]")
    for key, value in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: on a cluster a machine-local fallback would lose
    state when an executor or the driver host goes away.
    """
    root = None
    try:
        root = spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/trendstream/{job}/{uuid.uuid4().hex}"

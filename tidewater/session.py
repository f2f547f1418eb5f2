"""Session settings the jobs rely on.

All times are epoch milliseconds computed in UTC, so the session time zone is pinned
to UTC.  Adaptive query execution stays on: it coalesces small shuffle partitions,
splits skewed join partitions and turns a shuffle join into a broadcast join only
after it has measured the smaller side at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every job expects; applied by :func:`configure` when a caller builds a session.
DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def builder(master: str | None = None, app: str = "tidewater") -> SparkSession.Builder:
    """A session builder with :data:`DEFAULTS` applied."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in DEFAULTS.items():
        b = b.config(k, v)
    return b


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone; epoch-ms conversions assume UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    It comes from ``spark.checkpoint.dir``.  Only a local session may leave that unset and
    then gets a fresh folder of its own; on a cluster no machine-local folder would do.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="tidewater-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the checkpoint root for one job's intermediate output."""
    base = checkpoint_root(spark)
    if base.startswith("file:"):
        base = "/" + base[len("file:"):].lstrip("/")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read again.

    This cuts the lineage: what follows reads the files, so it neither computes ``df``
    again nor depends on executors that held parts of it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Select the RocksDB state store for queries started from now on.

    The stateful processors keep several state variables per key, which only the
    RocksDB provider supports; it also keeps large state off the JVM heap.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)

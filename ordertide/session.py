"""Spark session defaults and checkpoint-folder handling."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with skew
# handling, and the RocksDB state store required by Python stateful operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "ordertide", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if master.startswith("local") and "spark.sql.warehouse.dir" not in (extra or {}):
        # Local sessions keep catalog files in a scratch folder of their own
        # instead of the working directory; clusters use their configured one.
        import tempfile
        conf["spark.sql.warehouse.dir"] = tempfile.mkdtemp(prefix="ordertide-warehouse-")
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def cluster_conf(input_bytes: int, executor_cores: int, executors: int,
                 target_partition_bytes: int = 256 * 1024 * 1024) -> dict:
    """Sizing for a cluster run over ``input_bytes`` of input.

    Shuffle partitions start at roughly one per ``target_partition_bytes`` of
    input (at least two waves of the cluster's cores); adaptive execution then
    coalesces small ones and splits skewed ones, so the start value only has
    to be large enough that no partition spills heavily.  Scan splits stay at
    the default 128 MB, which keeps scan tasks small on wide clusters.
    """
    cores = executor_cores * executors
    parts = max(2 * cores, input_bytes // target_partition_bytes)
    return {
        "spark.sql.shuffle.partitions": str(int(parts)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(16 * 1024 * 1024),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Where it is unset, a cluster run fails, and a local run gets a fresh folder under
    the system temporary directory, registered with the session, so that
    ``DataFrame.checkpoint`` and streaming checkpoints have a home.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        sc_dir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if sc_dir.isDefined():
            root = sc_dir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        import tempfile
        root = tempfile.mkdtemp(prefix="ordertide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def apply_job_settings(spark: SparkSession) -> None:
    """Settings that results depend on, for sessions that were not made by ``build_session``."""
    for name in ("spark.sql.session.timeZone", "spark.sql.streaming.stateStore.providerClass"):
        spark.conf.set(name, DEFAULT_CONF[name])


def job_folder(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A folder for one job under the checkpoint root.

    A job over the same ``source`` gets the same folder again, so a stream
    resumes where it stopped; without a source the folder is new.
    """
    tag = hashlib.sha256(source.encode()).hexdigest() if source else uuid.uuid4().hex
    path = f"{checkpoint_root(spark)}/{name}-{tag[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path

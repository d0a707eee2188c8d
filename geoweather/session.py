"""Session settings and the shared work folder.

Jobs that write intermediate tables, checkpoints or merge state put them
under the folder named by ``spark.checkpoint.dir``.  On a cluster that folder
must be shared storage (HDFS, S3, ...), never a machine-local path, so the
library never invents one: it reads the setting from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def recommended_conf() -> dict[str, str]:
    """Settings the jobs are written for.

    AQE re-plans joins at runtime and splits skewed partitions (the geohash
    cell of a big city can hold a large share of all readings); the session
    time zone is pinned so arrival timestamps compare the same everywhere;
    partition type inference is off so ``month=08`` stays the text ``"08"``.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime-modifiable recommended settings on a live session."""
    for key, value in recommended_conf().items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings (e.g. the state store provider of a running
            # query) can only be given when the session is built.
            pass


def bound_partitions(spark: SparkSession) -> None:
    """Let tasks after a shuffle read at most about 16 MB each.

    Messages and readings take many times the memory of their compressed form
    when they are sorted, so tasks get more numerous rather than larger.
    """
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint directory when it was set with
    ``setCheckpointDir``.  Raises when neither is set: writing to a local
    temporary folder would lose data when an executor host goes away.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) before running jobs that write state"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"

"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Python call sites are not attached to every expression: building a
    # pricing plan then takes half the round trips to the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state (latest version per product or order) can hold one row
    # per key of the whole history; RocksDB keeps it off the JVM heap and
    # checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "margelle", conf: dict | None = None) -> SparkSession:
    """A session with the recommended settings (plus `conf`)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share, as named by `spark.checkpoint.dir`.

    Job outputs that cut lineage, stream checkpoints and published tables live
    under it. A machine-local folder would not survive the loss of a node.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared folder."""
    return f"{shared_dir(spark)}/margelle/{job}/run-{uuid.uuid4().hex}"

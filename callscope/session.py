"""Spark session helpers.

``build_session`` gives a session tuned for these jobs (AQE with skew-join
handling, UTC session time, Arrow transfer).  ``shared_dir`` returns the
cluster's shared checkpoint folder (``spark.checkpoint.dir``), under which
jobs write the tables they produce.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "callscope", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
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
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with the setting absent, a fresh folder under the
    system temporary directory is created and registered; on a cluster the
    setting is required, since executors must all see the folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect has no SparkContext
            path = None
    if path:
        return path.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise ValueError("spark.checkpoint.dir must name a folder shared by the cluster")
    path = tempfile.mkdtemp(prefix="callscope-")
    spark.sparkContext.setCheckpointDir(path)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder for one run of the job ``name``."""
    return os.path.join(shared_dir(spark), "callscope", name, uuid.uuid4().hex)


def materialize(df, name: str = "materialized"):
    """Write ``df`` as a Parquet table in a new folder under the shared
    checkpoint folder and continue from it.  This cuts lineage, so branches
    that reuse it do not recompute its plan, and unlike RDD checkpoints the
    data is columnar and compressed."""
    spark = df.sparkSession
    path = run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)

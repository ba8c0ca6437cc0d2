"""Spark session defaults and shared storage locations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "shelfline", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, dynamic overwrite)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and job output.

    It is taken from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only a local session without that setting gets a fresh folder
    of its own, since on a cluster a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if not conf_dir and _is_local(spark):
        conf_dir = tempfile.mkdtemp(prefix="shelfline-")
    if not conf_dir:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on this cluster")
    sc.setCheckpointDir(conf_dir)
    return sc.getCheckpointDir() or conf_dir


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_root(spark)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one job run."""
    root = shared_root(spark).rstrip("/")
    return f"{root}/output/{name}-{uuid.uuid4().hex[:12]}"

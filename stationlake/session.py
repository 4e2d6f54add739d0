"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that write (landing, loads, rebuilt tables) put their output under one
root. By default that root lies in the folder the cluster names in
``spark.checkpoint.dir``, which on a cluster is shared storage every
executor and the driver can reach; a machine-local folder would break as
soon as a task runs on another host or an executor is lost.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job here relies on: adaptive execution (partition
# coalescing and skew splitting) and a fixed session time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "stationlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, else the session's checkpoint folder.

    A local session without either uses its warehouse folder, since driver
    and tasks then share one machine. On a cluster that raises an error: a
    folder that only some hosts see would lose data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all hosts share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/stationlake/{name}-{uuid.uuid4().hex[:12]}"

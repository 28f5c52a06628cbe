"""Spark session settings and shared storage locations.

The jobs are written for a large cluster: adaptive execution re-plans joins at
run time (broadcasting a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold``), splits skewed join partitions and
coalesces small shuffle partitions toward 128 MB each.  On a cluster, set
``spark.sql.shuffle.partitions`` high (thousands) and let coalescing shrink
it; the default of 200 would make each partition of a 100 TB shuffle far
too large to fit in memory.  Times are wall-clock values without a
zone, so the session zone is pinned to UTC to keep ``timestamp`` columns from
landing tables stable.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "ledgerflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    ``master`` is left to the cluster manager when not given.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The session's shared storage root for written layers and checkpoints.

    ``spark.checkpoint.dir`` names it on a cluster.  Where it is unset, the
    session's warehouse directory is used: it is where the session writes
    managed tables, so it is shared storage by the same standard.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_ledgerflow")
    return root


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared storage root.

    Written tables that cut lineage, archives and stream checkpoints must live
    on storage every executor can reach.  Each call returns a new sub-folder,
    so runs never overwrite each other.
    """
    return os.path.join(shared_root(spark), "ledgerflow", purpose, uuid.uuid4().hex)


def job_dir(spark: SparkSession, job: str, root: str) -> str:
    """The lasting folder of a job over the extracts in ``root``: the same in every run, so that a run replaces the last one's tables."""
    return os.path.join(shared_root(spark), "ledgerflow", "jobs", job, hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16])


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared folder and read it back.

    Used where several consumers read the same derived table: each use would
    otherwise recompute it (every use prunes columns differently, so Spark
    cannot share the work), and the written copy also cuts the lineage, so a
    lost executor recomputes from here rather than from the raw extracts.
    """
    spark = df.sparkSession
    path = shared_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)

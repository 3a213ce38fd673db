"""Session settings the ledger jobs are written for.

Reports shuffle once on combined line groups and then work on small
aggregates, so the settings that matter are adaptive execution (coalescing
small shuffles, splitting skewed ones), a shuffle partition count sized to the
cluster, and file splits small enough that scans spread over every core.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def recommended_conf(total_cores: int) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores."""
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
        # Start with a few partitions per core; adaptive execution merges the small ones.
        "spark.sql.shuffle.partitions": str(max(8, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        # Dimension files under this size are broadcast by the planner.
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
    }


def build_session(app_name: str, total_cores: int, master: str | None = None) -> SparkSession:
    """A session with :func:`recommended_conf`; ``spark.checkpoint.dir`` must name shared storage.

    The checkpoint directory is where load jobs and shared aggregates write,
    so it is taken from the cluster's configuration and never invented here.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(total_cores).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not (spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)):
        raise RuntimeError("set spark.checkpoint.dir to a folder on storage every executor can reach")
    return spark

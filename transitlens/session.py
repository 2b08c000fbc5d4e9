"""Session helpers: a local session for scripts and tests, and the shared
folder where jobs may cut lineage or keep intermediate tables."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: a fixed time zone (timestamps are zone-free
# wall-clock values), adaptive execution, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffled JSON bodies compress many times over and grow again when
    # parsed; small post-shuffle partitions keep the parse spread over tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256KB",
    "spark.ui.enabled": "false",
}


def local_session(app_name: str = "transitlens", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local-mode session with the recommended settings."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names in ``spark.checkpoint.dir``, or
    the session's checkpoint directory if one was set; None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    return spark.sparkContext.getCheckpointDir()


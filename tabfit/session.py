"""Session settings that the library's jobs are designed for.

The caller owns the session. ``recommended_conf`` lists the settings the jobs
assume at scale; ``build_session`` applies them for scripts and tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # Re-plan at runtime: coalesce small shuffle partitions, turn joins whose
    # measured side is small into broadcast joins, and split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Calendar dates are taken in UTC by the library itself; keeping the session
    # in UTC makes displayed timestamps agree with them.
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tabfit",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job state.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Jobs that must survive restarts keep their progress and tables there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            # A remote (Spark Connect) session has no SparkContext; only the conf counts.
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; stateful jobs need a shared folder "
            "for their progress and tables")
    return root.rstrip("/")


def table_root(spark: SparkSession) -> str:
    """Where jobs write tables they keep: the checkpoint folder when the
    cluster names one, else the session's warehouse folder."""
    try:
        return checkpoint_root(spark)
    except RuntimeError:
        return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")

"""Session set-up and the shared folder used to cut lineage and keep job state."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every meterlens job relies on: UTC session clock (meter wall-clock times carry no zone,
# market times are converted explicitly), adaptive execution for runtime coalescing and skew joins.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "meterlens", **conf: str) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings the jobs expect.

    On a cluster, pass ``master=None`` and let the launcher decide; extra settings are passed as
    ``**{"spark.sql.shuffle.partitions": "2000"}``.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(SESSION_DEFAULTS)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def scratch_dir(spark: SparkSession, purpose: str, fresh: bool = True) -> str:
    """A folder under the cluster's shared checkpoint directory for one job run.

    The base is ``spark.checkpoint.dir`` as configured for the session (a shared filesystem on a
    cluster). Only in a local session where it is unset, as in tests, a folder under the system temp
    area is chosen and recorded on the session so that later calls agree.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base and not spark.conf.get("spark.master", "local").startswith("local"):
        raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
    if not base:
        import tempfile

        base = tempfile.mkdtemp(prefix="meterlens-")
        spark.conf.set("spark.checkpoint.dir", base)
        spark.sparkContext.setCheckpointDir(base)
    base = base.rstrip("/")
    if fresh:
        return f"{base}/{purpose}-{uuid.uuid4().hex[:12]}"
    return f"{base}/{purpose}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``sparkContext`` has a checkpoint directory, taken from the session setting."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    base = spark.conf.get("spark.checkpoint.dir", None) or scratch_dir(spark, "checkpoints", fresh=False)
    spark.sparkContext.setCheckpointDir(base)
    return spark.sparkContext.getCheckpointDir() or base

"""Session helpers: recommended settings and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC so day and minute buckets are calendar UTC, adaptive query
# execution for runtime coalescing and skew-join splitting, and Arrow for the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Written tables and stream checkpoints go below it, so every executor can reach them and a
    lost executor never loses a materialised table.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder (HDFS, S3, ...) "
            "or pass an explicit work folder"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark)}/tessera/{name}-{uuid.uuid4().hex[:12]}"


# A caller (a test harness, a notebook) may supply a factory for the shared folder to use when
# the session names none. The library itself never picks a machine-local folder.
_fallback_checkpoint_factory = None


def set_checkpoint_fallback(factory) -> None:
    """Register ``factory() -> path`` to create a checkpoint folder when the session has none."""
    global _fallback_checkpoint_factory
    _fallback_checkpoint_factory = factory


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the registered fallback only when unset."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        if _fallback_checkpoint_factory is None or not spark.sparkContext.master.startswith("local["):
            return checkpoint_root(spark)
        spark.sparkContext.setCheckpointDir(_fallback_checkpoint_factory())
    return checkpoint_root(spark)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    Used where a derived table feeds several branches of one plan, so it is computed once and
    its lineage is cut; a lost executor then costs a re-read, not a recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

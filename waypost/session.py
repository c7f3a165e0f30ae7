"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "waypost", **conf: str) -> SparkSession:
    """Create or reuse a session with the settings the jobs are planned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    A session on one machine (master local[...]) without a setting gets a
    fresh folder of its own, since there every executor shares the local
    disk.  A cluster session without spark.checkpoint.dir is refused.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d
    if spark.sparkContext.master.startswith("local"):
        global _LOCAL_CHECKPOINT
        if _LOCAL_CHECKPOINT is None:
            _LOCAL_CHECKPOINT = tempfile.mkdtemp(prefix="waypost-checkpoint-")
        spark.sparkContext.setCheckpointDir(_LOCAL_CHECKPOINT)
        return spark.sparkContext.getCheckpointDir() or _LOCAL_CHECKPOINT
    raise RuntimeError("spark.checkpoint.dir is not set; jobs that cut lineage need a shared, reliable folder")


_LOCAL_CHECKPOINT: str | None = None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the reliable checkpoint folder and return it.

    Used where a later step reads the same result several times, or where a
    loop would otherwise grow the plan.  Survives the loss of executors.
    """
    spark = df.sparkSession
    d = checkpoint_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return df.checkpoint(eager=True)

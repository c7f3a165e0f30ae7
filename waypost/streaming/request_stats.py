"""Request statistics kept current while the request log arrives as a stream.

Exact repeats are dropped with streaming de-duplication on all columns (the
log promises no event-time bound, so no watermark may expire that state).
Statistics are a streaming aggregation per metric key in update mode: exact
count, min, max, mean and population stddev, and approximate percentiles
whose state is a bounded sketch per key.  Each micro-batch writes its updated
keys under its batch id, so a replayed batch rewrites the same folder; the
current table is the row of the latest batch per key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost import schemas
from waypost.functions.metric_keys import metric_key
from waypost.session import checkpoint_dir

STREAM_PERCENTILES = (0.5, 0.95, 0.99)


def request_stats_updates(log_stream: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Streaming aggregate of the log per metric key (for update output mode)."""
    distinct = log_stream.dropDuplicates(["ts", "method", "path", "status", "duration_ms"])
    keyed = distinct.select(
        metric_key(F.col("status"), F.col("method"), F.col("path")).alias("metric_key"), "duration_ms"
    ).where(F.col("metric_key").isNotNull())
    d = F.col("duration_ms")
    return keyed.groupBy("metric_key").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
        F.avg(d).alias("mean"),
        F.stddev_pop(d).alias("stddev"),
        F.percentile_approx(d, list(STREAM_PERCENTILES), accuracy).alias("_p"),
    )


def start_request_stats_stream(spark: SparkSession, source: str, output: str, checkpoint: str, available_now: bool = True, files_per_batch: int = 1):
    log = spark.readStream.schema(schemas.REQUEST_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    updates = request_stats_updates(log)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "metric_key",
            "count",
            "min",
            "max",
            "mean",
            "stddev",
            *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(("p50", "p95", "p99"))],
        ).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(f"{output}/updates/batch_id={batch_id}")

    w = updates.writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def current_request_stats(output: str, spark: SparkSession) -> DataFrame:
    """The latest row per key over all batches written so far."""
    u = spark.read.parquet(f"{output}/updates")
    latest = u.groupBy("metric_key").agg(F.max(F.struct("batch_id", "count", "min", "max", "mean", "stddev", "p50", "p95", "p99")).alias("_l"))
    return latest.select("metric_key", "_l.count", "_l.min", "_l.max", "_l.mean", "_l.stddev", "_l.p50", "_l.p95", "_l.p99")


def run_request_stats_stream(spark: SparkSession, source: str, work: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Run the stream over a folder of log files to completion; return the current table."""
    work = work or f"{checkpoint_dir(spark)}/request-stats-{uuid.uuid4().hex}"
    q = start_request_stats_stream(spark, source, f"{work}/out", f"{work}/checkpoint", files_per_batch=files_per_batch)
    q.awaitTermination()
    return current_request_stats(f"{work}/out", spark)

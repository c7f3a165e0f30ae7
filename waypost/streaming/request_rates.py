"""Request rates per metric key, kept current while the request log arrives as a stream.

A request's share in a rate fades by a fixed factor per tick.  The stream
therefore only keeps, per key and report time, how many requests arrived since
the report before and the sums of their shares at that report; every later
report follows from these sums alone.  So rates fall while a key is quiet, late
requests correct the reports after them, and neither needs the log again.

Exact repeats are dropped by streaming de-duplication on all columns.  The log
promises no bound on lateness, so no watermark may expire that state.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from waypost import schemas
from waypost.functions.metric_keys import metric_key
from waypost.functions.timefmt import epoch_micros
from waypost.operators.metrics import RATE_MINUTES, TICK_SECONDS
from waypost.operators.snapshot import ts_lit
from waypost.session import checkpoint_dir

RATES = tuple(f"m{m}_rate" for m in RATE_MINUTES)
#: Lower rates are given as 0.
LEAST_RATE = 1e-9
#: A share that has faded by exp(-FADED) adds less than LEAST_RATE, even of 1e17 requests.
FADED = 60
TICK = TICK_SECONDS * 1_000_000


@dataclass(frozen=True)
class Reports:
    """Report times: start + i * every for i = 1, 2, ... up to and including end."""

    start: datetime = datetime(2018, 5, 1)
    end: datetime = datetime(2018, 6, 1)
    every: timedelta = timedelta(hours=1)

    def __post_init__(self) -> None:
        if self.every <= timedelta(0) or self.end < self.start:
            raise ValueError("every must be positive and end not before start")

    @property
    def step(self) -> int:
        """Microseconds from one report to the next."""
        return self.every // timedelta(microseconds=1)

    @property
    def count(self) -> int:
        return (self.end - self.start) // self.every

    def ticks(self, report: Column) -> Column:
        """Ticks from start to a report, the last one perhaps not over yet."""
        return F.ceil((report * self.step).cast("decimal(38,0)") / TICK)


def rate_sums(log: DataFrame, reports: Reports) -> DataFrame:
    """Per key and first report after a request: count, and the sum of shares in each rate at that report.

    log may be a stream, for update output mode.
    """
    distinct = log.select(*schemas.REQUEST_LOG.names).dropDuplicates()
    since = epoch_micros(F.col("ts")) - epoch_micros(ts_lit(reports.start))
    keyed = distinct.select(metric_key(F.col("status"), F.col("method"), F.col("path")).alias("metric_key"), since.alias("_since"))
    keyed = keyed.where(F.col("metric_key").isNotNull() & (F.col("_since") >= 0) & (F.col("_since") < reports.count * reports.step))
    placed = keyed.select("metric_key", F.expr(f"_since div {reports.step} + 1").alias("report"), F.expr(f"_since div {TICK} + 1").alias("_tick"))
    shares = []
    for minutes, name in zip(RATE_MINUTES, RATES, strict=True):
        fade = TICK_SECONDS / (60 * minutes)
        # the first tick starts the average, so it is not scaled down
        scale = F.when(F.col("_tick") == 1, 1.0).otherwise(1 - math.exp(-fade))
        shares.append((F.sum(scale * F.exp((F.col("_tick") - reports.ticks(F.col("report"))) * fade)) / TICK_SECONDS).alias(name))
    return placed.groupBy("metric_key", "report").agg(F.count(F.lit(1)).alias("count"), *shares)


def rates_at_reports(sums: DataFrame, reports: Reports) -> DataFrame:
    """The rates of each key at every report from its first request on.

    Work grows with keys and reports, not with requests.
    """
    reach = math.ceil(FADED * max(RATE_MINUTES) * 60 / reports.every.total_seconds())
    last = F.least(F.col("report") + reach, F.lit(reports.count))
    shown = sums.withColumn("_at", F.explode(F.sequence("report", last)))
    passed = reports.ticks(F.col("_at")) - reports.ticks(F.col("report"))
    faded = [(F.col(n) * F.exp(-passed * (TICK_SECONDS / (60 * m)))).alias(n) for m, n in zip(RATE_MINUTES, RATES, strict=True)]
    own = F.when(F.col("_at") == F.col("report"), F.col("count")).otherwise(0).alias("count")
    quiet = sums.groupBy("metric_key").agg(F.min("report").alias("first")).select(
        "metric_key", F.explode(F.sequence("first", F.lit(reports.count).cast("bigint"))).alias("_at"), F.lit(0).cast("bigint").alias("count"), *[F.lit(0.0).alias(n) for n in RATES]
    )
    at = shown.select("metric_key", "_at", own, *faded).unionByName(quiet).groupBy("metric_key", "_at")
    added = at.agg(F.sum("count").alias("count"), *[F.sum(n).alias(n) for n in RATES])
    so_far = F.sum("count").over(Window.partitionBy("metric_key").orderBy("_at"))
    seconds = F.col("_at") * reports.step / 1_000_000

    def shown_rate(rate: Column) -> Column:
        return F.when(rate < LEAST_RATE, 0.0).otherwise(rate)

    return added.withColumn("count", so_far).select(
        (ts_lit(reports.start) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).alias("report_at"),
        "metric_key",
        "count",
        shown_rate(F.col("count") / seconds).alias("mean_rate"),
        *[shown_rate(F.col(n)).alias(n) for n in RATES],
    )


def start_request_rates_stream(
    spark: SparkSession, source: str, output: str, checkpoint: str, reports: Reports = Reports(), available_now: bool = True, files_per_batch: int = 1
):
    """Follow a folder of log files; each micro-batch writes the sums it changed under its own id, so a replay rewrites them."""
    log = spark.readStream.schema(schemas.REQUEST_LOG).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/sums/batch_id={batch_id}")

    writer = rate_sums(log, reports).writeStream.outputMode("update").foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_request_rates(spark: SparkSession, output: str, reports: Reports = Reports()) -> DataFrame:
    """The rates at all reports, as far as the stream has read the log."""
    written = spark.read.parquet(f"{output}/sums")
    latest = written.groupBy("metric_key", "report").agg(F.max(F.struct("batch_id", "count", *RATES)).alias("_last"))
    return rates_at_reports(latest.select("metric_key", "report", "_last.count", *[f"_last.{n}" for n in RATES]), reports)


def run_request_rates_stream(
    spark: SparkSession, source: str, work: str | None = None, reports: Reports = Reports(), files_per_batch: int = 1
) -> DataFrame:
    """Read all files of a folder as a stream and return the rates at all reports."""
    work = work or f"{checkpoint_dir(spark)}/waypost-request-rates-{uuid.uuid4().hex}"
    start_request_rates_stream(spark, source, f"{work}/out", f"{work}/checkpoint", reports, files_per_batch=files_per_batch).awaitTermination()
    return current_request_rates(spark, f"{work}/out", reports)

"""The polling loop and the proxy's routing table as streams.

Ticks (i, since, now) arrive as a stream of small files.  Each micro-batch
computes the compiled feed of its ticks in one pass over the catalog and
writes the rows partitioned by tick, overwriting only those partitions, so a
batch replayed after a restart writes the same rows once.  The stream's
checkpoint holds the cursor: a restart resumes at the first unfinished tick.

The routing-table stream applies the polls of each batch to the last stored
version and writes a new version; the applied ticks are recorded beside it,
and ticks already applied are skipped on replay.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost.operators.routing_table import apply_polls, daily_ticks, feed_for_ticks, routing_table
from waypost.operators.snapshot import current_routes
from waypost.session import checkpoint_dir
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings
from waypost.sources import catalog
from waypost.sources.hosts import list_hosts

TICK_SCHEMA = "tick int, since timestamp_ntz, now timestamp_ntz"


def write_ticks(spark: SparkSession, ticks: list[tuple[int, datetime, datetime]], location: str, per_file: int = 8) -> None:
    """Write ticks as a stream source: several small files, in tick order."""
    for start in range(0, len(ticks), per_file):
        chunk = ticks[start : start + per_file]
        spark.createDataFrame(chunk, TICK_SCHEMA).coalesce(1).write.mode("append").parquet(location)


def _tables(spark: SparkSession, location: str):
    def read(name: str) -> DataFrame:
        return catalog.read_table(spark, location, name)

    return read("routes"), read("paths"), read("deleted_routes"), list_hosts(read("host_entries"))


def _batch_ticks(batch: DataFrame) -> list[tuple[int, datetime, datetime]]:
    return [(r["tick"], r["since"], r["now"]) for r in batch.orderBy("tick").collect()]


def start_route_change_stream(
    spark: SparkSession,
    catalog_location: str,
    tick_source: str,
    output: str,
    checkpoint: str,
    settings: CatalogSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
):
    """Start the polling stream; returns the StreamingQuery."""
    ticks = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(tick_source)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        tks = _batch_ticks(batch)
        if not tks:
            return
        routes, paths, deleted, hosts = _tables(spark, catalog_location)
        compiled = feed_for_ticks(routes, paths, deleted, hosts, tks, settings)
        (
            compiled.rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("tick")
            .parquet(f"{output}/rows")
        )
        compiled.quarantine.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/quarantine/batch_id={batch_id}"
        )

    w = ticks.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_route_change_stream(
    spark: SparkSession,
    catalog_location: str,
    start: datetime = datetime(2018, 5, 1),
    days: int = 31,
    settings: CatalogSettings = DEFAULT_SETTINGS,
    work: str | None = None,
) -> DataFrame:
    """Run the daily polls after start as a stream to completion and read its rows back."""
    work = work or f"{checkpoint_dir(spark)}/route-changes-{uuid.uuid4().hex}"
    write_ticks(spark, daily_ticks(start, days), f"{work}/ticks")
    q = start_route_change_stream(spark, catalog_location, f"{work}/ticks", f"{work}/out", f"{work}/checkpoint", settings)
    q.awaitTermination()
    return spark.read.parquet(f"{work}/out/rows").select("tick_now", "type", "name", "eskip", "timestamp", "route_id")


def start_routing_table_stream(
    spark: SparkSession,
    catalog_location: str,
    tick_source: str,
    table_location: str,
    checkpoint: str,
    start_table: DataFrame,
    settings: CatalogSettings = DEFAULT_SETTINGS,
    available_now: bool = True,
):
    """Keep a stored routing table current as polls arrive; returns the StreamingQuery."""
    ticks = spark.readStream.schema(TICK_SCHEMA).option("maxFilesPerTrigger", 1).parquet(tick_source)
    applied_log = f"{table_location}/applied"

    def last_applied() -> int:
        try:
            log = spark.read.parquet(applied_log)
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return 0  # no poll was applied yet
            raise
        return log.agg(F.coalesce(F.max("tick"), F.lit(0))).first()[0]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        done = last_applied()
        tks = [t for t in _batch_ticks(batch) if t[0] > done]
        if not tks:
            return
        current = start_table if done == 0 else spark.read.parquet(f"{table_location}/version={done}")
        routes, paths, deleted, hosts = _tables(spark, catalog_location)
        polls = feed_for_ticks(routes, paths, deleted, hosts, tks, settings).rows
        nxt = apply_polls(current, polls)
        last = max(t[0] for t in tks)
        nxt.write.mode("overwrite").parquet(f"{table_location}/version={last}")
        spark.createDataFrame([(t[0],) for t in tks], "tick int").write.mode("append").parquet(applied_log)

    w = ticks.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def run_routing_table_stream(
    spark: SparkSession,
    catalog_location: str,
    start: datetime = datetime(2018, 5, 1),
    days: int = 31,
    settings: CatalogSettings = DEFAULT_SETTINGS,
    work: str | None = None,
) -> DataFrame:
    """Run the daily polls after start as a stream over the start snapshot; read the last version."""
    work = work or f"{checkpoint_dir(spark)}/routing-table-{uuid.uuid4().hex}"
    routes, paths, deleted, hosts = _tables(spark, catalog_location)
    start_rows = routing_table(current_routes(routes, paths, deleted, hosts, now=start, settings=settings).rows)
    start_rows.write.parquet(f"{work}/start")
    start_table = spark.read.parquet(f"{work}/start")
    write_ticks(spark, daily_ticks(start, days), f"{work}/ticks")
    q = start_routing_table_stream(
        spark, catalog_location, f"{work}/ticks", f"{work}/table", f"{work}/checkpoint", start_table, settings
    )
    q.awaitTermination()
    last = spark.read.parquet(f"{work}/table/applied").agg(F.max("tick")).collect()[0][0]
    return spark.read.parquet(f"{work}/table/version={last}")

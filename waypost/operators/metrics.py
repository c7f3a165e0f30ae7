"""Latency and rate statistics per endpoint timer key over a request log.

Exact repeats of a row count once, so the log is de-duplicated first (one
shuffle on all columns).  The statistics are then one grouped aggregate per
key with partial aggregation before the shuffle.  Exact percentiles use
Spark's percentile, whose state is a count per distinct duration, so a key
holding a third of all requests costs memory in distinct durations, not rows.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from waypost.functions.metric_keys import metric_key
from waypost.functions.timefmt import epoch_micros
from waypost.operators.snapshot import ts_lit

PERCENTILES = (0.5, 0.75, 0.95, 0.98, 0.99, 0.999)
PERCENTILE_NAMES = ("p50", "p75", "p95", "p98", "p99", "p999")
TICK_SECONDS = 5
RATE_MINUTES = (1, 5, 15)
#: A request's weight in recent latency falls by this share of itself a second.
DECAY = 0.015
#: Requests this much older than the latest weigh less than 1e-46 of it, which no sum of doubles can hold.
FADED = timedelta(hours=2)


def keyed_requests(log: DataFrame) -> DataFrame:
    """Distinct log rows with their metric key; rows without a key are dropped."""
    distinct = log.select("ts", "method", "path", "status", "duration_ms").distinct()
    return distinct.select(
        metric_key(F.col("status"), F.col("method"), F.col("path")).alias("metric_key"), "ts", "duration_ms"
    ).where(F.col("metric_key").isNotNull())


def request_latency_stats(log: DataFrame) -> DataFrame:
    """count, min, max, mean, population stddev and exact percentiles per key (linear interpolation)."""
    k = keyed_requests(log)
    d = F.col("duration_ms")
    pct = F.percentile(d, F.array(*[F.lit(p) for p in PERCENTILES]))
    agg = k.groupBy("metric_key").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
        F.avg(d).alias("mean"),
        F.stddev_pop(d).alias("stddev"),
        pct.alias("_p"),
    )
    return agg.select(
        "metric_key", "count", "min", "max", "mean", "stddev", *[F.col("_p")[i].alias(n) for i, n in enumerate(PERCENTILE_NAMES)]
    )


def approx_latency_percentiles(log: DataFrame, accuracy: int = 1000) -> DataFrame:
    """count, min, max and approximate percentiles per key.

    Each percentile is a duration of the key's rows whose rank is within
    count / accuracy of the exact rank (1% of count needs accuracy >= 100).
    """
    k = keyed_requests(log)
    d = F.col("duration_ms")
    agg = k.groupBy("metric_key").agg(
        F.count(F.lit(1)).alias("count"),
        F.min(d).alias("min"),
        F.max(d).alias("max"),
        F.percentile_approx(d, list(PERCENTILES), accuracy).alias("_p"),
    )
    return agg.select(
        "metric_key", "count", "min", "max", *[F.col("_p")[i].cast("bigint").alias(n) for i, n in enumerate(PERCENTILE_NAMES)]
    )


def request_rates(
    log: DataFrame, start: datetime = datetime(2018, 5, 1), now: datetime = datetime(2018, 6, 1)
) -> DataFrame:
    """Mean rate and 1, 5 and 15 minute exponentially weighted rates per key, per second.

    [start, now) is cut into N ticks of 5 seconds; with r_i the key's rows in
    tick i divided by 5 and a = 1 - exp(-5 / (60 m)), the m-minute rate is
    (1-a)^(N-1) r_1 + sum over i >= 2 of a (1-a)^(N-i) r_i.  Empty ticks add
    nothing, so each rate is one grouped sum of per-row weights.
    """
    seconds = (now - start).total_seconds()
    if seconds <= 0:
        raise ValueError("now must be after start")
    n_ticks = math.ceil(seconds / TICK_SECONDS)
    s_lit = ts_lit(start)
    n_lit = ts_lit(now)
    k = keyed_requests(log).where((F.col("ts") >= s_lit) & (F.col("ts") < n_lit))
    tick = F.floor(F.timestamp_diff("MICROSECOND", s_lit, F.col("ts")) / F.lit(TICK_SECONDS * 1_000_000)) + 1
    k = k.withColumn("_tick", tick)
    aggs = [F.count(F.lit(1)).alias("count")]
    for m in RATE_MINUTES:
        a = 1 - math.exp(-TICK_SECONDS / (60.0 * m))
        w = F.when(F.col("_tick") == 1, F.pow(F.lit(1 - a), F.lit(n_ticks - 1))).otherwise(
            F.lit(a) * F.pow(F.lit(1 - a), F.lit(n_ticks) - F.col("_tick"))
        )
        aggs.append((F.sum(w) / F.lit(TICK_SECONDS)).alias(f"m{m}_rate"))
    out = k.groupBy("metric_key").agg(*aggs)
    return out.select(
        "metric_key", "count", (F.col("count") / F.lit(seconds)).alias("mean_rate"), "m1_rate", "m5_rate", "m15_rate"
    )


def recent_latency(
    log: DataFrame,
    start: datetime = datetime(2018, 5, 1),
    end: datetime = datetime(2018, 6, 1),
    every: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Latency per key at each report time, with recent requests weighing most.

    Report times follow start by whole multiples of `every`.  A key is reported
    where it had requests since the report before.  A request weighs
    exp(-DECAY * s), s seconds before the key's latest one; only the ratio of
    weights matters, so they are counted from the report time instead.  Weights
    are added up per duration before durations are put in order, so a busy key
    costs its distinct durations, not its rows.
    """
    step, faded = (round(t.total_seconds() * 1_000_000) for t in (every, FADED))
    if step <= 0 or end < start:
        raise ValueError("every must be positive and end not before start")
    reports = round((end - start).total_seconds() * 1_000_000) // step
    origin = epoch_micros(ts_lit(start))
    rows = keyed_requests(log).withColumn("_at", epoch_micros(F.col("ts")) - origin)
    first = F.floor(F.col("_at") / step) + 1
    last = F.least(F.floor((F.col("_at") + step + faded) / step), F.lit(reports))
    seen = rows.withColumn("_own", first).withColumn("_from", F.greatest("_own", F.lit(1))).withColumn("_to", last).where("_from <= _to")
    seen = seen.select("*", F.explode(F.sequence("_from", "_to")).alias("_report"))
    weight = F.exp((F.col("_at") - F.col("_report") * step) / 1_000_000 * DECAY)
    own = F.col("_report") == F.col("_own")
    sums = seen.groupBy("_report", "metric_key", "duration_ms").agg(
        F.sum(weight).alias("weight"), F.count_if(own).alias("requests"), F.max(F.when(own, F.col("ts"))).alias("last_at")
    )
    key = Window.partitionBy("_report", "metric_key")
    below = F.sum("weight").over(key.orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, -1))
    ranked = sums.withColumn("below", F.coalesce(below, F.lit(0.0))).withColumn("all", F.sum("weight").over(key))
    percentiles = [
        F.max(F.when(F.col("below") <= (q + 1e-9) * F.col("all"), F.col("duration_ms"))).alias(name)
        for q, name in zip(PERCENTILES, PERCENTILE_NAMES, strict=True)
    ]
    found = ranked.groupBy("_report", "metric_key").agg(
        F.sum("requests").alias("requests"),
        F.max("last_at").alias("last_at"),
        (F.sum(F.col("weight") * F.col("duration_ms")) / F.max("all")).alias("mean"),
        *percentiles,
    )
    return found.where("requests > 0").select(
        (ts_lit(start) + F.make_dt_interval(secs=(F.col("_report") * step / 1_000_000).cast("decimal(18,6)"))).alias("report_at"),
        "metric_key",
        "requests",
        "last_at",
        "mean",
        *PERCENTILE_NAMES,
    )

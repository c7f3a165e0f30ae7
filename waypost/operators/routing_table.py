"""The proxy side of the feed: a compiled routing table kept current by polls.

A routing table is (name, eskip), one row per name.  A poll removes names
that have a delete row and no live row in it, and upserts every name with
live rows, taking the live row with the greatest route_id.  Applying many
polls at once needs no loop: the last poll that mentions a name decides it,
so one grouped aggregate over (poll, name) and one over name give the same
table as applying the polls one by one.  Applying a poll twice changes
nothing.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.feed import _classified_live, _deletes
from waypost.operators.snapshot import compile_frame, current_routes, ts_lit
from waypost.outputs import read_back
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

ONE_MICROSECOND = timedelta(microseconds=1)


def routing_table(snapshot_rows: DataFrame) -> DataFrame:
    """(name, eskip) from snapshot rows; a name with several routes takes the greatest route_id."""
    return snapshot_rows.groupBy("name").agg(F.max(F.struct("route_id", "eskip")).alias("_r")).select("name", "_r.eskip")


def _live_by_poll(polls: DataFrame) -> DataFrame:
    """One row per tick and name that a poll mentions; _live is null where the poll only deletes the name."""
    return polls.groupBy("tick", "name").agg(
        F.max(F.when(F.col("type") != "delete", F.struct("route_id", "eskip"))).alias("_live")
    )


def apply_polls(table: DataFrame, polls: DataFrame) -> DataFrame:
    """Apply feed rows tagged with their poll order (column tick) to a routing table."""
    last = _live_by_poll(polls).groupBy("name").agg(F.max(F.struct("tick", "_live")).alias("_a"))
    upserts = last.where(F.col("_a._live").isNotNull()).select("name", F.col("_a._live.eskip").alias("eskip"))
    return table.select("name", "eskip").join(last.select("name"), "name", "left_anti").unionByName(upserts)


def apply_poll(table: DataFrame, poll: DataFrame) -> DataFrame:
    """Apply the rows of one poll."""
    return apply_polls(table, poll.withColumn("tick", F.lit(0)))


def daily_ticks(start: datetime, days: int) -> list[tuple[int, datetime, datetime]]:
    """(i, since_i, now_i) for now_i = start + i days; each cursor is the previous time minus 1 µs."""
    out = []
    prev = start
    for i in range(1, days + 1):
        now = start + timedelta(days=i)
        out.append((i, prev - ONE_MICROSECOND, now))
        prev = now
    return out


def feed_for_ticks(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    ticks: list[tuple[int, datetime, datetime]],
    settings: CatalogSettings = DEFAULT_SETTINGS,
):
    """The compiled feed of every tick (i, since, now) in one pass over the catalog.

    A row's type, timestamp and text do not depend on the tick; only whether
    a tick includes it does.  So candidate rows are selected and compiled once
    with the widest window and then given the ticks that include them.
    Returns a Compiled pair whose rows carry tick and tick_now.
    """
    from waypost.operators.snapshot import Compiled

    if not ticks:
        raise ValueError("no ticks")
    t_struct = "array<struct<tick:int,since:timestamp_ntz,now:timestamp_ntz>>"
    tick_arr = F.array(
        *[F.struct(F.lit(i).alias("tick"), ts_lit(s).alias("since"), ts_lit(n).alias("now")) for i, s, n in ticks]
    ).cast(t_struct)
    lo = min(s for _, s, _ in ticks)
    hi = max(n for _, _, n in ticks)
    live = _classified_live(routes, paths, lo, hi)
    live = live.withColumn("_last_change", F.greatest("activate_at", "updated_at", "path_updated_at"))
    compiled = compile_frame(live, hosts, settings, keep=["type", "name", "timestamp", "route_id", "activate_at", "_last_change"])
    in_ticks = F.filter(tick_arr, lambda t: (F.col("activate_at") < t["now"]) & (F.col("_last_change") > t["since"]))
    rows = compiled.rows.select("type", "name", "eskip", "timestamp", "route_id", F.explode(in_ticks).alias("_t"))
    dels = _deletes(deleted_routes, lo).select("type", "name", F.lit("").alias("eskip"), "timestamp", "route_id")
    dels = dels.select("*", F.explode(F.filter(tick_arr, lambda t: F.col("timestamp") > t["since"])).alias("_t"))
    out = rows.unionByName(dels).select(
        F.col("_t.tick").alias("tick"), F.col("_t.now").alias("tick_now"), "type", "name", "eskip", "timestamp", "route_id"
    )
    return Compiled(rows=out, quarantine=compiled.quarantine)


POLL_START = datetime(2018, 5, 1)
POLL_DAYS = 31


def start_and_polls(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    start: datetime = POLL_START,
    days: int = POLL_DAYS,
    settings: CatalogSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """The routing table of the snapshot at start, and the daily polls that follow it."""
    table = routing_table(current_routes(routes, paths, deleted_routes, hosts, now=start, settings=settings).rows)
    polls = feed_for_ticks(routes, paths, deleted_routes, hosts, daily_ticks(start, days), settings).rows
    return table, polls


def apply_changes(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    start: datetime = POLL_START,
    days: int = POLL_DAYS,
    settings: CatalogSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The routing table of the snapshot at start after the daily polls that follow it."""
    return apply_polls(*start_and_polls(routes, paths, deleted_routes, hosts, start, days, settings))


def write_versions(table: DataFrame, polls: DataFrame, location: str, mode: str = "errorifexists") -> DataFrame:
    """Apply polls in tick order, writing the table after each as versions/version=<tick>.

    The start table and the polls meet once: history holds what each name was
    at the start and what every poll made of it.  A version takes the latest
    of these up to its tick, so no version shuffles the table again.  Rows lie
    in the order of their names, whose texts are alike and compress well.
    Returns the last version, or the table itself if no poll has rows.
    """
    polls.write.mode(mode).option("compression", "zstd").partitionBy("tick").parquet(f"{location}/polls")
    feed = read_back(polls, f"{location}/polls")
    ticks = [r["tick"] for r in feed.select("tick").distinct().orderBy("tick").collect()]
    if not ticks:
        return table
    start = table.select(
        F.lit(None).cast(feed.schema["tick"].dataType).alias("tick"),
        "name",
        F.struct(F.lit(None).cast(feed.schema["route_id"].dataType).alias("route_id"), "eskip").alias("_live"),
    )
    states = start.unionByName(_live_by_poll(feed)).groupBy("name").agg(F.collect_list(F.struct("tick", "_live")).alias("_states"))
    states.sortWithinPartitions("name").write.mode(mode).option("compression", "zstd").parquet(f"{location}/history")
    history = read_back(states, f"{location}/history")
    for t in ticks:
        # A null tick, the start, comes before all others.
        known = F.filter("_states", lambda s: s["tick"].isNull() | (s["tick"] <= t))
        latest = history.select("name", F.array_max(known)["_live"].alias("_live"))
        version = latest.where(F.col("_live").isNotNull()).select("name", F.col("_live.eskip").alias("eskip"))
        version.write.mode(mode).option("compression", "zstd").parquet(f"{location}/versions/version={t}")
    return read_back(version, f"{location}/versions/version={ticks[-1]}")


def snapshot_drift(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    t0: datetime = POLL_START,
    t1: datetime = datetime(2018, 6, 1),
    settings: CatalogSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Names whose text differs between replaying one poll onto the t0 snapshot and a fresh t1 snapshot."""
    from waypost.operators.feed import updated_routes

    start = routing_table(current_routes(routes, paths, deleted_routes, hosts, now=t0, settings=settings).rows)
    poll = updated_routes(routes, paths, deleted_routes, hosts, since=t0, now=t1, settings=settings).rows
    replay = apply_poll(start, poll).select("name", F.col("eskip").alias("replay_eskip"))
    fresh = routing_table(current_routes(routes, paths, deleted_routes, hosts, now=t1, settings=settings).rows).select(
        "name", F.col("eskip").alias("fresh_eskip")
    )
    j = replay.join(fresh, "name", "full_outer")
    return j.where(~F.col("replay_eskip").eqNullSafe(F.col("fresh_eskip"))).select("name", "replay_eskip", "fresh_eskip")


def route_changes_for_days(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    start: datetime = POLL_START,
    days: int = POLL_DAYS,
    settings: CatalogSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """The feed of each daily poll after start, tagged with tick_now (the batch form of the polling stream)."""
    rows = feed_for_ticks(routes, paths, deleted_routes, hosts, daily_ticks(start, days), settings).rows
    return rows.drop("tick")

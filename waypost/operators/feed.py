"""The change feed: what changed since a cursor time, classified and compiled.

The feed's base is a union of live routes joined to their paths and the
tombstones.  Selection filters are written per branch so that each reaches
its own scan.  Classification and compiling are projections; there is no
sort, since a feed is unordered.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.operators.snapshot import compile_frame, effective_hosts, ts_lit
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

DEFAULT_SINCE = datetime(2018, 5, 1)
DEFAULT_NOW = datetime(2018, 6, 1)


def live_and_deleted(routes: DataFrame, paths: DataFrame, deleted_routes: DataFrame) -> DataFrame:
    """Live routes with their paths, plus every tombstone row padded with nulls."""
    live = routes.select(
        "route_id", "name", "path_id", "activate_at", "created_at", "updated_at", "disable_at"
    ).join(paths.select("path_id", F.col("updated_at").alias("path_updated_at")), "path_id")
    live = live.select(
        "route_id",
        "name",
        "path_id",
        "activate_at",
        "created_at",
        "updated_at",
        "path_updated_at",
        "disable_at",
        F.lit(None).cast("timestamp_ntz").alias("deleted_at"),
    )
    null_ts = F.lit(None).cast("timestamp_ntz")
    dead = deleted_routes.select(
        F.lit(None).cast("bigint").alias("route_id"),
        "name",
        F.lit(None).cast("bigint").alias("path_id"),
        null_ts.alias("activate_at"),
        null_ts.alias("created_at"),
        null_ts.alias("updated_at"),
        null_ts.alias("path_updated_at"),
        null_ts.alias("disable_at"),
        "deleted_at",
    )
    return live.unionByName(dead)


def _classified_live(routes: DataFrame, paths: DataFrame, since: datetime, now: datetime) -> DataFrame:
    s, n = ts_lit(since), ts_lit(now)
    r = routes.where(F.col("activate_at") < n).select(
        "route_id",
        "path_id",
        "name",
        "route_json",
        "uses_common_filters",
        "activate_at",
        "created_at",
        "updated_at",
        F.col("host_ids").alias("route_host_ids"),
    )
    p = paths.select(
        "path_id",
        "uri",
        "has_star",
        "is_regex",
        F.col("host_ids").alias("path_host_ids"),
        F.col("updated_at").alias("path_updated_at"),
    )
    j = r.join(p, "path_id").where(
        (F.col("activate_at") > s) | (F.col("updated_at") > s) | (F.col("path_updated_at") > s)
    )
    updated = (F.col("updated_at") > F.col("created_at")) | (F.col("path_updated_at") > F.col("created_at"))
    activated = F.col("activate_at") > F.col("created_at")
    return j.select(
        "*",
        F.when(updated, "update").when(activated, "activate").otherwise("create").alias("type"),
        F.when(updated, F.greatest("updated_at", "path_updated_at"))
        .when(activated, F.col("activate_at"))
        .otherwise(F.col("created_at"))
        .alias("timestamp"),
        effective_hosts(F.col("route_host_ids"), F.col("path_host_ids")).alias("host_ids"),
    )


def _deletes(deleted_routes: DataFrame, since: datetime) -> DataFrame:
    return deleted_routes.where(F.col("deleted_at") > ts_lit(since)).select(
        F.lit("delete").alias("type"), "name", F.col("deleted_at").alias("timestamp"), F.lit(None).cast("bigint").alias("route_id")
    )


def changed_routes(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    since: datetime = DEFAULT_SINCE,
    now: datetime = DEFAULT_NOW,
) -> DataFrame:
    """Rows changed since the cursor, typed delete, update, activate or create.

    disable_at is ignored; timestamps may lie before since or after now.
    """
    live = _classified_live(routes, paths, since, now).select("type", "name", "timestamp", "route_id")
    return live.unionByName(_deletes(deleted_routes, since))


def updated_routes(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    since: datetime = DEFAULT_SINCE,
    now: datetime = DEFAULT_NOW,
    settings: CatalogSettings = DEFAULT_SETTINGS,
):
    """The compiled change feed: live rows with their rule text, deletes with ''.

    Returns a Compiled pair; live rows whose rule does not parse are in its
    quarantine instead of the feed.
    """
    from waypost.operators.snapshot import Compiled

    live = _classified_live(routes, paths, since, now)
    compiled = compile_frame(live, hosts, settings, keep=["type", "name", "timestamp", "route_id"])
    dels = _deletes(deleted_routes, since).select("type", "name", F.lit("").alias("eskip"), "timestamp", "route_id")
    rows = compiled.rows.select("type", "name", "eskip", "timestamp", "route_id").unionByName(dels)
    return Compiled(rows=rows, quarantine=compiled.quarantine)


def last_update(routes: DataFrame, paths: DataFrame, deleted_routes: DataFrame) -> DataFrame:
    """One row: the latest route or path update or tombstone; null for an empty catalog.

    Each table is reduced to its own maximum first (a partial aggregate per
    task), so only three values meet in the final step.
    """
    parts = [
        routes.agg(F.max("updated_at").alias("t")),
        paths.agg(F.max("updated_at").alias("t")),
        deleted_routes.agg(F.max("deleted_at").alias("t")),
    ]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return u.agg(F.max("t").alias("last_update"))

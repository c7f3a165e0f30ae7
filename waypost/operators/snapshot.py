"""Routes in force at a time, compiled to rule text: the snapshot a proxy loads.

Plan shape: both stored tables are scanned with only the columns needed and
the time filter pushed into the routes scan; routes are joined to paths on
path_id (broadcast or sort-merge, chosen at run time; a hot path such as the
catch-all is split by adaptive skew handling); the rule JSON is parsed once,
after filtering and paging; the text is one projection.  The host dimension
is a bounded lookup map, so compiling adds no exchange.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import hostmap, rules
from waypost.outputs import store
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

DEFAULT_NOW = datetime(2018, 6, 1)


class CatalogRequestError(ValueError):
    """A request the catalog refuses, with the refusal code."""

    def __init__(self, code: str, message: str):
        super().__init__(f"{code}: {message}")
        self.code = code


def ts_lit(t: datetime) -> Column:
    """A timestamp_ntz literal; built from ISO text so no session time zone applies."""
    return F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")


def effective_hosts(route_hosts: Column, path_hosts: Column) -> Column:
    """A route's own host list when non-null and non-empty, else its path's."""
    return F.when(F.coalesce(F.size(route_hosts), F.lit(0)) > 0, route_hosts).otherwise(path_hosts)


def routes_with_paths(routes: DataFrame, paths: DataFrame) -> DataFrame:
    """Every route joined to its path on path_id; routes without a path are left out."""
    p = paths.select(
        "path_id",
        "uri",
        F.col("host_ids").alias("path_host_ids"),
        "owned_by_team",
        "has_star",
        "is_regex",
        F.col("updated_at").alias("path_updated_at"),
    )
    r = routes.select(
        "route_id",
        "name",
        "path_id",
        F.col("host_ids").alias("route_host_ids"),
        "activate_at",
        "disable_at",
        "created_at",
        "updated_at",
    )
    return r.join(p, "path_id").select(
        "route_id",
        "name",
        "path_id",
        "route_host_ids",
        "uri",
        "path_host_ids",
        "owned_by_team",
        "has_star",
        "is_regex",
        "activate_at",
        "disable_at",
        "created_at",
        "updated_at",
        "path_updated_at",
    )


def active_filter(now: datetime) -> Column:
    """Strictly after activation and strictly before disabling."""
    n = ts_lit(now)
    return (F.col("activate_at") < n) & (F.col("disable_at").isNull() | (F.col("disable_at") > n))


ACTIVE_COLUMNS = [
    "route_id",
    "name",
    "uri",
    "host_ids",
    "has_star",
    "is_regex",
    "route_json",
    "uses_common_filters",
    "activate_at",
    "disable_at",
]


def active_routes(routes: DataFrame, paths: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Routes in force at now, with their path's URI and flags and the host list that applies."""
    r = routes.where(active_filter(now)).select(
        "route_id",
        "path_id",
        "name",
        "route_json",
        "uses_common_filters",
        "activate_at",
        "disable_at",
        F.col("host_ids").alias("route_host_ids"),
    )
    p = paths.select("path_id", "uri", F.col("host_ids").alias("path_host_ids"), "has_star", "is_regex")
    return r.join(p, "path_id").select(
        *[
            effective_hosts(F.col("route_host_ids"), F.col("path_host_ids")).alias("host_ids") if c == "host_ids" else F.col(c)
            for c in ACTIVE_COLUMNS
        ]
    )


@dataclass(frozen=True)
class Compiled:
    """Compiled rows and the rows quarantined because their rule does not parse."""

    rows: DataFrame
    quarantine: DataFrame


def compile_frame(
    df: DataFrame, hosts: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS, keep: list[str] | None = None
) -> Compiled:
    """Compile rows carrying route_id, name, uri, has_star, is_regex, host_ids
    (the effective list), route_json and uses_common_filters.

    rows keeps the columns in keep plus eskip; quarantine holds route_id, name
    and the raw route_json of rows whose rule is not well formed.
    """
    keep = keep if keep is not None else ["route_id", "name"]
    # The rule is parsed in generator stages, so the split into good and
    # quarantined rows filters on the parsed result instead of parsing twice.
    parsed = rules.with_parsed_rule(df)
    quarantine = parsed.where(~F.col("_rule.ok")).select(
        "route_id", "name", "route_json", F.lit("unparsable").alias("reason")
    )
    good = parsed.where(F.col("_rule.ok"))
    good = hostmap.with_known_hosts(good, "host_ids", hosts, "_hosts", ["route_id"], settings)
    text = rules.eskip(
        F.col("name"),
        F.col("uri"),
        F.col("has_star"),
        F.col("is_regex"),
        F.transform(F.col("_hosts"), lambda h: h["name"]),
        F.col("_rule.predicates"),
        F.col("_rule.filters"),
        F.col("_rule.endpoint"),
        F.col("uses_common_filters"),
        settings,
    )
    return Compiled(rows=good.select(*keep, text.alias("eskip")), quarantine=quarantine)


def compile_routes(
    routes: DataFrame, paths: DataFrame, hosts: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS
) -> Compiled:
    """Every stored route joined to its path, compiled to rule text."""
    r = routes.select(
        "route_id", "path_id", "name", "route_json", "uses_common_filters", F.col("host_ids").alias("route_host_ids")
    )
    p = paths.select("path_id", "uri", F.col("host_ids").alias("path_host_ids"), "has_star", "is_regex")
    joined = r.join(p, "path_id").withColumn(
        "host_ids", effective_hosts(F.col("route_host_ids"), F.col("path_host_ids"))
    )
    return compile_frame(joined, hosts, settings)


def paginate(df: DataFrame, limit: int | None, offset: int = 0, order_by: str = "route_id") -> DataFrame:
    """One page in id order.  Without a limit nothing is sorted and the offset is ignored.

    Planned as a top-k: each task keeps at most offset + limit rows.
    """
    if limit is None:
        return df
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    ordered = df.orderBy(F.col(order_by).asc())
    if offset:
        ordered = ordered.offset(offset)
    return ordered.limit(limit)


def page_routes(routes: DataFrame, limit: int | None = 1000, offset: int = 0) -> DataFrame:
    """One page of stored routes in route_id order, columns unchanged."""
    return paginate(routes, limit, offset)


@dataclass(frozen=True)
class Snapshot:
    """A compiled snapshot with the time it was taken at and the catalog's freshness."""

    rows: DataFrame
    quarantine: DataFrame
    now: datetime
    last_update: DataFrame


def current_routes(
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    hosts: DataFrame,
    now: datetime | None = None,
    limit: int | None = None,
    offset: int = 0,
    settings: CatalogSettings = DEFAULT_SETTINGS,
    default_now: datetime = DEFAULT_NOW,
) -> Snapshot:
    """Every route active at now, compiled, one 'create' row per route.

    Paging counts every active route; routes on the page whose rule does not
    parse are then quarantined.  An offset above 0 needs an explicit now, so
    that pages are cut from one snapshot time (CRT).
    """
    from waypost.operators.feed import last_update

    if now is None:
        if limit is not None and offset > 0:
            raise CatalogRequestError("CRT", "an offset above 0 needs an explicit snapshot time")
        now = default_now
    active = paginate(active_routes(routes, paths, now), limit, offset)
    compiled = compile_frame(active, hosts, settings, keep=["route_id", "name", "activate_at"])
    rows = compiled.rows.select(
        F.lit("create").alias("type"),
        "name",
        "eskip",
        F.col("activate_at").alias("timestamp"),
        "route_id",
    )
    return Snapshot(rows=rows, quarantine=compiled.quarantine, now=now, last_update=last_update(routes, paths, deleted_routes))


def write_snapshot(snapshot: Snapshot, location: str, mode: str = "errorifexists") -> dict[str, DataFrame]:
    """Write the rows, the quarantined routes and the snapshot header as tables; returns them as stored."""
    header = snapshot.last_update.select(ts_lit(snapshot.now).alias("now"), "last_update")
    return store(location, mode, rows=snapshot.rows, quarantine=snapshot.quarantine, header=header)

"""Reports over the stored catalog and audit trail.

All are grouped aggregates or anti/semi joins.  Counts per path are reduced
before they meet the paths table, and 'latest row per key' is a max over a
struct (a partial aggregate), never a window over a hot key.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost import schemas
from waypost.functions import checks, rules
from waypost.operators.snapshot import DEFAULT_NOW, active_filter, active_routes, compile_frame, ts_lit
from waypost.outputs import read_back
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings


def revalidate_catalog(routes: DataFrame, paths: DataFrame) -> DataFrame:
    """The first failing create-time check of every stored route; valid routes give no row."""
    p = paths.select("path_id", F.col("host_ids").alias("path_host_ids"), F.lit(True).alias("_has_path"))
    j = routes.select("route_id", "name", "path_id", "route_json", "host_ids").join(p, "path_id", "left")
    j = rules.with_parsed_rule(j)
    check = (
        F.when(F.col("_has_path").isNull(), F.lit("missing_path"))
        .when(~F.col("_rule.ok"), F.lit("unparsable"))
        .when(~checks.route_name_ok(F.col("name")), F.lit("names"))
        .when(checks.bad_predicate_index(F.col("_rule.predicates")).isNotNull(), F.lit("predicates"))
        .when(F.size(checks.hosts_missing(F.col("host_ids"), F.col("path_host_ids"))) > 0, F.lit("hosts"))
        .when(checks.has_empty_call_name(F.col("_rule.predicates")), F.lit("predicate_name"))
        .when(checks.has_empty_call_name(F.col("_rule.filters")), F.lit("filter_name"))
    )
    return j.select("route_id", "name", check.alias("check")).where(F.col("check").isNotNull())


def unknown_host_refs(paths: DataFrame, routes: DataFrame, hosts: DataFrame) -> DataFrame:
    """(table_name, id, host_id) for each distinct listed host id the host dimension lacks."""
    p = paths.select(F.lit("paths").alias("table_name"), F.col("path_id").alias("id"), F.explode(F.array_distinct("host_ids")).alias("host_id"))
    r = routes.select(F.lit("routes").alias("table_name"), F.col("route_id").alias("id"), F.explode(F.array_distinct("host_ids")).alias("host_id"))
    return p.unionByName(r).join(hosts.select("host_id"), "host_id", "left_anti").select("table_name", "id", "host_id")


def name_reuse_report(routes: DataFrame, deleted_routes: DataFrame) -> DataFrame:
    """Names held by a stored route and by a tombstone: counts of both and the last delete."""
    live = routes.groupBy("name").agg(F.count(F.lit(1)).alias("live_routes"))
    dead = deleted_routes.groupBy("name").agg(F.count(F.lit(1)).alias("tombstones"), F.max("deleted_at").alias("last_deleted_at"))
    return live.join(dead, "name").select("name", "live_routes", "tombstones", "last_deleted_at")


def expired_routes(routes: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Stored routes already disabled at now (inactive at exactly disable_at)."""
    return routes.where(F.col("disable_at") <= ts_lit(now)).select("route_id", "name", "disable_at")


def pending_activations(routes: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Stored routes that become active after now and stay active for some time."""
    return routes.where(
        (F.col("activate_at") >= ts_lit(now)) & (F.col("disable_at").isNull() | (F.col("disable_at") > F.col("activate_at")))
    ).select("route_id", "name", "activate_at")


def team_catalog_summary(paths: DataFrame, routes: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Per owning team: stored paths, stored routes on them and routes active at now."""
    per_path = routes.groupBy("path_id").agg(
        F.count(F.lit(1)).alias("routes"), F.count(F.when(active_filter(now), F.lit(1))).alias("active_routes")
    )
    j = paths.select("path_id", "owned_by_team").join(per_path, "path_id", "left")
    return j.groupBy("owned_by_team").agg(
        F.count(F.lit(1)).alias("paths"),
        F.coalesce(F.sum("routes"), F.lit(0)).cast("bigint").alias("routes"),
        F.coalesce(F.sum("active_routes"), F.lit(0)).cast("bigint").alias("active_routes"),
    )


def routes_per_host(routes: DataFrame, paths: DataFrame, hosts: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Every known host with the number of routes active at now whose effective hosts include it."""
    a = active_routes(routes, paths, now).select(F.explode(F.array_distinct("host_ids")).alias("host_id"))
    counts = a.groupBy("host_id").agg(F.count(F.lit(1)).alias("active_routes"))
    return hosts.select("host_id", "name").join(counts, "host_id", "left").select(
        "host_id", "name", F.coalesce("active_routes", F.lit(0)).cast("bigint").alias("active_routes")
    )


def host_routing_tables(
    routes: DataFrame, paths: DataFrame, hosts: DataFrame, now: datetime = DEFAULT_NOW, settings: CatalogSettings = DEFAULT_SETTINGS
):
    """(host_id, route_id, name, eskip) for each known host and active route that serves it.

    Returns a Compiled pair; routes whose rule does not parse are quarantined.
    """
    from waypost.operators.snapshot import Compiled

    active = active_routes(routes, paths, now)
    compiled = compile_frame(active, hosts, settings, keep=["route_id", "name", "host_ids"])
    per_host = compiled.rows.select(F.explode(F.array_distinct("host_ids")).alias("host_id"), "route_id", "name", "eskip")
    rows = per_host.join(hosts.select("host_id"), "host_id", "left_semi").select("host_id", "route_id", "name", "eskip")
    return Compiled(rows=rows, quarantine=compiled.quarantine)


def write_host_routing_tables(rows: DataFrame, location: str, mode: str = "errorifexists") -> DataFrame:
    """One table partitioned by host_id, so a proxy of one host reads only its folder; returns it as stored.

    Tasks take ranges of (host_id, route_id): a large host is written by several, small ones share a task.
    """
    rows.repartitionByRange("host_id", "route_id").write.mode(mode).partitionBy("host_id").parquet(location)
    return read_back(rows, location)


def ambiguous_routes(routes: DataFrame, paths: DataFrame, hosts: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Groups of active routes of one host with the same conditions, between which a proxy can't choose.

    A condition is the set of a rule's predicates as printed, its path included,
    so neither their order nor repeats matter.  Counted per host, condition and
    endpoint first, so a host that serves a large share of all routes is spread
    over tasks.  Routes whose rule does not parse are left out.
    """
    parsed = rules.with_parsed_rule(active_routes(routes, paths, now)).where(F.col("_rule.ok"))
    path = rules.path_predicate(F.col("uri"), F.col("has_star"), F.col("is_regex"))
    texts = F.concat(F.array(path), F.transform("_rule.predicates", rules.call_text))
    endpoint = F.coalesce(F.nullif(F.col("_rule.endpoint"), F.lit("")), F.lit("<shunt>"))
    served = parsed.select(
        "route_id",
        F.array_join(F.array_sort(F.array_distinct(texts)), " && ").alias("condition"),
        endpoint.alias("endpoint"),
        F.explode(F.array_distinct("host_ids")).alias("host_id"),
    ).join(hosts.select("host_id"), "host_id", "left_semi")
    counts = served.groupBy("host_id", "condition", "endpoint").agg(F.count(F.lit(1)).alias("n"), F.min("route_id").alias("least"))
    return (
        counts.groupBy("host_id", "condition")
        .agg(F.sum("n").alias("routes"), F.count(F.lit(1)).alias("endpoints"), F.min("least").alias("first_route_id"))
        .where("routes > 1")
    )


def endpoint_usage(routes: DataFrame, paths: DataFrame, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Backends of active routes with parsable rules: route count and distinct owning teams."""
    r = rules.with_parsed_rule(routes.where(active_filter(now)).select("path_id", "route_json"))
    r = r.where(F.col("_rule.ok"))
    ep = F.col("_rule.endpoint")
    r = r.select("path_id", F.when(ep.isNull() | (ep == ""), F.lit("<shunt>")).otherwise(ep).alias("endpoint"))
    j = r.join(paths.select("path_id", "owned_by_team"), "path_id")
    return j.groupBy("endpoint").agg(F.count(F.lit(1)).alias("active_routes"), F.countDistinct("owned_by_team").alias("teams"))


def rule_call_usage(routes: DataFrame) -> DataFrame:
    """Per call kind and name: routes using it at least once and all occurrences."""
    parsed = rules.with_parsed_rule(routes.select("route_id", "route_json"))
    parsed = parsed.where(F.col("_rule.ok"))
    calls = parsed.select(
        "route_id",
        F.explode(
            F.concat(
                F.transform("_rule.predicates", lambda c: F.struct(F.lit("predicate").alias("kind"), c["name"].alias("call_name"))),
                F.transform("_rule.filters", lambda c: F.struct(F.lit("filter").alias("kind"), c["name"].alias("call_name"))),
            )
        ).alias("c"),
    ).select("route_id", "c.kind", "c.call_name")
    per_route = calls.groupBy("kind", "call_name", "route_id").agg(F.count(F.lit(1)).alias("n"))
    return per_route.groupBy("kind", "call_name").agg(F.count(F.lit(1)).alias("routes"), F.sum("n").cast("bigint").alias("calls"))


def audit_as_of(audits: DataFrame, as_of: datetime = datetime(2017, 1, 1)) -> DataFrame:
    """The last audited image of each route and path at as_of; resources last deleted are left out."""
    latest = (
        audits.where(F.col("timestamp") <= ts_lit(as_of))
        .groupBy("resource", "resource_id")
        .agg(F.max(F.struct("timestamp", "audit_id", "audit_type", "entity")).alias("_l"))
    )
    return latest.select(
        "resource", "resource_id", "_l.audit_id", "_l.audit_type", "_l.timestamp", "_l.entity"
    ).where(F.col("audit_type") != "delete")


def audit_activity(audits: DataFrame) -> DataFrame:
    """Changes per user, resource and change type, with the first and last time."""
    return audits.groupBy("user_id", "resource", "audit_type").agg(
        F.count(F.lit(1)).alias("changes"), F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")
    )


REQUIRED_COLUMNS = {
    "paths": [f.name for f in schemas.PATHS.fields],
    "routes": [f.name for f in schemas.ROUTES.fields if f.name not in ("disable_at", "description", "host_ids")],
    "deleted_routes": ["name", "deleted_at"],
    "audits": [f.name for f in schemas.AUDITS.fields],
}
ID_COLUMNS = {"paths": "path_id", "routes": "route_id", "deleted_routes": "name", "audits": "audit_id"}


def check_catalog(paths: DataFrame, routes: DataFrame, deleted_routes: DataFrame, audits: DataFrame) -> DataFrame:
    """Rows that break the catalog's own constraints: repeated ids and names, nulls, routes without a path."""
    tables = {"paths": paths, "routes": routes, "deleted_routes": deleted_routes, "audits": audits}
    parts = []
    for t, col in (("paths", "path_id"), ("routes", "route_id"), ("audits", "audit_id")):
        parts.append(
            tables[t]
            .where(F.col(col).isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(t).alias("table_name"), F.lit("duplicate_id").alias("check"), F.col(col).cast("string").alias("value"), "rows")
        )
    parts.append(
        routes.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .where(F.col("rows") > 1)
        .select(F.lit("routes").alias("table_name"), F.lit("duplicate_name").alias("check"), F.col("name").alias("value"), "rows")
    )
    parts.append(
        routes.select("route_id", "path_id")
        .join(paths.select("path_id"), "path_id", "left_anti")
        .select(
            F.lit("routes").alias("table_name"),
            F.lit("missing_path").alias("check"),
            F.col("route_id").cast("string").alias("value"),
            F.lit(1).cast("bigint").alias("rows"),
        )
    )
    for t, cols in REQUIRED_COLUMNS.items():
        df = tables[t]
        id_col = ID_COLUMNS[t]
        nulls = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit("null_" + c)) for c in cols]))
        parts.append(
            df.select(F.col(id_col).cast("string").alias("value"), F.explode(nulls).alias("check"))
            .groupBy("check", "value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "check", "value", "rows")
        )
    return reduce(lambda a, b: a.unionByName(b), parts)


def route_text_sizes(routes: DataFrame, paths: DataFrame, hosts: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Size of every route's compiled rule text: characters, lines, predicates and filters.

    Large rules slow the proxy's parsing and bloat every snapshot and feed
    poll; this finds them.  predicates counts the path and host predicates
    too, filters the common ones when the route uses them.  Routes whose rule
    does not parse give no row.
    """
    from waypost.operators.snapshot import effective_hosts

    r = routes.select("route_id", "path_id", "name", "route_json", "uses_common_filters", F.col("host_ids").alias("route_host_ids"))
    p = paths.select("path_id", "uri", F.col("host_ids").alias("path_host_ids"), "has_star", "is_regex")
    joined = r.join(p, "path_id").withColumn("host_ids", effective_hosts(F.col("route_host_ids"), F.col("path_host_ids")))
    compiled = compile_frame(joined, hosts, settings, keep=["route_id", "name", "uses_common_filters", "_rule"]).rows
    common = len(settings.common_prepend) + len(settings.common_append)
    text = F.col("eskip")
    return compiled.select(
        "route_id",
        "name",
        F.length(text).cast("bigint").alias("chars"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("bigint").alias("lines"),
        (F.size("_rule.predicates") + 2).cast("bigint").alias("predicates"),
        (F.size("_rule.filters") + F.when(F.col("uses_common_filters"), F.lit(common)).otherwise(F.lit(0))).cast("bigint").alias("filters"),
    )

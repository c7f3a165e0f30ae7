"""JSON-lines sinks: routes as the listing serves them, paths, and the change feed.

Each document is built with to_json over a struct in one projection and
written as text files, one line per row, so a client can stream them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import hostmap, rules, timefmt
from waypost.operators.snapshot import Compiled
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

IGNORE_NULLS = {"ignoreNullFields": "true"}
KEEP_NULLS = {"ignoreNullFields": "false"}


def _path_fields(prefix: str = "") -> list:
    def c(n: str):
        return F.col(prefix + n)

    return [
        c("path_id").alias("id"),
        c("uri").alias("uri"),
        c("host_ids").alias("host_ids"),
        c("has_star").alias("has_star"),
        c("is_regex").alias("is_regex"),
        c("owned_by_team").alias("owned_by_team"),
        c("created_by").alias("created_by"),
        timefmt.iso_local(c("created_at")).alias("created_at"),
        timefmt.iso_local(c("updated_at")).alias("updated_at"),
    ]


def paths_json_lines(paths: DataFrame) -> DataFrame:
    """One JSON document per path with exactly its nine fields (path_id as id)."""
    return paths.select(F.to_json(F.struct(*_path_fields()), KEEP_NULLS).alias("line"))


def routes_json_lines(routes: DataFrame, paths: DataFrame, hosts: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS) -> Compiled:
    """One JSON document per route joined to its path whose rule parses.

    Rule fields sit at top level, route_id is id, the path is nested and its
    known hosts are listed as {id, name} in id order; null fields are left
    out and updated_at is not written.
    """
    p = paths.select(*[F.col(c).alias("p_" + c) for c in paths.columns])
    j = routes.join(p, routes.path_id == p.p_path_id)
    j = rules.with_parsed_rule(j)
    quarantine = j.where(~F.col("_rule.ok")).select("route_id", "name", "route_json", F.lit("unparsable").alias("reason"))
    good = j.where(F.col("_rule.ok"))
    good = hostmap.with_known_hosts(good, "p_host_ids", hosts, "_hosts", ["route_id"], settings)
    doc = F.struct(
        F.col("route_id").alias("id"),
        "path_id",
        "name",
        "uses_common_filters",
        timefmt.iso_local(F.col("activate_at")).alias("activate_at"),
        timefmt.iso_local(F.col("created_at")).alias("created_at"),
        "created_by",
        timefmt.iso_local(F.col("disable_at")).alias("disable_at"),
        "description",
        "host_ids",
        F.col("_rule.predicates").alias("predicates"),
        F.col("_rule.filters").alias("filters"),
        F.col("_rule.endpoint").alias("endpoint"),
        F.struct(*_path_fields("p_")).alias("path"),
        F.col("_hosts").alias("hosts"),
    )
    return Compiled(rows=good.select(F.to_json(doc, IGNORE_NULLS).alias("line")), quarantine=quarantine)


def feed_json_lines(feed_rows: DataFrame) -> DataFrame:
    """One {type, name, eskip, timestamp} document per feed row; timestamp as ISO local text."""
    doc = F.struct("type", "name", "eskip", timefmt.iso_local(F.col("timestamp")).alias("timestamp"))
    return feed_rows.select(F.to_json(doc, KEEP_NULLS).alias("line"))


def write_lines(lines: DataFrame, location: str, mode: str = "errorifexists") -> None:
    """Write a one-column 'line' frame as text files under location."""
    lines.select("line").write.mode(mode).text(location)

"""Undoing every catalog change audited after a given time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost import schemas
from waypost.operators.history import read_images
from waypost.operators.reports import check_catalog
from waypost.operators.snapshot import DEFAULT_NOW, ts_lit
from waypost.operators.trail import IMAGE_TYPES
from waypost.outputs import store
from waypost.plans.submit import number_audits, path_entity, route_entity
from waypost.session import cut_lineage

#: Keys that an image may lack or hold as null; a row can't be rebuilt without the others.
OPTIONAL_KEYS = {"Route": ("ID", "UPDATED_AT", "DISABLE_AT", "DESCRIPTION", "HOST_IDS"), "Path": ("ID", "UPDATED_AT", "HAS_STAR", "IS_REGEX")}
AUDIT_TYPES = {"revert": "update", "restore": "create", "remove": "delete"}


@dataclass(frozen=True)
class Undone:
    """What became of each changed resource, the next tables, and what is wrong with them."""

    report: DataFrame
    routes: DataFrame
    paths: DataFrame
    deleted_routes: DataFrame
    audits_appended: DataFrame
    quarantine: DataFrame
    violations: DataFrame


def undo_changes(
    audits: DataFrame,
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    since: datetime = datetime(2018, 5, 1),
    at: datetime = DEFAULT_NOW,
    user: str = "undo",
) -> Undone:
    """Bring each route and path changed after since back to its image of that time.

    Per resource, action is 'revert' (stored row takes its old values),
    'restore' (a deleted row comes back), 'remove' (created later), 'none'
    (created and deleted later) or 'unknown': its old image can't be read, or
    the trail doesn't tell where it came from; such rows stay as they are.
    Restored and reverted rows have updated_at = at and removed routes get a
    tombstone of that time, so proxies receive all of it with their next poll.
    user is the one who undoes, for the new audit rows.
    """
    changed = cut_lineage(_changed_resources(audits, since))
    old = {"Route": _old_rows(changed, "Route", schemas.ROUTES, "route_id", at), "Path": _old_rows(changed, "Path", schemas.PATHS, "path_id", at)}
    readable = old["Route"].select("resource", "resource_id", "sound").unionByName(old["Path"].select("resource", "resource_id", "sound"))
    stored = routes.select(F.lit("Route").alias("resource"), F.col("route_id").alias("resource_id")).unionByName(
        paths.select(F.lit("Path").alias("resource"), F.col("path_id").alias("resource_id"))
    )
    key = ["resource", "resource_id"]
    is_stored = F.col("stored").isNotNull()
    untraced = ~F.col("traced") & (F.col("first.audit_type") != "create")
    action = (
        F.when(~F.coalesce("sound", F.lit(True)) | untraced, "unknown")
        .when(F.col("sound") & is_stored, "revert")
        .when(F.col("sound"), "restore")
        .when(is_stored, "remove")
        .otherwise("none")
    )
    judged = changed.join(readable, key, "left").join(stored.distinct().withColumn("stored", F.lit(True)), key, "left")
    report = cut_lineage(judged.select(*key, "changes", F.col("last.user_id").alias("last_user"), action.alias("action")))

    next_routes, route_audits = _applied(report, "Route", routes, old["Route"], "route_id", route_entity())
    next_paths, path_audits = _applied(report, "Path", paths, old["Path"], "path_id", path_entity())
    removed = report.where("resource = 'Route' and action = 'remove'").select(F.col("resource_id").alias("route_id"))
    tombstones = routes.join(removed, "route_id", "left_semi").select("name", ts_lit(at).alias("deleted_at"))
    # paths come first, so that the trail tells of a route's path before the route
    pending = path_audits.withColumn("seq", F.lit(1)).unionByName(route_audits.withColumn("seq", F.lit(2)))
    appended = number_audits(pending.withColumns({"user_id": F.lit(user), "timestamp": ts_lit(at)}), audits)
    next_deleted = deleted_routes.unionByName(tombstones)
    quarantine = changed.join(readable.where("not sound"), key, "left_semi").select("image.audit_id", *key, "image.entity", F.lit("image").alias("reason"))
    violations = check_catalog(next_paths, next_routes, next_deleted, audits.unionByName(appended))
    return Undone(report, next_routes, next_paths, next_deleted, appended, quarantine, violations)


def write_undone(undone: Undone, location: str) -> dict[str, DataFrame]:
    """Save all outputs under a new location; returns them as stored."""
    return store(location, **vars(undone))


def _changed_resources(audits: DataFrame, since: datetime) -> DataFrame:
    """Per resource changed after since: its later changes, whether it has earlier ones, and its image of that time."""
    later = F.col("timestamp") > ts_lit(since)
    order = [F.col("timestamp"), F.col("audit_id")]
    found = (
        audits.where(F.col("resource").isin(*IMAGE_TYPES))
        .groupBy("resource", "resource_id")
        .agg(
            F.count_if(later).alias("changes"),
            F.max(F.when(later, F.struct(*order, "user_id"))).alias("last"),
            F.min(F.when(later, F.struct(*order, "audit_type"))).alias("first"),
            F.max(F.when(~later, F.struct(*order, "audit_type", "entity"))).alias("before"),
        )
    )
    image = F.when(F.col("before.audit_type") != "delete", F.col("before"))
    return found.where("changes > 0").select(
        "resource", "resource_id", "changes", "last", "first", F.col("before").isNotNull().alias("traced"), image.alias("image")
    )


def _old_rows(changed: DataFrame, resource: str, schema, id_col: str, at: datetime) -> DataFrame:
    """Rows of a catalog table from old images, with resource, resource_id and whether the image is sound."""
    images = changed.where((F.col("resource") == resource) & F.col("image").isNotNull()).select("resource", "resource_id", "image.entity")
    keys = {key: (kind, key not in OPTIONAL_KEYS[resource]) for key, kind in IMAGE_TYPES[resource].items()}
    read = read_images(images, keys).withColumns({id_col: F.col("resource_id"), "updated_at": ts_lit(at)})
    flags = [key.lower() for key, kind in IMAGE_TYPES[resource].items() if kind == "flag"]
    read = read.withColumns({c: F.coalesce(c, F.lit(False)) for c in flags})
    return read.select("resource", "resource_id", "sound", *schema.names)


def _applied(report: DataFrame, resource: str, stored: DataFrame, old: DataFrame, id_col: str, entity) -> tuple[DataFrame, DataFrame]:
    """The next table of a resource, and its audit rows without user, time and id."""
    decided = report.where((F.col("resource") == resource) & F.col("action").isin(*AUDIT_TYPES)).select("resource_id", "action")
    back = old.join(decided.where("action != 'remove'"), "resource_id")
    kept = stored.join(decided.select(F.col("resource_id").alias(id_col)), id_col, "left_anti").select(*stored.columns)
    gone = decided.where("action = 'remove'").select("resource_id", "action", F.lit("").alias("entity"))
    pending = back.select("resource_id", "action", entity.alias("entity")).unionByName(gone)
    names = F.create_map(*[F.lit(x) for pair in AUDIT_TYPES.items() for x in pair])
    audits = pending.select(F.lit(resource).alias("resource"), "resource_id", names[F.col("action")].alias("audit_type"), "entity")
    return kept.unionByName(back.select(*stored.columns)), audits

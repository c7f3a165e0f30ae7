"""Past states of the catalog, rebuilt from the audit trail.

An audit row holds its route or path as JSON keyed by upper-case column names.
Images differ in age: older ones lack columns that were added later.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost import schemas
from waypost.functions import jsonstrict as js
from waypost.operators.reports import audit_as_of
from waypost.operators.snapshot import Compiled, compile_frame, effective_hosts, ts_lit
from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

#: Kind of each image key, and whether an image may lack it.
ROUTE_KEYS = {
    "PATH_ID": ("bigint", True),
    "NAME": ("string", True),
    "ROUTE_JSON": ("string", True),
    "ACTIVATE_AT": ("time", True),
    "USES_COMMON_FILTERS": ("boolean", True),
    "DISABLE_AT": ("time", False),
    "HOST_IDS": ("ids", False),
}
PATH_KEYS = {"URI": ("string", True), "HOST_IDS": ("ids", True), "HAS_STAR": ("boolean", False), "IS_REGEX": ("boolean", False)}
READERS = {
    "bigint": (js.is_integer, lambda v: F.try_variant_get(v, "$", "bigint")),
    "string": (js.is_string, lambda v: F.try_variant_get(v, "$", "string")),
    "boolean": (js.is_boolean, lambda v: F.try_variant_get(v, "$", "boolean")),
    # false where an image is older than the column
    "flag": (js.is_boolean, lambda v: F.when(v.isNull(), F.lit(False)).otherwise(F.try_variant_get(v, "$", "boolean"))),
    "time": (js.is_local_time, js.local_time),
    "ids": (js.is_integer_list, lambda v: F.try_variant_get(v, "$", "array<bigint>")),
}


def read_images(audits: DataFrame, keys: dict[str, tuple[str, bool]]) -> DataFrame:
    """audits with a column for each key, in lower case, and `sound`: whether the image has all it needs in the right types."""
    held = audits.withColumn("_image", js.parse_whole(F.col("entity")))
    sound: Column = js.is_object(F.col("_image"))
    # variants of text that is no object have no fields, so the reads below are null then
    image = F.when(js.is_object(F.col("_image")), F.col("_image"))
    values = {}
    for key, (kind, needed) in keys.items():
        fits, read = READERS[kind]
        value = js.field(image, key)
        sound = sound & (js.present(value) & fits(value) if needed else js.optional(value, fits))
        values[key.lower()] = read(value)
    return held.select(*audits.columns, F.coalesce(sound, F.lit(False)).alias("sound"), *[v.alias(k) for k, v in values.items()])


def routing_table_as_of(
    audits: DataFrame, hosts: DataFrame, as_of: datetime = datetime(2018, 1, 1), settings: CatalogSettings = DEFAULT_SETTINGS
) -> Compiled:
    """The routes in force at as_of as their images tell: route_id, name and rule text.

    Images and rules that can't be read are quarantined with their audit_id.
    Host names are those of today.
    """
    latest = audit_as_of(audits, as_of).select("resource", "resource_id", "audit_id", "entity")
    routes = read_images(latest.where("resource = 'Route'"), ROUTE_KEYS)
    paths = read_images(latest.where("resource = 'Path'"), PATH_KEYS)
    now = ts_lit(as_of)
    active = routes.where(F.col("sound") & (F.col("activate_at") < now) & (F.col("disable_at").isNull() | (F.col("disable_at") > now)))
    sound_paths = paths.where("sound").select(
        F.col("resource_id").alias("path_id"),
        "uri",
        F.col("host_ids").alias("path_host_ids"),
        F.coalesce("has_star", F.lit(False)).alias("has_star"),
        F.coalesce("is_regex", F.lit(False)).alias("is_regex"),
    )
    joined = active.withColumnRenamed("host_ids", "route_host_ids").join(sound_paths, "path_id")
    frame = joined.select(
        F.col("resource_id").alias("route_id"),
        "audit_id",
        "name",
        "uri",
        "has_star",
        "is_regex",
        effective_hosts(F.col("route_host_ids"), F.col("path_host_ids")).alias("host_ids"),
        "route_json",
        "uses_common_filters",
    )
    compiled = compile_frame(frame, hosts, settings)
    unread = routes.unionByName(paths, allowMissingColumns=True).where("not sound").select("audit_id", "resource", "resource_id", F.lit("image").alias("reason"))
    unparsed = compiled.quarantine.join(frame.select("route_id", "audit_id"), "route_id").select(
        "audit_id", F.lit("Route").alias("resource"), F.col("route_id").alias("resource_id"), F.lit("rule").alias("reason")
    )
    return Compiled(rows=compiled.rows, quarantine=unread.unionByName(unparsed))


def lost_routes(audits: DataFrame, routes: DataFrame, since: datetime) -> DataFrame:
    """Routes whose last audit row is a delete after since, with the entity of the last row before it that isn't one."""
    order = F.struct("timestamp", "audit_id", "audit_type", "user_id").alias("last")
    image = F.when(F.col("audit_type") != "delete", F.struct("timestamp", "audit_id", "entity")).alias("image")
    trail = audits.where("resource = 'Route'").select(F.col("resource_id").alias("route_id"), order, image)
    last = trail.groupBy("route_id").agg(F.max("last").alias("last"), F.max("image").alias("image"))
    gone = last.where((F.col("last.audit_type") == "delete") & (F.col("last.timestamp") > ts_lit(since)))
    return gone.join(routes.select("route_id"), "route_id", "left_anti").select(
        "route_id", F.col("last.timestamp").alias("deleted_at"), F.col("last.user_id").alias("deleted_by"), F.col("image.entity").alias("entity")
    )


#: What tells a lost route apart; without them there is nothing to restore.
IDENTITY_KEYS = {key: ROUTE_KEYS[key] for key in ("PATH_ID", "NAME", "ROUTE_JSON")}


def recover_deleted_routes(
    audits: DataFrame, routes: DataFrame, paths: DataFrame, since: datetime = datetime(2017, 6, 1)
) -> tuple[DataFrame, DataFrame]:
    """Each route lost since then with its last known rule and whether it can come back, and the rows to restore.

    Of lost routes that compete for a name, the one deleted last gets it, then
    the one with the greatest id.  Restored rows have the form of the routes
    table; times and flags that an image lacks are those of its deletion, or
    false.
    """
    lost = read_images(lost_routes(audits, routes, since), IDENTITY_KEYS)
    known = {k.lower(): F.when(F.col("sound"), F.col(k.lower())).alias(k.lower()) for k in IDENTITY_KEYS}
    lost = lost.select("route_id", "deleted_at", "deleted_by", "entity", "sound", *known.values())
    stored = paths.select("path_id", F.lit(True).alias("has_path")).distinct()
    taken = routes.select("name", F.lit(True).alias("taken")).distinct()
    judged = lost.join(stored, "path_id", "left").join(taken, "name", "left")
    free = F.col("sound") & F.col("has_path").isNotNull() & F.col("taken").isNull()
    heirs = judged.where(free).groupBy("name").agg(F.max(F.struct("deleted_at", "route_id")).alias("heir"))
    status = (
        F.when(~F.col("sound"), "no_image")
        .when(F.col("has_path").isNull(), "no_path")
        .when(F.col("taken").isNotNull() | (F.col("heir.route_id") != F.col("route_id")), "name_taken")
        .otherwise("restorable")
    )
    found = judged.join(heirs, "name", "left").withColumn("status", status)
    report = found.select("route_id", "deleted_at", "deleted_by", "name", "path_id", "route_json", "status")
    return report, restored_rows(found.where("status = 'restorable'"))


def restored_rows(lost: DataFrame) -> DataFrame:
    """Rows of the routes table from the images of lost routes."""
    others = {
        "ACTIVATE_AT": ("time", False),
        "USES_COMMON_FILTERS": ("boolean", False),
        "CREATED_BY": ("string", False),
        "CREATED_AT": ("time", False),
        "UPDATED_AT": ("time", False),
        "DISABLE_AT": ("time", False),
        "DESCRIPTION": ("string", False),
        "HOST_IDS": ("ids", False),
    }
    full = read_images(lost.drop("sound"), others)
    missing = {
        "activate_at": F.col("deleted_at"),
        "created_at": F.col("deleted_at"),
        "updated_at": F.col("deleted_at"),
        "created_by": F.col("deleted_by"),
        "uses_common_filters": F.lit(False),
    }
    return full.select(*[F.coalesce(F.col(f.name), missing[f.name]).alias(f.name) if f.name in missing else F.col(f.name) for f in schemas.ROUTES.fields])

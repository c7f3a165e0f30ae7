"""What the audit trail tells about single changes, and where the stored catalog departs from it.

An image is an audit row's entity: a JSON object keyed by upper-case column names.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.functions import jsonstrict as js
from waypost.functions.sequence import running_last
from waypost.operators.history import read_images
from waypost.operators.reports import audit_as_of
from waypost.operators.snapshot import DEFAULT_NOW, Compiled

#: Changes with every update, so it tells nothing.
UNTOLD_KEYS = ("UPDATED_AT",)

#: Type of every key that an image may hold, by resource.
IMAGE_TYPES = {
    "Route": {
        "ID": "bigint",
        "PATH_ID": "bigint",
        "NAME": "string",
        "ROUTE_JSON": "string",
        "ACTIVATE_AT": "time",
        "USES_COMMON_FILTERS": "boolean",
        "CREATED_BY": "string",
        "CREATED_AT": "time",
        "UPDATED_AT": "time",
        "DISABLE_AT": "time",
        "DESCRIPTION": "string",
        "HOST_IDS": "ids",
    },
    "Path": {
        "ID": "bigint",
        "URI": "string",
        "HOST_IDS": "ids",
        "OWNED_BY_TEAM": "string",
        "CREATED_BY": "string",
        "CREATED_AT": "time",
        "UPDATED_AT": "time",
        "HAS_STAR": "flag",
        "IS_REGEX": "flag",
    },
}
#: Keys that are set by the service itself and not compared.
UNCOMPARED = ("ID", "CREATED_BY", "CREATED_AT", "UPDATED_AT")


def change_history(audits: DataFrame) -> Compiled:
    """One row per update and field whose value differs from the resource's image before, with both values as text.

    The image before is the nearest earlier one, so deletes and unreadable
    entities in between are passed over; an update without one gives no rows.
    A missing field and a null are the same.  Each image is parsed once and
    carried along in a running scan, so a resource with very many changes is
    spread over tasks.  Entities that are no JSON objects are quarantined.
    """
    fields = F.map_entries(F.try_variant_get(js.parse_whole(F.col("entity")), "$", "map<string,string>"))
    read = audits.select("*", F.inline(F.array(F.struct(fields.alias("_fields")))))
    quarantine = read.where("entity != '' and _fields is null").select("audit_id", "resource", "resource_id", "entity", F.lit("image").alias("reason"))
    told = F.filter("_fields", lambda f: f["value"].isNotNull() & ~f["key"].isin(*UNTOLD_KEYS))
    images = read.where("_fields is not null").select(
        F.struct("resource", "resource_id").alias("_subject"),
        F.struct("timestamp", "audit_id").alias("_order"),
        "user_id",
        "audit_type",
        told.alias("image"),
    )
    pairs = running_last(images, "_subject", "_order", ["image"], prefix="earlier_", include_current=False)
    updates = pairs.where("audit_type = 'update' and earlier_image is not null")
    # entries that only one of both images holds: a changed field is in each of the two maps, with its own value
    old, new = (F.map_from_entries(F.array_except(a, b)) for a, b in (("earlier_image", "image"), ("image", "earlier_image")))
    changed = F.map_zip_with(old, new, lambda _, o, n: F.struct(o.alias("old_value"), n.alias("new_value")))
    rows = updates.select("_subject", "_order", "user_id", F.explode(changed).alias("field", "_values")).select(
        "_order.audit_id", "field", "_subject.resource", "_subject.resource_id", "user_id", "_order.timestamp", "_values.old_value", "_values.new_value"
    )
    return Compiled(rows=rows, quarantine=quarantine)


def reconcile_audits(audits: DataFrame, routes: DataFrame, paths: DataFrame, as_of: datetime = DEFAULT_NOW) -> Compiled:
    """Routes and paths that are stored otherwise than the trail's latest images at as_of tell.

    status is 'missing' for an image without a stored row, 'extra' for a stored
    row without an image, else 'changed', with the names of the differing
    columns.  Images that can't be read are quarantined, and say nothing about
    their resource.
    """
    latest = audit_as_of(audits, as_of).select("resource", "resource_id", "audit_id", "entity")
    routes_found = _compared(latest, "Route", routes.withColumnRenamed("route_id", "resource_id"))
    paths_found = _compared(latest, "Path", paths.withColumnRenamed("path_id", "resource_id"))
    return Compiled(
        rows=routes_found.rows.unionByName(paths_found.rows), quarantine=routes_found.quarantine.unionByName(paths_found.quarantine)
    )


def _compared(latest: DataFrame, resource: str, stored: DataFrame) -> Compiled:
    types = IMAGE_TYPES[resource]
    images = read_images(latest.where(F.col("resource") == resource), {key: (kind, False) for key, kind in types.items()})
    keys = sorted(set(types) - set(UNCOMPARED))
    told = images.select("resource_id", "sound", F.struct(*[k.lower() for k in keys]).alias("told"))
    held = stored.select("resource_id", F.struct(*[k.lower() for k in keys]).alias("held"))
    differing = F.array_compact(F.array(*[F.when(~F.col(f"told.{k}").eqNullSafe(F.col(f"held.{k}")), F.lit(k)) for k in keys]))
    status = F.when(F.col("held").isNull(), "missing").when(F.col("told").isNull(), "extra").when(F.size(differing) > 0, "changed")
    rows = (
        told.join(held, "resource_id", "full")
        .where("sound is null or sound")
        .select(F.lit(resource).alias("resource"), "resource_id", status.alias("status"), differing.alias("fields"))
        .where("status is not null")
        .withColumn("fields", F.when(F.col("status") == "changed", F.col("fields")))
    )
    unread = images.where("not sound").select("audit_id", "resource", "resource_id", "entity", F.lit("image").alias("reason"))
    return Compiled(rows=rows, quarantine=unread)

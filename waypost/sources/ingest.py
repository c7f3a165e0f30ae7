"""Strict parsing of JSON request bodies into typed requests.

Each request table row carries a JSON body.  A body must be a JSON object
whose fields have the declared JSON types; other keys are ignored.  Rows that
fail go to rejects with code UNMAR1 and their raw body.  Exact repeats of a
command (equal seq) are read once.

The body is parsed once per row into a variant by a generator, so the
accept/reject split filters on the parsed value instead of parsing again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


from waypost.functions import jsonstrict as js
from waypost.functions import rules

UNMARSHAL = "UNMAR1"


@dataclass(frozen=True)
class Ingested:
    """Typed requests and the rows rejected with their code."""

    rows: DataFrame
    rejects: DataFrame


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # int, str, bool, time, ids, calls, rule
    required: bool = False
    null_ok: bool = True  # JSON null accepted as absent (optional fields only)


def _type_ok(v: Column, kind: str) -> Column:
    if kind == "int":
        return js.is_integer(v)
    if kind == "str":
        return js.is_string(v)
    if kind == "bool":
        return js.is_boolean(v)
    if kind == "time":
        return js.is_local_time(v)
    if kind == "ids":
        return js.is_integer_list(v)
    raise ValueError(kind)


def _field_ok(v: Column, f: Field) -> Column:
    x = js.field(v, f.name)
    if f.kind in ("calls", "rule"):
        return F.col(f"_ok_{f.name}")
    if f.required:
        return F.coalesce(_type_ok(x, f.kind), F.lit(False))
    if f.null_ok:
        return F.when(js.absent_or_null(x), F.lit(True)).otherwise(F.coalesce(_type_ok(x, f.kind), F.lit(False)))
    return F.when(x.isNull(), F.lit(True)).otherwise(F.coalesce(_type_ok(x, f.kind), F.lit(False)))


def _value(v: Column, f: Field) -> Column:
    x = js.field(v, f.name)
    if f.kind == "int":
        return F.variant_get(x, "$", "bigint")
    if f.kind == "str":
        return F.variant_get(x, "$", "string")
    if f.kind == "bool":
        return F.variant_get(x, "$", "boolean")
    if f.kind == "time":
        return js.local_time(x)
    if f.kind == "ids":
        return F.variant_get(x, "$", "array<bigint>")
    if f.kind == "calls":
        return F.col(f"_calls_{f.name}")
    raise ValueError(f.kind)


def _with_calls(df: DataFrame, source: Column, name: str) -> DataFrame:
    """Check the calls list at source in stages; adds _ok_<name> and _calls_<name>."""
    df = df.withColumn(f"_src_{name}", source)
    df = rules.with_checked_calls(df, f"_src_{name}", f"_cc_{name}")
    return df.withColumnsRenamed({f"_cc_{name}_ok": f"_ok_{name}", f"_cc_{name}_calls": f"_calls_{name}"}).drop(f"_src_{name}")


def _parse(requests: DataFrame, kind: str, fields: list[Field], keep: list[str]):
    df = requests.where(F.col("kind") == kind).dropDuplicates(["seq"])
    df = df.select("*", F.inline(F.array(F.struct(js.parse_whole(F.col("body")).alias("_v")))))
    v = F.col("_v")
    for f in fields:
        if f.kind == "calls":
            df = _with_calls(df, js.field(v, f.name), f.name)
        elif f.kind == "rule":
            r = js.field(v, f.name)
            df = _with_calls(df, js.field(r, "predicates"), f"{f.name}_predicates")
            df = _with_calls(df, js.field(r, "filters"), f"{f.name}_filters")
            rule_ok = (
                js.is_object(r)
                & F.col(f"_ok_{f.name}_predicates")
                & F.col(f"_ok_{f.name}_filters")
                & js.optional(js.field(r, "endpoint"), js.is_string)
            )
            df = df.withColumn(f"_ok_{f.name}", F.when(js.absent_or_null(r), F.lit(True)).otherwise(F.coalesce(rule_ok, F.lit(False))))
    ok = js.is_object(v)
    for f in fields:
        ok = ok & _field_ok(v, f)
    df = df.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    rejects = df.where(~F.col("_ok")).select("seq", F.lit(UNMARSHAL).alias("code"), "body")
    return df.where(F.col("_ok")), rejects


ROUTE_FIELDS = [
    Field("path_id", "int", required=True),
    Field("name", "str", required=True),
    Field("uses_common_filters", "bool", required=True),
    Field("activate_at", "time"),
    Field("disable_at", "time"),
    Field("description", "str"),
    Field("host_ids", "ids", null_ok=False),
    Field("predicates", "calls"),
    Field("filters", "calls"),
    Field("endpoint", "str"),
]


def ingest_routes(create_requests: DataFrame) -> Ingested:
    """Route-create requests: path_id, name and uses_common_filters required; lists default to []."""
    good, rejects = _parse(create_requests, "route", ROUTE_FIELDS, [])
    v = F.col("_v")
    rows = good.select(
        "seq",
        "uid",
        "at",
        _value(v, ROUTE_FIELDS[0]).alias("path_id"),
        _value(v, ROUTE_FIELDS[1]).alias("name"),
        _value(v, ROUTE_FIELDS[2]).alias("uses_common_filters"),
        _value(v, ROUTE_FIELDS[3]).alias("activate_at"),
        _value(v, ROUTE_FIELDS[4]).alias("disable_at"),
        _value(v, ROUTE_FIELDS[5]).alias("description"),
        _value(v, ROUTE_FIELDS[6]).alias("host_ids"),
        F.col("_calls_predicates").alias("predicates"),
        F.col("_calls_filters").alias("filters"),
        _value(v, ROUTE_FIELDS[9]).alias("endpoint"),
    )
    return Ingested(rows=rows, rejects=rejects)


PATH_FIELDS = [
    Field("uri", "str", required=True),
    Field("host_ids", "ids", required=True),
    Field("owned_by_team", "str"),
    Field("has_star", "bool"),
    Field("is_regex", "bool"),
]


def ingest_paths(create_requests: DataFrame) -> Ingested:
    """Path-create requests: uri and host_ids required (an empty list is allowed here)."""
    good, rejects = _parse(create_requests, "path", PATH_FIELDS, [])
    v = F.col("_v")
    rows = good.select("seq", "uid", "at", *[_value(v, f).alias(f.name) for f in PATH_FIELDS])
    return Ingested(rows=rows, rejects=rejects)


ROUTE_PATCH_FIELDS = [
    Field("description", "str"),
    Field("uses_common_filters", "bool"),
    Field("host_ids", "ids"),
    Field("route", "rule"),
]


def ingest_route_patches(patch_requests: DataFrame) -> Ingested:
    """Route patches: every field optional; a given route's missing lists become []."""
    good, rejects = _parse(patch_requests, "route", ROUTE_PATCH_FIELDS, [])
    v = F.col("_v")
    route = js.field(v, "route")
    has_route = js.present(route)
    rows = good.select(
        "seq",
        "uid",
        "at",
        "target_id",
        _value(v, ROUTE_PATCH_FIELDS[0]).alias("description"),
        _value(v, ROUTE_PATCH_FIELDS[1]).alias("uses_common_filters"),
        _value(v, ROUTE_PATCH_FIELDS[2]).alias("host_ids"),
        has_route.alias("has_route"),
        F.when(has_route, F.col("_calls_route_predicates")).alias("predicates"),
        F.when(has_route, F.col("_calls_route_filters")).alias("filters"),
        F.when(has_route, F.variant_get(js.field(route, "endpoint"), "$", "string")).alias("endpoint"),
    )
    return Ingested(rows=rows, rejects=rejects)


PATH_PATCH_FIELDS = [Field("host_ids", "ids"), Field("owned_by_team", "str")]


def ingest_path_patches(patch_requests: DataFrame) -> Ingested:
    """Path patches: host_ids and owned_by_team, both optional; an empty object is accepted."""
    good, rejects = _parse(patch_requests, "path", PATH_PATCH_FIELDS, [])
    v = F.col("_v")
    rows = good.select("seq", "uid", "at", "target_id", *[_value(v, f).alias(f.name) for f in PATH_PATCH_FIELDS])
    return Ingested(rows=rows, rejects=rejects)


ROUTE_REQUEST_COLUMNS = [
    "seq", "uid", "at", "path_id", "name", "uses_common_filters", "activate_at", "disable_at",
    "description", "host_ids", "predicates", "filters", "endpoint",
]

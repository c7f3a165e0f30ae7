"""Declared schemas of the catalog, configuration, command and log tables."""

from __future__ import annotations

from pyspark.sql import types as T

ids = T.ArrayType(T.LongType())
ts = T.TimestampNTZType()


def _s(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


PATHS = _s(
    ("path_id", T.LongType(), False),
    ("uri", T.StringType(), False),
    ("host_ids", ids, False),
    ("owned_by_team", T.StringType(), False),
    ("created_by", T.StringType(), False),
    ("created_at", ts, False),
    ("updated_at", ts, False),
    ("has_star", T.BooleanType(), False),
    ("is_regex", T.BooleanType(), False),
)

ROUTES = _s(
    ("route_id", T.LongType(), False),
    ("path_id", T.LongType(), False),
    ("name", T.StringType(), False),
    ("route_json", T.StringType(), False),
    ("activate_at", ts, False),
    ("uses_common_filters", T.BooleanType(), False),
    ("created_by", T.StringType(), False),
    ("created_at", ts, False),
    ("updated_at", ts, False),
    ("disable_at", ts, True),
    ("description", T.StringType(), True),
    ("host_ids", ids, True),
)

DELETED_ROUTES = _s(("name", T.StringType(), False), ("deleted_at", ts, False))

AUDITS = _s(
    ("audit_id", T.LongType(), False),
    ("user_id", T.StringType(), False),
    ("resource", T.StringType(), False),
    ("resource_id", T.LongType(), False),
    ("audit_type", T.StringType(), False),
    ("timestamp", ts, False),
    ("entity", T.StringType(), False),
)

HOST_ENTRIES = _s(("name", T.StringType(), False), ("value", T.StringType(), False))

HOSTS = _s(("host_id", T.LongType(), False), ("name", T.StringType(), False))

PRINCIPALS = _s(
    ("uid", T.StringType(), True),
    ("realm", T.StringType(), False),
    ("scopes", T.ArrayType(T.StringType()), False),
)

MEMBERSHIPS = _s(
    ("uid", T.StringType(), False),
    ("position", T.IntegerType(), False),
    ("team", T.StringType(), False),
    ("team_type", T.StringType(), False),
)

APPS = _s(("app", T.StringType(), False), ("team_id", T.StringType(), True), ("owner", T.StringType(), True))

CREATE_REQUESTS = _s(
    ("seq", T.LongType(), False),
    ("uid", T.StringType(), True),
    ("at", ts, False),
    ("kind", T.StringType(), False),
    ("body", T.StringType(), False),
)

PATCH_REQUESTS = _s(
    ("seq", T.LongType(), False),
    ("uid", T.StringType(), True),
    ("at", ts, False),
    ("kind", T.StringType(), False),
    ("target_id", T.LongType(), False),
    ("body", T.StringType(), False),
)

DELETE_REQUESTS = _s(
    ("seq", T.LongType(), False),
    ("uid", T.StringType(), True),
    ("at", ts, False),
    ("kind", T.StringType(), False),
    ("target_id", T.LongType(), True),
    ("query", T.StringType(), True),
)

REQUEST_LOG = _s(
    ("ts", ts, False),
    ("method", T.StringType(), False),
    ("path", T.StringType(), False),
    ("status", T.IntegerType(), False),
    ("duration_ms", T.LongType(), False),
)

TABLES: dict[str, T.StructType] = {
    "paths": PATHS,
    "routes": ROUTES,
    "deleted_routes": DELETED_ROUTES,
    "audits": AUDITS,
    "host_entries": HOST_ENTRIES,
    "principals": PRINCIPALS,
    "memberships": MEMBERSHIPS,
    "apps": APPS,
    "create_requests": CREATE_REQUESTS,
    "patch_requests": PATCH_REQUESTS,
    "delete_requests": DELETE_REQUESTS,
    "request_log": REQUEST_LOG,
}

# Nested rule shapes: an argument is a tagged text value, a call is a named
# list of arguments, a rule is predicates, filters and an endpoint.
ARG = "struct<value:string,type:string>"
CALL = f"struct<name:string,args:array<{ARG}>>"
CALLS = f"array<{CALL}>"
ARG_TYPE = _s(("value", T.StringType(), True), ("type", T.StringType(), True))
CALL_TYPE = _s(("name", T.StringType(), True), ("args", T.ArrayType(ARG_TYPE), True))
CALLS_TYPE = T.ArrayType(CALL_TYPE)

FEED = _s(
    ("type", T.StringType(), False),
    ("name", T.StringType(), False),
    ("eskip", T.StringType(), False),
    ("timestamp", ts, False),
    ("route_id", T.LongType(), True),
)

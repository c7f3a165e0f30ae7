"""Builders for small tables used by the tests."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from waypost import schemas

T = datetime(2015, 10, 10, 10, 10, 10)


def days(n: float) -> timedelta:
    return timedelta(days=n)


def rule(predicates=None, filters=None, endpoint=None, drop=()) -> str:
    d = {"predicates": predicates or [], "filters": filters or [], "endpoint": endpoint}
    for k in drop:
        d.pop(k)
    return json.dumps(d)


def call(name, *args):
    return {"name": name, "args": [{"value": v, "type": t} for v, t in args]}


def path_row(path_id, uri="/uri", host_ids=(1, 2, 3), team="testteam", created=T, updated=None, has_star=False, is_regex=False):
    return (path_id, uri, list(host_ids), team, "testuser", created, updated or created, has_star, is_regex)


def route_row(
    route_id,
    path_id,
    name=None,
    route_json=None,
    activate_at=None,
    ucf=False,
    created=T,
    updated=None,
    disable_at=None,
    description="desc",
    host_ids=None,
):
    return (
        route_id,
        path_id,
        name or f"R{route_id}",
        route_json if route_json is not None else rule([call("method", ("GET", "string"))]),
        activate_at or (created - timedelta(hours=2)),
        ucf,
        "testuser",
        created,
        updated or created,
        disable_at,
        description,
        list(host_ids) if host_ids is not None else None,
    )


def paths_df(spark, rows):
    return spark.createDataFrame(rows, schemas.PATHS)


def routes_df(spark, rows):
    return spark.createDataFrame(rows, schemas.ROUTES)


def deleted_df(spark, rows):
    return spark.createDataFrame(rows, schemas.DELETED_ROUTES)


def hosts_df(spark, rows=((1, "service.com"), (2, "m.service.com"), (3, "other.service.com"))):
    return spark.createDataFrame(list(rows), schemas.HOSTS)


def broadcast_plans(df):
    """Text of every part of df's plan that is broadcast, before it runs."""
    lines = df._jdf.queryExecution().executedPlan().toString().split("\n")
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(i + 1, len(lines)) if depths[j] <= depths[i]), len(lines))
            found.append("\n".join(lines[i:end]))
    return found

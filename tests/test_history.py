"""Past states rebuilt from the audit trail, delivery of changes, ambiguous rules and route details, on rows written by hand."""

import json
import random
from datetime import datetime, timedelta

from waypost import schemas
from waypost.operators import delivery, history, reports
from tests.helpers import T, broadcast_plans, call, days, deleted_df, hosts_df, path_row, paths_df, route_row, routes_df, rule

AUDIT = schemas.TABLES["audits"]


def trail(spark, rows):
    """Audit rows (resource, id, type, day, entity) in order."""
    made = [(i, "user", r, rid, kind, T + days(day), e if isinstance(e, str) else json.dumps(e)) for i, (r, rid, kind, day, e) in enumerate(rows, 1)]
    return spark.createDataFrame(made, AUDIT)


def route_image(path_id=1, name="R", route_json=None, active="2015-10-01T00:00", **more):
    return {"PATH_ID": path_id, "NAME": name, "ROUTE_JSON": route_json or rule(endpoint="http://a"), "ACTIVATE_AT": active, "USES_COMMON_FILTERS": False} | more


def test_routing_table_of_a_past_day(spark):
    path = {"URI": "/old", "HOST_IDS": [1, 2]}  # an image from before has_star and is_regex
    audits = trail(
        spark,
        [
            ("Path", 1, "create", 0, path),
            ("Path", 2, "create", 0, {"URI": "/p2", "HOST_IDS": [3], "HAS_STAR": True, "IS_REGEX": False}),
            ("Path", 3, "create", 0, {"URI": 3, "HOST_IDS": [3]}),
            ("Route", 1, "create", 1, route_image(name="R1", HOST_IDS=[2])),
            ("Route", 2, "create", 1, route_image(2, "R2", HOST_IDS=None, DISABLE_AT=None)),
            ("Route", 3, "create", 1, route_image(name="gone")),
            ("Route", 3, "delete", 2, ""),
            ("Route", 4, "create", 1, route_image(name="ended", DISABLE_AT="2015-10-12T00:00:00.5")),
            ("Route", 5, "create", 1, route_image(name="later", active="2016-01-01T00:00:00")),
            ("Route", 6, "create", 1, route_image(3, "bad path")),
            ("Route", 7, "create", 1, "{}}"),
            ("Route", 8, "create", 1, route_image(name="bad rule", route_json="{")),
            ("Route", 9, "create", 1, {"PATH_ID": 1}),
            ("Route", 1, "update", 9, route_image(name="R1 of later")),
        ],
    )
    made = history.routing_table_as_of(audits, hosts_df(spark), T + days(5))
    found = {r.route_id: (r.name, r.eskip) for r in made.rows.collect()}
    assert {i: n for i, (n, _) in found.items()} == {1: "R1", 2: "R2"}
    assert 'Path("/old")' in found[1][1] and "m[.]service[.]com" in found[1][1] and "other" not in found[1][1]
    assert "/p2" in found[2][1] and "other[.]service[.]com" in found[2][1]
    assert {(r.audit_id, r.reason) for r in made.quarantine.collect()} == {(3, "image"), (11, "image"), (12, "rule"), (13, "image")}


def test_change_delivery_equals_a_nested_loop(spark):
    draw = random.Random(3)
    start, end = datetime(2018, 5, 1), datetime(2018, 5, 2)
    micros = lambda: start + timedelta(microseconds=draw.choice([draw.randint(-50, 50), draw.randint(0, 86_400_000_000), 86_400_000_000 - draw.randint(-9, 9)]))
    times = [micros() for _ in range(40)]
    log, polls = [], set()
    for _ in range(120):
        cursor, ts = draw.choice([micros, lambda: draw.choice(times)])(), draw.choice([micros, lambda: draw.choice(times)])()
        log += [(ts, "GET", f"/updated-routes/{cursor.isoformat()}", 200, 5)] * draw.choice([1, 2])
        polls.add((cursor, ts))
    log += [(end, "GET", "/updated-routes/2018-04-01T00:00", 500, 5), (end, "POST", "/updated-routes/2018-04-01T00:00", 200, 5), (end, "GET", "/updated-routes/x", 200, 5)]
    routes = [route_row(i, 1, created=start - days(9), activate_at=t) for i, t in enumerate(times[:20])] + [route_row(99, 8, activate_at=start)]
    deleted = [(f"D{i}", t) for i, t in enumerate(times[20:])] * 2
    args = (spark.createDataFrame(log, schemas.TABLES["request_log"]), routes_df(spark, routes), paths_df(spark, [path_row(1)]), deleted_df(spark, deleted))
    found = sorted((r.name, r.changed_at, r.delivered_at, r.polls) for r in delivery.change_delivery(*args, start, end).collect())
    expected = []
    for name, t in {(f"R{i}", t) for i, t in enumerate(times[:20])} | set(deleted):
        if start <= t < end:
            carried = [ts for cursor, ts in polls if cursor < t < ts]
            expected.append((name, t, min(carried, default=None), len(carried)))
    assert found == sorted(expected)


def test_the_many_pieces_of_change_times_are_not_broadcast(spark, tmp_path):
    tables = {
        "log": spark.createDataFrame([(T + days(1), "GET", f"/updated-routes/{T.isoformat()}", 200, 5)], schemas.TABLES["request_log"]),
        "routes": routes_df(spark, [route_row(1, 1)]),
        "paths": paths_df(spark, [path_row(1)]),
        "deleted": deleted_df(spark, [("D", T)]),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}")
    made = delivery.change_delivery(*[spark.read.parquet(f"{tmp_path}/{name}") for name in tables])
    parts = broadcast_plans(made)
    assert parts and not [part for part in parts if "explode([0," in part or "explode(sequence" in part]


def test_ambiguous_routes(spark):
    a, b = call("method", ("GET", "string")), call("header", ("X", "string"), ("1", "string"))
    rows = [
        route_row(1, 1, route_json=rule([a, b], endpoint="http://a")),
        route_row(2, 1, route_json=rule([b, a, b], endpoint="http://b")),
        route_row(3, 1, route_json=rule([b, a]), host_ids=[2, 2, 77]),
        route_row(4, 1, route_json=rule([a])),
        route_row(5, 1, route_json="{"),
        route_row(6, 1, route_json=rule([a, b], endpoint=""), disable_at=T),
    ]
    found = reports.ambiguous_routes(routes_df(spark, rows), paths_df(spark, [path_row(1, host_ids=[1, 2, 2, 77])]), hosts_df(spark), T + days(1)).collect()
    assert sorted((r.host_id, r.routes, r.endpoints, r.first_route_id) for r in found) == [(1, 2, 2, 1), (2, 3, 3, 1)]
    assert {r.condition for r in found} == {'Path("/uri") && header("X","1") && method("GET")'}

import json
from datetime import datetime
from waypost.operators.feed import updated_routes
from waypost.sources import export
from tests.helpers import T, call, days, deleted_df, hosts_df, path_row, paths_df, route_row, routes_df, rule


def test_paths_lines_parse_back(spark):
    rows = [path_row(1, '/a"b\\ü', (3, 1, 3)), path_row(2, "/", (), has_star=True)]
    lines = [json.loads(r["line"]) for r in export.paths_json_lines(paths_df(spark, rows)).collect()]
    assert lines[0] == {
        "id": 1, "uri": '/a"b\\ü', "host_ids": [3, 1, 3], "has_star": False, "is_regex": False, "owned_by_team": "testteam",
        "created_by": "testuser", "created_at": "2015-10-10T10:10:10", "updated_at": "2015-10-10T10:10:10",
    }
    assert lines[1]["host_ids"] == []


def test_route_lines(spark):
    routes = routes_df(
        spark,
        [route_row(1, 1, "r", rule([call("method", ("GET", "string"))], [], None), description=None, host_ids=(1,)), route_row(2, 1, "bad", "[")],
    )
    c = export.routes_json_lines(routes, paths_df(spark, [path_row(1, host_ids=(3, 9, 1))]), hosts_df(spark))
    docs = [json.loads(r["line"]) for r in c.rows.collect()]
    assert len(docs) == 1 and [r["route_id"] for r in c.quarantine.collect()] == [2]
    d = docs[0]
    assert d["id"] == 1 and "description" not in d and "endpoint" not in d and "updated_at" not in d
    assert d["predicates"] == [{"name": "method", "args": [{"value": "GET", "type": "string"}]}] and d["filters"] == []
    assert d["hosts"] == [{"id": 1, "name": "service.com"}, {"id": 3, "name": "other.service.com"}]
    assert d["path"]["id"] == 1 and d["host_ids"] == [1]


def test_feed_lines_round_trip(spark):
    paths = paths_df(spark, [path_row(1, created=T - days(9))])
    routes = routes_df(spark, [route_row(1, 1, "r", created=T, activate_at=T)])
    feed = updated_routes(routes, paths, deleted_df(spark, [("gone", T)]), hosts_df(spark), T - days(1), T + days(1)).rows
    want = sorted((r["type"], r["name"], r["eskip"], r["timestamp"]) for r in feed.collect())
    got = []
    for r in export.feed_json_lines(feed).collect():
        d = json.loads(r["line"])
        assert set(d) == {"type", "name", "eskip", "timestamp"}
        got.append((d["type"], d["name"], d["eskip"], datetime.fromisoformat(d["timestamp"])))
    assert sorted(got) == want

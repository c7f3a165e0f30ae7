import json
from datetime import datetime

from waypost.sources import ingest

CREATE = "seq bigint, uid string, at timestamp_ntz, kind string, body string"
PATCH = "seq bigint, uid string, at timestamp_ntz, kind string, target_id bigint, body string"
AT = datetime(2018, 6, 1)


def creates(spark, bodies, kind="route"):
    return spark.createDataFrame([(i + 1, "u", AT, kind, b) for i, b in enumerate(bodies)], CREATE)


def test_route_requests_strict(spark):
    good = {"path_id": 1, "name": "n", "uses_common_filters": True}
    bodies = [
        json.dumps(good),
        json.dumps({**good, "activate_at": "2018-06-01T10:00", "disable_at": "2018-06-02T10:00:00.5", "host_ids": [], "other": {"x": 1}}),
        json.dumps({**good, "predicates": [{"name": "m", "args": [{"value": 1, "type": "number"}]}]}),
        json.dumps({**good, "host_ids": None}),
        json.dumps({**good, "activate_at": "2018-13-01T10:00:00"}),
        json.dumps({**good, "activate_at": "2018-06-01 10:00:00"}),
        json.dumps({"path_id": "1", "name": "n", "uses_common_filters": True}),
        json.dumps({"path_id": 1.5, "name": "n", "uses_common_filters": True}),
        json.dumps({"name": "n", "uses_common_filters": True}),
        '{"path_id": 1, "name": "n", "uses_common_filters": tru',
        json.dumps({**good, "description": None, "endpoint": None, "predicates": None}),
    ]
    out = ingest.ingest_routes(creates(spark, bodies))
    rows = {r["seq"]: r for r in out.rows.collect()}
    rejects = {r["seq"]: r["code"] for r in out.rejects.collect()}
    assert set(rows) == {1, 2, 11}
    assert set(rejects) == set(range(3, 11)) and set(rejects.values()) == {"UNMAR1"}
    assert rows[1]["predicates"] == [] and rows[1]["filters"] == [] and rows[1]["host_ids"] is None
    assert rows[2]["host_ids"] == [] and rows[2]["activate_at"] == datetime(2018, 6, 1, 10, 0)
    assert rows[2]["disable_at"] == datetime(2018, 6, 2, 10, 0, 0, 500000)
    assert rows[11]["description"] is None and rows[11]["endpoint"] is None


def test_exact_repeats_read_once(spark):
    body = json.dumps({"uri": "/a", "host_ids": [1]})
    df = spark.createDataFrame([(1, "u", AT, "path", body), (1, "u", AT, "path", body)], CREATE)
    assert ingest.ingest_paths(df).rows.count() == 1


def test_path_requests(spark):
    bodies = [
        json.dumps({"uri": "/a", "host_ids": [2, 1, 2]}),
        json.dumps({"uri": "/a", "host_ids": [], "owned_by_team": "t", "has_star": True, "is_regex": False}),
        json.dumps({"uri": "/a"}),
        json.dumps({"uri": "/a", "host_ids": None}),
        json.dumps({"uri": 5, "host_ids": [1]}),
        json.dumps({"uri": "/a", "host_ids": [1], "has_star": "yes"}),
    ]
    out = ingest.ingest_paths(creates(spark, bodies, "path"))
    rows = {r["seq"]: r for r in out.rows.collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["host_ids"] == [2, 1, 2] and rows[1]["has_star"] is None
    assert out.rejects.count() == 4


def test_patches(spark):
    bodies = [
        "{}",
        json.dumps({"description": "d", "uses_common_filters": False, "host_ids": [], "route": {"endpoint": "x"}}),
        json.dumps({"route": {"predicates": [{"name": "a", "args": []}]}}),
        json.dumps({"route": 3}),
        json.dumps({"uses_common_filters": "false"}),
    ]
    df = spark.createDataFrame([(i + 1, "u", AT, "route", 7, b) for i, b in enumerate(bodies)], PATCH)
    out = ingest.ingest_route_patches(df)
    rows = {r["seq"]: r for r in out.rows.collect()}
    assert set(rows) == {1, 2, 3}
    assert rows[1]["has_route"] is False and rows[1]["predicates"] is None
    assert rows[2]["has_route"] and rows[2]["predicates"] == [] and rows[2]["filters"] == [] and rows[2]["host_ids"] == []
    assert out.rejects.count() == 2
    pdf = spark.createDataFrame(
        [(1, "u", AT, "path", 1, "{}"), (2, "u", AT, "path", 1, '{"host_ids": [1], "owned_by_team": "t"}'), (3, "u", AT, "path", 1, '{"host_ids": "1"}')],
        PATCH,
    )
    pout = ingest.ingest_path_patches(pdf)
    assert {r["seq"] for r in pout.rows.collect()} == {1, 2}
    assert [r["seq"] for r in pout.rejects.collect()] == [3]


def test_text_after_the_value_is_refused(spark):
    good = json.dumps({"path_id": 1, "name": "n", "uses_common_filters": True})
    bodies = [good, f" {good}\n", f"{good} x", good + "}", good + "]", f"{good},{good}", f'{good},"end"]', "", None]
    out = ingest.ingest_routes(creates(spark, bodies))
    assert {r["seq"] for r in out.rows.collect()} == {1, 2}
    assert {(r["seq"], r["code"]) for r in out.rejects.collect()} == {(i, "UNMAR1") for i in range(3, 10)}

import json

import pytest

from waypost.operators import reports
from waypost.sources import catalog
from waypost.sources.hosts import list_hosts
from tests.helpers import T, call, days, deleted_df, hosts_df, path_row, paths_df, route_row, routes_df, rule


def test_read_table_refuses_missing_or_mistyped_columns(spark, tmp_path):
    loc = str(tmp_path)
    spark.createDataFrame([("a", "1")], "name string, value string").write.parquet(f"{loc}/host_entries.parquet")
    assert catalog.read_table(spark, loc, "host_entries").count() == 1
    spark.createDataFrame([("a",)], "name string").write.parquet(f"{loc}/apps.parquet")
    with pytest.raises(catalog.SchemaMismatch):
        catalog.read_table(spark, loc, "apps")
    spark.createDataFrame([("x", 1)], "name string, deleted_at bigint").write.parquet(f"{loc}/deleted_routes.parquet")
    with pytest.raises(catalog.SchemaMismatch):
        catalog.read_table(spark, loc, "deleted_routes")


def test_list_hosts_parsing(spark):
    entries = [
        ("a.com", "1"), ("b.com", "n/a"), ("c.com", "12a"), ("d.com", ""), ("e.com", " 7"), ("f.com", "3.0"),
        ("g.com", "0x1f"), ("h.com", "+5"), ("i.com", "-4"), ("B.com", "1"), ("j.com", "99999999999"), ("k.com", "007"),
    ]
    df = spark.createDataFrame(entries, "name string, value string")
    got = {r["host_id"]: r["name"] for r in list_hosts(df).collect()}
    assert got == {1: "B.com", -4: "i.com", 7: "k.com"}


def test_check_catalog(spark):
    paths = paths_df(spark, [path_row(1), path_row(1), path_row(2)])
    routes = routes_df(spark, [route_row(1, 1, "x"), route_row(2, 9, "x"), route_row(2, 2, "y")])
    deleted = deleted_df(spark, [])
    audits = spark.createDataFrame(
        [(1, "u", "Route", 1, "create", T, ""), (1, None, "Route", 1, "create", T, "")],
        "audit_id bigint, user_id string, resource string, resource_id bigint, audit_type string, timestamp timestamp_ntz, entity string",
    )
    got = {(r["table_name"], r["check"], r["value"]): r["rows"] for r in reports.check_catalog(paths, routes, deleted, audits).collect()}
    assert got == {
        ("paths", "duplicate_id", "1"): 2,
        ("routes", "duplicate_id", "2"): 2,
        ("audits", "duplicate_id", "1"): 2,
        ("routes", "duplicate_name", "x"): 2,
        ("routes", "missing_path", "2"): 1,
        ("audits", "null_user_id", "1"): 1,
    }


def test_upgrade_snapshot(spark):
    from waypost.jobs import upgrade_snapshot_rows

    old_paths = paths_df(spark, [path_row(1, created=T)]).drop("updated_at", "has_star", "is_regex")
    old_routes = routes_df(spark, [route_row(5, 1, created=T - days(1), host_ids=(1,))]).drop("updated_at", "host_ids")
    got = {(r["table_name"], r["id"]): r for r in upgrade_snapshot_rows(old_paths, old_routes).collect()}
    assert got[("paths", 1)]["updated_at"] == T and got[("paths", 1)]["has_star"] is False and got[("paths", 1)]["host_ids"] == [1, 2, 3]
    assert got[("routes", 5)]["updated_at"] == T - days(1) and got[("routes", 5)]["host_ids"] is None and got[("routes", 5)]["has_star"] is None


def test_revalidate_catalog_first_failure(spark):
    paths = paths_df(spark, [path_row(1, host_ids=(1, 2))])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "ok"),
            route_row(2, 9, "nopath"),
            route_row(3, 1, "bad", "{"),
            route_row(4, 1, "bad-name"),
            route_row(5, 1, "m", rule([call("method", ("FETCH", "string"))])),
            route_row(6, 1, "h", host_ids=(3,)),
            route_row(7, 1, "p", rule([call("")])),
            route_row(8, 1, "f", rule([], [call("")])),
        ],
    )
    got = {r["route_id"]: r["check"] for r in reports.revalidate_catalog(routes, paths).collect()}
    assert got == {2: "missing_path", 3: "unparsable", 4: "names", 5: "predicates", 6: "hosts", 7: "predicate_name", 8: "filter_name"}


def test_usage_reports(spark):
    paths = paths_df(spark, [path_row(1, team="t1"), path_row(2, team="t2")])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "a", rule([call("method", ("GET", "string")), call("method", ("PUT", "string"))], [call("f")], "x")),
            route_row(2, 2, "b", rule([call("method", ("GET", "string"))], [], "")),
            route_row(3, 2, "c", rule([], [], None)),
            route_row(4, 1, "d", "{"),
            route_row(5, 1, "e", rule([], [], "x"), disable_at=T - days(1)),
        ],
    )
    ep = {r["endpoint"]: (r["active_routes"], r["teams"]) for r in reports.endpoint_usage(routes, paths, T).collect()}
    assert ep == {"x": (1, 1), "<shunt>": (2, 1)}
    calls = {(r["kind"], r["call_name"]): (r["routes"], r["calls"]) for r in reports.rule_call_usage(routes).collect()}
    assert calls == {("predicate", "method"): (2, 3), ("filter", "f"): (1, 1)}


def test_host_routing_tables(spark):
    paths = paths_df(spark, [path_row(1, host_ids=(1, 2, 9))])
    routes = routes_df(spark, [route_row(1, 1, "a"), route_row(2, 1, "b", host_ids=(2, 2)), route_row(3, 1, "c", "{")])
    out = reports.host_routing_tables(routes, paths, hosts_df(spark), T)
    got = sorted((r["host_id"], r["route_id"]) for r in out.rows.collect())
    assert got == [(1, 1), (2, 1), (2, 2)]
    assert [r["route_id"] for r in out.quarantine.collect()] == [3]
    per_host = {r["host_id"]: r["active_routes"] for r in reports.routes_per_host(routes, paths, hosts_df(spark), T).collect()}
    assert per_host == {1: 2, 2: 3, 3: 0}
    assert json.loads(json.dumps(got))


def test_one_file_without_a_column_fails_the_load(spark, data_dir, tmp_path):
    good = f"{data_dir}/sf0.001"
    for name in catalog.CATALOG_TABLES:
        catalog.read_table(spark, good, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    counts = {r.table_name: r.rows for r in catalog.load_catalog(spark, str(tmp_path)).collect()}
    assert counts == {r.table_name: r.rows for r in catalog.load_catalog(spark, good).collect()}
    spark.createDataFrame([("extra",)], "name string").write.mode("append").parquet(f"{tmp_path}/host_entries.parquet")
    with pytest.raises(catalog.SchemaMismatch, match="missing column value"):
        catalog.load_catalog(spark, str(tmp_path))

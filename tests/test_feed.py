from pyspark.sql import functions as F

from waypost.operators import feed, snapshot
from tests.helpers import T, days, deleted_df, hosts_df, path_row, paths_df, route_row, routes_df


def test_active_routes_strict_times_and_hosts(spark):
    paths = paths_df(spark, [path_row(1, "/a", (1, 2, 3))])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "R1"),
            route_row(2, 1, "R2", activate_at=T + days(1)),
            route_row(3, 1, "R3", disable_at=T - days(1)),
            route_row(5, 1, "R5", host_ids=(1,)),
            route_row(6, 1, "at_activation", activate_at=T),
            route_row(7, 1, "at_disable", disable_at=T),
            route_row(8, 99, "no_path"),
        ],
    )
    rows = {r["route_id"]: r for r in snapshot.active_routes(routes, paths, T).collect()}
    assert set(rows) == {1, 5}
    assert rows[5]["host_ids"] == [1]
    assert rows[1]["host_ids"] == [1, 2, 3]


def test_changed_routes_types(spark):
    now, since = T + days(5), T - days(1)
    paths = paths_df(spark, [path_row(1, "/a", created=T - days(10)), path_row(2, "/b", created=T - days(10))])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "R1", created=T - days(3), activate_at=T - days(3), updated=T + days(1)),
            route_row(2, 1, "R2", created=T - days(2), activate_at=T - days(2)),
            route_row(3, 1, "R3", created=T, activate_at=T),
            route_row(4, 2, "R4", created=T, activate_at=T + days(1)),
            route_row(5, 1, "old_disabled", created=T - days(9), activate_at=T - days(9), disable_at=T),
        ],
    )
    deleted = deleted_df(spark, [("gone", T - days(2)), ("R3", T), ("R3", T)])
    got = {(r["type"], r["name"], r["timestamp"]) for r in feed.changed_routes(routes, paths, deleted, since, now).collect()}
    rows = feed.changed_routes(routes, paths, deleted, since, now).collect()
    assert ("update", "R1", T + days(1)) in got
    assert ("create", "R3", T) in got
    assert ("activate", "R4", T + days(1)) in got
    assert sum(1 for r in rows if r["type"] == "delete" and r["name"] == "R3") == 2
    assert not any(r["name"] in ("R2", "gone", "old_disabled") for r in rows)


def test_patched_path_marks_routes_updated(spark):
    paths = paths_df(spark, [path_row(1, "/a", created=T - days(5), updated=T + days(1))])
    routes = routes_df(spark, [route_row(1, 1, "R1", created=T - days(3), activate_at=T - days(3))])
    rows = feed.changed_routes(routes, paths, deleted_df(spark, []), T - days(1), T + days(5)).collect()
    assert [(r["type"], r["timestamp"]) for r in rows] == [("update", T + days(1))]


def test_updated_routes_compiles_live_rows_and_blanks_deletes(spark):
    paths = paths_df(spark, [path_row(1, "/a", (1,))])
    routes = routes_df(spark, [route_row(1, 1, "R1", created=T, activate_at=T), route_row(2, 1, "bad", "{", created=T, activate_at=T)])
    deleted = deleted_df(spark, [("R0", T)])
    out = feed.updated_routes(routes, paths, deleted, hosts_df(spark), T - days(1), T + days(1))
    rows = {r["name"]: r for r in out.rows.collect()}
    assert set(rows) == {"R1", "R0"}
    assert rows["R0"]["eskip"] == "" and rows["R0"]["route_id"] is None
    assert rows["R1"]["eskip"].startswith('R1: Path("/a") && Host(/^(service[.]com)$/) && method("GET")')
    assert [r["route_id"] for r in out.quarantine.collect()] == [2]


def test_last_update_and_empty_catalog(spark):
    paths = paths_df(spark, [path_row(1, updated=T + days(2))])
    routes = routes_df(spark, [route_row(1, 1, updated=T + days(1))])
    deleted = deleted_df(spark, [("x", T + days(3))])
    assert feed.last_update(routes, paths, deleted).collect()[0][0] == T + days(3)
    empty = feed.last_update(routes.limit(0), paths.limit(0), deleted.limit(0)).collect()
    assert len(empty) == 1 and empty[0][0] is None


def test_current_routes_paging_and_refusal(spark):
    import pytest

    paths = paths_df(spark, [path_row(1)])
    routes = routes_df(spark, [route_row(i, 1, f"R{i}", "{" if i == 2 else None) for i in range(1, 6)])
    deleted = deleted_df(spark, [])
    page = snapshot.current_routes(routes, paths, deleted, hosts_df(spark), now=T, limit=2, offset=1)
    assert [r["route_id"] for r in page.rows.orderBy("route_id").collect()] == [3]
    assert [r["route_id"] for r in page.quarantine.collect()] == [2]
    with pytest.raises(snapshot.CatalogRequestError) as e:
        snapshot.current_routes(routes, paths, deleted, hosts_df(spark), limit=2, offset=1)
    assert e.value.code == "CRT"
    all_rows = snapshot.current_routes(routes, paths, deleted, hosts_df(spark), now=T).rows
    assert all_rows.where(F.col("type") != "create").count() == 0
    assert all_rows.count() == 4


def test_pages_partition_the_table(spark):
    routes = routes_df(spark, [route_row(i, 1) for i in (5, 1, 9, 3, 7, 2, 8)])
    seen = []
    for off in range(0, 7, 3):
        seen += [r["route_id"] for r in snapshot.page_routes(routes, 3, off).collect()]
    assert seen == sorted(seen) == [1, 2, 3, 5, 7, 8, 9]
    assert snapshot.page_routes(routes, None, 4).count() == 7

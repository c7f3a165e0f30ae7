from datetime import datetime

from pyspark.sql import functions as F

from waypost.operators import routing_table
from waypost.operators.feed import updated_routes
from tests.helpers import T, days, deleted_df, hosts_df, path_row, paths_df, route_row, routes_df

FEED = "tick int, type string, name string, eskip string, timestamp timestamp_ntz, route_id bigint"


def table(spark, rows):
    return spark.createDataFrame(rows, "name string, eskip string")


def as_dict(df):
    return {r["name"]: r["eskip"] for r in df.collect()}


def test_polls_all_at_once_equal_one_by_one(spark):
    start = table(spark, [("a", "a0"), ("b", "b0"), ("c", "c0")])
    polls = spark.createDataFrame(
        [
            (1, "delete", "a", "", T, None), (1, "create", "d", "d1", T, 4), (1, "update", "b", "b1", T, 2),
            (2, "delete", "d", "", T, None), (2, "create", "d", "d2", T, 5), (2, "create", "d", "d2old", T, 3),
            (3, "delete", "c", "", T, None), (3, "delete", "b", "", T, None), (3, "update", "b", "b3", T, 2),
        ],
        FEED,
    )
    at_once = as_dict(routing_table.apply_polls(start, polls))
    step = start
    for t in (1, 2, 3):
        step = routing_table.apply_poll(step, polls.where(F.col("tick") == t).drop("tick"))
        step = spark.createDataFrame(step.collect(), "name string, eskip string")
    assert at_once == as_dict(step) == {"b": "b3", "d": "d2"}
    again = routing_table.apply_poll(step, polls.where(F.col("tick") == 3).drop("tick"))
    assert as_dict(again) == as_dict(step)


def test_daily_ticks_overlap_by_a_microsecond():
    ticks = routing_table.daily_ticks(datetime(2018, 5, 1), 3)
    assert [t[0] for t in ticks] == [1, 2, 3]
    assert ticks[1][1] == ticks[0][2] - routing_table.ONE_MICROSECOND


def test_feed_for_ticks_equals_feed_per_tick(spark):
    paths = paths_df(spark, [path_row(1, created=T - days(30))])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "a", created=T - days(20), activate_at=T + days(1)),
            route_row(2, 1, "b", created=T + days(2), activate_at=T + days(2)),
            route_row(3, 1, "c", created=T - days(20), activate_at=T - days(20), updated=T + days(3)),
            route_row(4, 1, "d", created=T - days(40), activate_at=T - days(40)),
        ],
    )
    deleted = deleted_df(spark, [("x", T + days(1) + days(0.5)), ("y", T - days(5))])
    hosts = hosts_df(spark)
    ticks = routing_table.daily_ticks(T, 4)
    multi = routing_table.feed_for_ticks(routes, paths, deleted, hosts, ticks).rows
    got = sorted((r["tick"], r["type"], r["name"], r["eskip"]) for r in multi.collect())
    want = []
    for i, since, now in ticks:
        for r in updated_routes(routes, paths, deleted, hosts, since, now).rows.collect():
            want.append((i, r["type"], r["name"], r["eskip"]))
    assert got == sorted(want)


def test_streams_equal_batch(spark, tmp_path):
    from waypost.streaming.route_changes import run_route_change_stream, run_routing_table_stream

    paths = paths_df(spark, [path_row(1, created=T - days(30))])
    routes = routes_df(
        spark,
        [
            route_row(1, 1, "a", created=T - days(20), activate_at=T + days(1)),
            route_row(2, 1, "b", created=T + days(2), activate_at=T + days(2)),
            route_row(3, 1, "c", created=T - days(20), activate_at=T - days(20), updated=T + days(3)),
        ],
    )
    deleted = deleted_df(spark, [("c", T + days(1))])
    cat = str(tmp_path / "catalog")
    routes.write.parquet(f"{cat}/routes.parquet")
    paths.write.parquet(f"{cat}/paths.parquet")
    deleted.write.parquet(f"{cat}/deleted_routes.parquet")
    spark.createDataFrame([("service.com", "1")], "name string, value string").write.parquet(f"{cat}/host_entries.parquet")
    from waypost.sources.hosts import list_hosts

    hosts = list_hosts(spark.read.parquet(f"{cat}/host_entries.parquet"))
    streamed = run_route_change_stream(spark, cat, start=T, days=5, work=str(tmp_path / "w1"))
    batch = routing_table.route_changes_for_days(routes, paths, deleted, hosts, start=T, days=5)
    def key(r):
        return (r["tick_now"], r["type"], r["name"], r["eskip"])

    assert sorted(map(key, streamed.collect())) == sorted(map(key, batch.collect()))
    table_stream = run_routing_table_stream(spark, cat, start=T, days=5, work=str(tmp_path / "w2"))
    assert as_dict(table_stream) == as_dict(routing_table.apply_changes(routes, paths, deleted, hosts, start=T, days=5))

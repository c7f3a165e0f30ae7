"""Jobs store all their outputs, and the stored tables agree with each other."""

import os

import pytest
from pyspark.sql import functions as F

from waypost import jobs
from waypost.operators import reports, routing_table, snapshot
from waypost.sources import catalog, ingest


@pytest.fixture(scope="module")
def location(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_rows(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture
def folder(monkeypatch, tmp_path):
    """Where the jobs of a test write."""
    monkeypatch.setattr("waypost.outputs.new_folder", lambda spark, job: str(tmp_path / job))
    return tmp_path


def test_route_creates_store_verdicts_next_table_and_audits(spark, location, folder):
    verdicts = jobs.submit_route_creates_job(spark, location)
    read = lambda name: spark.read.parquet(str(folder / "submit_route_creates" / name))
    accepted = verdicts.where("code is null").count()
    assert accepted > 0
    stored = catalog.read_table(spark, location, "routes")
    new = read("routes").join(stored, "route_id", "left_anti")
    assert new.count() == accepted and read("routes").count() == stored.count() + accepted
    audits = read("audits_appended")
    assert audits.where("resource = 'Route' and audit_type = 'create'").count() == audits.count() == accepted
    assert audits.join(new, audits.resource_id == new.route_id).count() == accepted
    first = catalog.read_table(spark, location, "audits").agg(F.max("audit_id")).first()[0]
    assert sorted(r[0] for r in audits.select("audit_id").collect()) == list(range(first + 1, first + accepted + 1))
    requests = catalog.read_table(spark, location, "create_requests")
    assert read("rejects").count() == ingest.ingest_routes(requests).rejects.count()


def test_route_deletes_move_rows_to_the_tombstones(spark, location, folder):
    verdicts = jobs.submit_route_deletes_job(spark, location)
    read = lambda name: spark.read.parquet(str(folder / "submit_route_deletes" / name))
    gone = verdicts.where("code is null").count()
    before = {t: catalog.read_table(spark, location, t).count() for t in ("routes", "deleted_routes")}
    assert read("routes").count() == before["routes"] - gone
    assert read("deleted_routes").count() == before["deleted_routes"] + gone
    assert read("audits_appended").count() == gone


def test_snapshot_rows_and_quarantine_cover_the_active_routes(spark, location, folder):
    rows = jobs.current_routes_job(spark, location)
    routes, paths = (catalog.read_table(spark, location, t) for t in ("routes", "paths"))
    quarantine = spark.read.parquet(str(folder / "current_routes" / "quarantine"))
    assert rows.count() + quarantine.count() == snapshot.active_routes(routes, paths).count()
    assert spark.read.parquet(str(folder / "current_routes" / "header")).count() == 1


def test_exported_lines_are_read_back_whole(spark, location, folder):
    lines = jobs.export_paths_json_job(spark, location)
    assert lines.columns == ["line"]
    ids = lines.select(F.get_json_object("line", "$.id").cast("bigint").alias("path_id"))
    same_rows(ids, catalog.read_table(spark, location, "paths").select("path_id"))


def test_host_tables_hold_each_host_in_its_own_folder(spark, location, folder):
    tables = {t: catalog.read_table(spark, location, t) for t in ("routes", "paths", "host_entries")}
    made = reports.host_routing_tables(tables["routes"], tables["paths"], jobs.list_hosts_job(spark, location)).rows
    stored = jobs.host_routing_tables_job(spark, location)
    same_rows(stored, made)
    host = stored.first()["host_id"]
    one = spark.read.parquet(str(folder / "host_routing_tables" / "hosts" / f"host_id={host}"))
    assert one.count() == made.where(F.col("host_id") == host).count()


def test_versions_by_poll_end_with_the_table_of_all_polls(spark, folder):
    table = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, eskip string")
    columns = "tick int, type string, name string, eskip string, route_id bigint"
    polls = spark.createDataFrame(
        [(1, "create", "c", "3", 3), (1, "delete", "a", "", None), (3, "create", "a", "4", 4), (3, "delete", "c", "", None)], columns
    )
    last = routing_table.write_versions(table, polls, str(folder / "v"))
    same_rows(last, routing_table.apply_polls(table, polls))
    first = spark.read.parquet(str(folder / "v" / "versions" / "version=1"))
    assert sorted(map(tuple, first.collect())) == [("b", "2"), ("c", "3")]
    same_rows(routing_table.write_versions(table, polls.limit(0), str(folder / "none")), table)


def test_a_further_version_shuffles_nothing(spark, folder):
    context, stages = spark.sparkContext, []
    table = spark.createDataFrame([("a", "1"), ("b", "2")], "name string, eskip string")
    for n in (2, 6):
        polls = spark.createDataFrame([(i, "create", "c", str(i), i) for i in range(1, n + 1)], "tick int, type string, name string, eskip string, route_id bigint")
        context.setJobGroup(f"versions-{n}", "versions of a routing table")
        routing_table.write_versions(table, polls, str(folder / f"polls-{n}"))
        context.setLocalProperty("spark.jobGroup.id", None)
        tracker = context.statusTracker()
        stages.append(sum(len(tracker.getJobInfo(job).stageIds) for job in tracker.getJobIdsForGroup(f"versions-{n}")))
    assert stages[1] - stages[0] == 4

"""Runnable jobs: each takes a session and a catalog location and returns a DataFrame.

A location is a folder holding one Parquet table per name (paths.parquet,
routes.parquet, ...).  Parameters take their documented defaults; call the
operator functions directly for other values.  Jobs with several outputs (quarantined
rules, rejected bodies, next tables, audit rows) write all of them to a new
folder, see outputs.py, and return their main result as stored there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from waypost import outputs
from waypost.operators import collisions, delivery, feed, history, joins, metrics, misreads, policy, reports, search, snapshot, trail, validate, views
from waypost.plans import submit, undo
from waypost.settings import DEFAULT_SETTINGS
from waypost.sources import catalog, export, ingest
from waypost.sources.hosts import list_hosts


class _Tables:
    """Lazy typed scans of one catalog location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return catalog.read_table(self.spark, self.location, name)

    @property
    def hosts(self) -> DataFrame:
        return list_hosts(self.host_entries)

    @property
    def callers(self) -> DataFrame:
        return policy.callers(self.principals, self.memberships, self.apps, DEFAULT_SETTINGS)


def _stored_rows(spark: SparkSession, job: str, result: ingest.Ingested | snapshot.Compiled) -> DataFrame:
    """Write a result's rows and the ones it refused; return the rows."""
    refused = {"rejects": result.rejects} if isinstance(result, ingest.Ingested) else {"quarantine": result.quarantine}
    return outputs.store(outputs.new_folder(spark, job), rows=result.rows, **refused)["rows"]


def _stored_lines(spark: SparkSession, job: str, lines: DataFrame, quarantine: DataFrame | None = None) -> DataFrame:
    """Write lines as text files, and quarantined rows as a table; return the lines."""
    folder = outputs.new_folder(spark, job)
    export.write_lines(lines, f"{folder}/lines")
    if quarantine is not None:
        outputs.store(folder, quarantine=quarantine)
    return spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")


def _stored_verdicts(spark: SparkSession, job: str, applied: submit.Applied) -> DataFrame:
    """Write a batch's verdicts, next tables, audit rows and rejects; return the verdicts."""
    return submit.write_applied(applied, outputs.new_folder(spark, job))["verdicts"]


# --- scans and sources -----------------------------------------------------


def load_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.load_catalog(spark, location)


def list_hosts_job(spark: SparkSession, location: str) -> DataFrame:
    return _Tables(spark, location).hosts


def audit_log_job(spark: SparkSession, location: str) -> DataFrame:
    return catalog.audit_log(_Tables(spark, location).audits)


def upgrade_snapshot_job(spark: SparkSession, location: str) -> DataFrame:
    """Upgrade paths and routes given as an older export; see upgrade_snapshot_rows."""
    t = _Tables(spark, location)
    return upgrade_snapshot_rows(t.paths, t.routes)


def upgrade_snapshot_rows(old_paths: DataFrame, old_routes: DataFrame) -> DataFrame:
    """The upgraded tables as one row per path and route with the backfilled columns."""
    p, r = catalog.upgrade_snapshot(old_paths, old_routes)
    return p.select(
        F.lit("paths").alias("table_name"), F.col("path_id").alias("id"), "updated_at", "has_star", "is_regex", "host_ids"
    ).unionByName(
        r.select(
            F.lit("routes").alias("table_name"),
            F.col("route_id").alias("id"),
            "updated_at",
            F.lit(None).cast("boolean").alias("has_star"),
            F.lit(None).cast("boolean").alias("is_regex"),
            "host_ids",
        )
    )


def ingest_routes_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "ingest_routes", ingest.ingest_routes(_Tables(spark, location).create_requests))


def ingest_paths_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "ingest_paths", ingest.ingest_paths(_Tables(spark, location).create_requests))


def ingest_route_patches_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "ingest_route_patches", ingest.ingest_route_patches(_Tables(spark, location).patch_requests))


def ingest_path_patches_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "ingest_path_patches", ingest.ingest_path_patches(_Tables(spark, location).patch_requests))


def export_routes_json_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    made = export.routes_json_lines(t.routes, t.paths, t.hosts)
    return _stored_lines(spark, "export_routes", made.rows, made.quarantine)


def export_paths_json_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_lines(spark, "export_paths", export.paths_json_lines(_Tables(spark, location).paths))


def export_feed_json_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    made = feed.updated_routes(t.routes, t.paths, t.deleted_routes, t.hosts)
    return _stored_lines(spark, "export_feed", export.feed_json_lines(made.rows), made.quarantine)


# --- snapshot and feed -----------------------------------------------------


def current_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    snap = snapshot.current_routes(t.routes, t.paths, t.deleted_routes, t.hosts)
    return snapshot.write_snapshot(snap, outputs.new_folder(spark, "current_routes"))["rows"]


def compile_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return _stored_rows(spark, "compile_routes", snapshot.compile_routes(t.routes, t.paths, t.hosts))


def active_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return snapshot.active_routes(t.routes, t.paths)


def routes_with_paths_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return snapshot.routes_with_paths(t.routes, t.paths)


def page_routes_job(spark: SparkSession, location: str) -> DataFrame:
    return snapshot.page_routes(_Tables(spark, location).routes)


def live_and_deleted_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return feed.live_and_deleted(t.routes, t.paths, t.deleted_routes)


def changed_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return feed.changed_routes(t.routes, t.paths, t.deleted_routes)


def updated_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return _stored_rows(spark, "updated_routes", feed.updated_routes(t.routes, t.paths, t.deleted_routes, t.hosts))


def last_update_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return feed.last_update(t.routes, t.paths, t.deleted_routes)


# --- search and joins --------------------------------------------------------


def search_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return search.search_routes(t.routes, t.paths)


def list_paths_job(spark: SparkSession, location: str) -> DataFrame:
    return search.list_paths(_Tables(spark, location).paths)


def get_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    ids = t.patch_requests.where(F.col("kind") == "route").select(F.col("target_id").alias("route_id"))
    return joins.get_routes(t.routes, ids)


def get_paths_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    ids = (
        t.patch_requests.where(F.col("kind") == "path")
        .select(F.col("target_id").alias("path_id"))
        .unionByName(t.delete_requests.where(F.col("kind") == "path").select(F.col("target_id").alias("path_id")))
    )
    return joins.get_paths(t.paths, ids)


def paths_of_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    ids = t.delete_requests.where(F.col("kind") == "route").select(F.col("target_id").alias("route_id"))
    return joins.paths_of_routes(t.routes, t.paths, ids)


def embed_path_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return joins.embed_path(t.routes, t.paths)


def embed_hosts_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return joins.embed_hosts(t.routes, t.paths, t.hosts)


def route_view_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "route_view", views.route_view(_Tables(spark, location).routes))


def taken_names_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return joins.taken_names(ingest.ingest_routes(t.create_requests).rows, t.routes)


def paths_in_use_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return joins.paths_in_use(t.paths, t.routes)


def deletable_paths_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return joins.deletable_paths(t.paths, t.routes)


# --- collisions ---------------------------------------------------------------


def path_collisions_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return collisions.path_collisions(ingest.ingest_paths(t.create_requests).rows, t.paths)


def catalog_collisions_job(spark: SparkSession, location: str) -> DataFrame:
    return collisions.catalog_collisions(_Tables(spark, location).paths)


def path_patch_collisions_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return collisions.path_patch_collisions(ingest.ingest_path_patches(t.patch_requests).rows, t.paths)


def stranded_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return collisions.stranded_routes(ingest.ingest_path_patches(t.patch_requests).rows, t.routes)


# --- validation and policy ---------------------------------------------------


def check_route_names_job(spark: SparkSession, location: str) -> DataFrame:
    return validate.check_route_names(ingest.ingest_routes(_Tables(spark, location).create_requests).rows)


def check_predicates_job(spark: SparkSession, location: str) -> DataFrame:
    return validate.check_predicates(ingest.ingest_routes(_Tables(spark, location).create_requests).rows)


def check_route_hosts_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return validate.check_route_hosts(ingest.ingest_routes(t.create_requests).rows, t.paths)


def validate_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return validate.validate_routes(
        ingest.ingest_routes(t.create_requests).rows, ingest.ingest_route_patches(t.patch_requests).rows, t.routes, t.paths
    )


def validate_paths_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return validate.validate_paths(ingest.ingest_paths(t.create_requests).rows, t.callers)


def validate_path_patches_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return validate.validate_path_patches(ingest.ingest_path_patches(t.patch_requests).rows, t.paths, t.routes)


def resolve_teams_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return policy.resolve_teams(t.principals, t.memberships, t.apps)


def authorize_commands_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return policy.authorize_commands(t.create_requests, t.patch_requests, t.delete_requests, t.paths, t.routes, t.callers)


# --- batch changes ------------------------------------------------------------


def submit_route_creates_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_route_creates(t.routes, t.paths, t.audits, t.create_requests, t.callers)
    return _stored_verdicts(spark, "submit_route_creates", applied)


def submit_path_creates_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_path_creates(t.paths, t.audits, t.create_requests, t.callers)
    return _stored_verdicts(spark, "submit_path_creates", applied)


def submit_route_patches_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_route_patches(t.routes, t.paths, t.audits, t.patch_requests, t.callers)
    return _stored_verdicts(spark, "submit_route_patches", applied)


def submit_route_deletes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_route_deletes(t.routes, t.paths, t.deleted_routes, t.audits, t.delete_requests, t.callers)
    return _stored_verdicts(spark, "submit_route_deletes", applied)


def submit_path_deletes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_path_deletes(t.paths, t.routes, t.audits, t.delete_requests, t.callers)
    return _stored_verdicts(spark, "submit_path_deletes", applied)


def submit_bulk_route_deletes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    applied = submit.submit_bulk_route_deletes(t.routes, t.paths, t.deleted_routes, t.audits, t.delete_requests, t.callers)
    return _stored_verdicts(spark, "submit_bulk_route_deletes", applied)


# --- metrics ------------------------------------------------------------------


def request_latency_stats_job(spark: SparkSession, location: str) -> DataFrame:
    return metrics.request_latency_stats(_Tables(spark, location).request_log)


def request_rates_job(spark: SparkSession, location: str) -> DataFrame:
    return metrics.request_rates(_Tables(spark, location).request_log)


def recent_latency_job(spark: SparkSession, location: str) -> DataFrame:
    return metrics.recent_latency(_Tables(spark, location).request_log)


def approx_latency_percentiles_job(spark: SparkSession, location: str) -> DataFrame:
    return metrics.approx_latency_percentiles(_Tables(spark, location).request_log)


# --- reports ------------------------------------------------------------------


def revalidate_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.revalidate_catalog(t.routes, t.paths)


def unknown_host_refs_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.unknown_host_refs(t.paths, t.routes, t.hosts)


def name_reuse_report_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.name_reuse_report(t.routes, t.deleted_routes)


def expired_routes_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.expired_routes(_Tables(spark, location).routes)


def pending_activations_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.pending_activations(_Tables(spark, location).routes)


def team_catalog_summary_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.team_catalog_summary(t.paths, t.routes)


def routes_per_host_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.routes_per_host(t.routes, t.paths, t.hosts)


def host_routing_tables_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    made = reports.host_routing_tables(t.routes, t.paths, t.hosts)
    folder = outputs.new_folder(spark, "host_routing_tables")
    outputs.store(folder, quarantine=made.quarantine)
    return reports.write_host_routing_tables(made.rows, f"{folder}/hosts")


def endpoint_usage_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.endpoint_usage(t.routes, t.paths)


def rule_call_usage_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.rule_call_usage(_Tables(spark, location).routes)


def audit_as_of_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.audit_as_of(_Tables(spark, location).audits)


def audit_activity_job(spark: SparkSession, location: str) -> DataFrame:
    return reports.audit_activity(_Tables(spark, location).audits)


def check_catalog_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.check_catalog(t.paths, t.routes, t.deleted_routes, t.audits)




def submit_path_patches_job(spark: SparkSession, location: str) -> DataFrame:
    from waypost.plans.path_patches import submit_path_patches

    t = _Tables(spark, location)
    applied = submit_path_patches(t.paths, t.routes, t.audits, t.patch_requests, t.callers)
    return _stored_verdicts(spark, "submit_path_patches", applied)


def apply_changes_job(spark: SparkSession, location: str) -> DataFrame:
    from waypost.operators import routing_table

    t = _Tables(spark, location)
    table, polls = routing_table.start_and_polls(t.routes, t.paths, t.deleted_routes, t.hosts)
    return routing_table.write_versions(table, polls, outputs.new_folder(spark, "apply_changes"))


def snapshot_drift_job(spark: SparkSession, location: str) -> DataFrame:
    from waypost.operators import routing_table

    t = _Tables(spark, location)
    return routing_table.snapshot_drift(t.routes, t.paths, t.deleted_routes, t.hosts)


def stream_route_changes_job(spark: SparkSession, location: str) -> DataFrame:
    """The daily polls after 2018-05-01 run as a stream; rows tagged with tick_now."""
    from waypost.streaming.route_changes import run_route_change_stream

    return run_route_change_stream(spark, location)


def stream_routing_table_job(spark: SparkSession, location: str) -> DataFrame:
    """The routing table kept current by the daily polls, run as a stream."""
    from waypost.streaming.route_changes import run_routing_table_stream

    return run_routing_table_stream(spark, location)


def audit_entries_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    entries = submit.audit_entries(
        t.routes, t.paths, t.deleted_routes, t.audits, t.create_requests, t.patch_requests, t.delete_requests, t.callers
    )
    return outputs.store(outputs.new_folder(spark, "audit_entries"), audits_appended=entries)["audits_appended"]


def route_text_sizes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.route_text_sizes(t.routes, t.paths, t.hosts)


def change_delivery_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return delivery.change_delivery(t.request_log, t.routes, t.paths, t.deleted_routes)


def routing_table_as_of_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return _stored_rows(spark, "routing_table_as_of", history.routing_table_as_of(t.audits, t.hosts))


def recover_deleted_routes_job(spark: SparkSession, location: str) -> DataFrame:
    """The state of every lost route; the rows to restore are stored beside it as a table named routes."""
    t = _Tables(spark, location)
    report, restored = history.recover_deleted_routes(t.audits, t.routes, t.paths)
    return outputs.store(outputs.new_folder(spark, "recover_deleted_routes"), report=report, routes=restored)["report"]


def ambiguous_routes_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return reports.ambiguous_routes(t.routes, t.paths, t.hosts)


def route_details_job(spark: SparkSession, location: str) -> DataFrame:
    """Details of all routes that patch and delete commands name."""
    t = _Tables(spark, location)
    named = [df.where("kind = 'route'").select(F.col("target_id").alias("route_id")) for df in (t.patch_requests, t.delete_requests)]
    return _stored_rows(spark, "route_details", views.route_details(t.routes, t.paths, t.hosts, named[0].union(named[1])))


def change_history_job(spark: SparkSession, location: str) -> DataFrame:
    return _stored_rows(spark, "change_history", trail.change_history(_Tables(spark, location).audits))


def reconcile_audits_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return _stored_rows(spark, "reconcile_audits", trail.reconcile_audits(t.audits, t.routes, t.paths))


def undo_changes_job(spark: SparkSession, location: str) -> DataFrame:
    """What became of each changed route and path; the next tables are stored beside it."""
    t = _Tables(spark, location)
    undone = undo.undo_changes(t.audits, t.routes, t.paths, t.deleted_routes)
    return undo.write_undone(undone, outputs.new_folder(spark, "undo_changes"))["report"]


def misread_rules_job(spark: SparkSession, location: str) -> DataFrame:
    t = _Tables(spark, location)
    return _stored_rows(spark, "misread_rules", misreads.misread_rules(t.routes, t.paths))

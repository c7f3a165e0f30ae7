"""Teams, scopes and the ownership matrix, applied to tables of commands.

This is a policy check on data, not a security boundary: principals arrive
as a table.  Team resolution is a join with the application registry and a
least-position aggregate over official memberships (a partial aggregate, so
a member of many teams is no harder than any other).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.settings import DEFAULT_SETTINGS, CatalogSettings

TNF, PNF, RNF, ITE, AUTH1, AUTH4, UNMAR1 = "TNF", "PNF", "RNF", "ITE", "AUTH1", "AUTH4", "UNMAR1"
SERVICE_REALM = "/services"
SERVICE_PREFIX = "stups_"


def resolve_teams(principals: DataFrame, memberships: DataFrame, apps: DataFrame) -> DataFrame:
    """uid, realm, team and TNF when no team is found.

    Services: the uid without one leading 'stups_' names the application,
    whose team_id, else owner, is the team.  Others: the official team with
    the least position.
    """
    official = (
        memberships.where(F.col("team_type") == "official")
        .groupBy("uid")
        .agg(F.min(F.struct("position", "team")).alias("_m"))
        .select("uid", F.col("_m.team").alias("member_team"))
    )
    app_team = apps.select(F.col("app").alias("_app"), F.coalesce("team_id", "owner").alias("app_team"))
    p = principals.select("uid", "realm").withColumn(
        "_app", F.when(F.col("realm") == SERVICE_REALM, F.regexp_replace("uid", "^" + SERVICE_PREFIX, ""))
    )
    j = p.join(app_team, "_app", "left").join(official, "uid", "left")
    team = F.when(F.col("realm") == SERVICE_REALM, F.col("app_team")).otherwise(F.col("member_team"))
    return j.select("uid", "realm", team.alias("team"), F.when(team.isNull(), F.lit(TNF)).alias("code"))


def _has(scopes: Column, wanted: tuple[str, ...]) -> Column:
    if not wanted:
        return F.lit(False)
    return F.coalesce(F.arrays_overlap(scopes, F.array(*[F.lit(s) for s in wanted])), F.lit(False))


def callers(
    principals: DataFrame, memberships: DataFrame, apps: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Per uid: team, read, write and admin-scope flags, and is_admin (admin team or admin scope)."""
    teams = resolve_teams(principals, memberships, apps).select("uid", "team")
    scopes = principals.select("uid", "scopes")
    j = teams.join(scopes, "uid", "left")
    admin_team = F.coalesce(F.col("team").isin(*settings.admin_teams), F.lit(False)) if settings.admin_teams else F.lit(False)
    return j.select(
        "uid",
        "team",
        _has(F.col("scopes"), settings.read_scopes).alias("can_read"),
        _has(F.col("scopes"), settings.write_scopes).alias("can_write"),
        _has(F.col("scopes"), settings.admin_scopes).alias("admin_scope"),
        (admin_team | _has(F.col("scopes"), settings.admin_scopes)).alias("is_admin"),
    ).where(F.col("uid").isNotNull())


def with_caller(commands: DataFrame, caller_table: DataFrame) -> DataFrame:
    """Adds team, can_write and is_admin; unknown or null uids have no team and no scopes."""
    j = commands.join(caller_table.select("uid", "team", "can_write", "is_admin"), "uid", "left")
    return j.withColumns(
        {"can_write": F.coalesce("can_write", F.lit(False)), "is_admin": F.coalesce("is_admin", F.lit(False))}
    )


def read_access(commands: DataFrame, caller_table: DataFrame, settings: CatalogSettings = DEFAULT_SETTINGS) -> DataFrame:
    """AUTH1 for read requests (column uid) whose caller has neither a read nor an admin scope.

    An admin team alone is not enough to read.
    """
    c = caller_table.select("uid", "can_read", "admin_scope")
    j = commands.join(c, "uid", "left")
    ok = F.coalesce(F.col("can_read"), F.lit(False)) | F.coalesce(F.col("admin_scope"), F.lit(False))
    return j.withColumn("code", F.when(~ok, F.lit(AUTH1))).drop("can_read", "admin_scope")


def _route_action(path_exists: Column, owner: Column, team: Column, is_admin: Column, can_write: Column) -> Column:
    """Path exists (PNF); then admin passes; else owner (ITE) with write scope (AUTH1)."""
    return (
        F.when(~path_exists, F.lit(PNF))
        .when(is_admin, F.lit(None).cast("string"))
        .when(~F.coalesce(owner == team, F.lit(False)), F.lit(ITE))
        .when(~can_write, F.lit(AUTH1))
    )


def create_route_code(team: Column, path_exists: Column, owner: Column, is_admin: Column, can_write: Column) -> Column:
    return F.when(team.isNull(), F.lit(TNF)).otherwise(_route_action(path_exists, owner, team, is_admin, can_write))


def patch_route_code(team, route_exists, path_exists, owner, is_admin, can_write) -> Column:
    return (
        F.when(team.isNull(), F.lit(TNF))
        .when(~route_exists, F.lit(RNF))
        .otherwise(_route_action(path_exists, owner, team, is_admin, can_write))
    )


def delete_route_code(team, route_exists, path_exists, owner, is_admin, can_write) -> Column:
    return (
        F.when(~route_exists, F.lit(RNF))
        .when(team.isNull(), F.lit(TNF))
        .otherwise(_route_action(path_exists, owner, team, is_admin, can_write))
    )


def bulk_delete_code(team: Column, is_admin: Column, can_write: Column) -> Column:
    return F.when(~(can_write | is_admin), F.lit(AUTH1)).when(team.isNull(), F.lit(TNF))


def create_path_code(team: Column, is_admin: Column, can_write: Column) -> Column:
    return F.when(team.isNull(), F.lit(TNF)).when(~(is_admin | can_write), F.lit(AUTH1))


def patch_path_code(team, path_exists, owner, new_owner, is_admin, can_write) -> Column:
    transfer = new_owner.isNotNull() & ~new_owner.eqNullSafe(owner)
    return (
        F.when(team.isNull(), F.lit(TNF))
        .when(is_admin & ~path_exists, F.lit(PNF))
        .when(is_admin, F.lit(None).cast("string"))
        .when(~can_write, F.lit(AUTH1))
        .when(~path_exists, F.lit(PNF))
        .when(~F.coalesce(owner == team, F.lit(False)), F.lit(ITE))
        .when(transfer, F.lit(AUTH4))
    )


def delete_path_code(team, path_exists, owner, is_admin, can_write) -> Column:
    return (
        F.when(team.isNull(), F.lit(TNF))
        .when(is_admin & ~path_exists, F.lit(PNF))
        .when(is_admin, F.lit(None).cast("string"))
        .when(~can_write, F.lit(AUTH1))
        .when(~path_exists, F.lit(PNF))
        .when(~F.coalesce(owner == team, F.lit(False)), F.lit(ITE))
    )


def _route_owner(routes: DataFrame, paths: DataFrame) -> DataFrame:
    """route_id with its path's existence and owner."""
    return routes.select("route_id", "path_id").join(
        paths.select("path_id", "owned_by_team", F.lit(True).alias("_path_found")), "path_id", "left"
    ).select(
        F.col("route_id").alias("target_id"),
        F.lit(True).alias("route_exists"),
        F.coalesce("_path_found", F.lit(False)).alias("route_path_exists"),
        F.col("owned_by_team").alias("route_owner"),
    )


def authorize_commands(
    create_requests: DataFrame,
    patch_requests: DataFrame,
    delete_requests: DataFrame,
    paths: DataFrame,
    routes: DataFrame,
    caller_table: DataFrame,
    settings: CatalogSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """seq, action and the first failing check of every command against the stored catalog."""
    from waypost.sources.ingest import ingest_path_patches, ingest_paths, ingest_route_patches, ingest_routes

    rc = ingest_routes(create_requests)
    pc = ingest_paths(create_requests)
    rp = ingest_route_patches(patch_requests)
    pp = ingest_path_patches(patch_requests)
    rejects = rc.rejects.unionByName(pc.rejects).unionByName(rp.rejects).unionByName(pp.rejects)
    bad = rejects.select("seq", F.lit(True).alias("_unparsable"))

    creates = create_requests.dropDuplicates(["seq"]).select("seq", "uid", "kind", F.lit("create").alias("verb"), F.lit(None).cast("bigint").alias("target_id"))
    patches = patch_requests.dropDuplicates(["seq"]).select("seq", "uid", "kind", F.lit("patch").alias("verb"), "target_id")
    deletes = delete_requests.dropDuplicates(["seq"]).select("seq", "uid", "kind", F.lit("delete").alias("verb"), "target_id")
    cmds = creates.unionByName(patches).unionByName(deletes)

    # The path a command concerns: a route create names it in its body.
    route_path = rc.rows.select("seq", F.col("path_id").alias("body_path_id"))
    new_owner = pp.rows.select("seq", F.col("owned_by_team").alias("new_owner"))
    path_info = paths.select(F.col("path_id").alias("_pid"), F.col("owned_by_team").alias("_powner"))

    j = (
        with_caller(cmds, caller_table)
        .join(bad, "seq", "left")
        .join(route_path, "seq", "left")
        .join(new_owner, "seq", "left")
        .join(_route_owner(routes, paths), "target_id", "left")
    )
    # Path of a path command is its target; of a route create, the body's path_id.
    j = j.withColumn("_pid", F.when(F.col("kind") == "path", F.col("target_id")).otherwise(F.col("body_path_id")))
    j = j.join(path_info, "_pid", "left")
    team, admin, write = F.col("team"), F.col("is_admin"), F.col("can_write")
    path_exists = F.col("_powner").isNotNull()
    route_exists = F.coalesce(F.col("route_exists"), F.lit(False))
    verb, kind = F.col("verb"), F.col("kind")
    code = (
        F.when(F.col("_unparsable").isNotNull(), F.lit(UNMAR1))
        .when((verb == "create") & (kind == "route"), create_route_code(team, path_exists, F.col("_powner"), admin, write))
        .when(
            (verb == "patch") & (kind == "route"),
            patch_route_code(team, route_exists, F.coalesce("route_path_exists", F.lit(False)), F.col("route_owner"), admin, write),
        )
        .when(
            (verb == "delete") & (kind == "route"),
            delete_route_code(team, route_exists, F.coalesce("route_path_exists", F.lit(False)), F.col("route_owner"), admin, write),
        )
        .when((verb == "delete") & (kind == "routes"), bulk_delete_code(team, admin, write))
        .when((verb == "create") & (kind == "path"), create_path_code(team, admin, write))
        .when((verb == "patch") & (kind == "path"), patch_path_code(team, path_exists, F.col("_powner"), F.col("new_owner"), admin, write))
        .when((verb == "delete") & (kind == "path"), delete_path_code(team, path_exists, F.col("_powner"), admin, write))
    )
    return j.select("seq", F.concat_ws(" ", verb, kind).alias("action"), code.alias("code"))

from waypost.operators import policy

REQ = "seq bigint, name string, path_id bigint, host_ids array<bigint>, predicates array<struct<name:string,args:array<struct<value:string,type:string>>>>, filters array<struct<name:string,args:array<struct<value:string,type:string>>>>"


def p(name, *args):
    return (name, [(v, t) for v, t in args])


def test_resolve_teams(spark):
    principals = spark.createDataFrame(
        [("stups_app1", "/services", []), ("stups_app2", "/services", []), ("stups_none", "/services", []), ("p1", "/employees", []), ("p2", "/employees", [])],
        "uid string, realm string, scopes array<string>",
    )
    memberships = spark.createDataFrame(
        [("p1", 1, "t_b", "official"), ("p1", 0, "t_v", "virtual"), ("p1", 2, "t_a", "official"), ("p2", 0, "t_v", "virtual"), ("ghost", 0, "t", "official")],
        "uid string, position int, team string, team_type string",
    )
    apps = spark.createDataFrame([("app1", None, "owner1"), ("app2", "team2", "owner2")], "app string, team_id string, owner string")
    got = {r["uid"]: (r["team"], r["code"]) for r in policy.resolve_teams(principals, memberships, apps).collect()}
    assert got == {
        "stups_app1": ("owner1", None),
        "stups_app2": ("team2", None),
        "stups_none": (None, "TNF"),
        "p1": ("t_b", None),
        "p2": (None, "TNF"),
    }

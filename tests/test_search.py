def test_read_access(spark):
    from waypost.operators import policy

    callers = spark.createDataFrame(
        [("r", "t", True, False, False, False), ("a", "team_admin", False, False, False, True), ("s", "t", False, False, True, True)],
        "uid string, team string, can_read boolean, can_write boolean, admin_scope boolean, is_admin boolean",
    )
    reqs = spark.createDataFrame([("r",), ("a",), ("s",), ("ghost",)], "uid string")
    got = {r["uid"]: r["code"] for r in policy.read_access(reqs, callers).collect()}
    assert got == {"r": None, "a": "AUTH1", "s": None, "ghost": "AUTH1"}

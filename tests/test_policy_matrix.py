"""The ownership and scope matrix, path deletes and path-patch validation on small built tables."""

import json
from datetime import datetime

from waypost.operators import policy
from tests.helpers import path_row, paths_df, route_row, routes_df

AT = datetime(2018, 6, 1)
CREATE = "seq bigint, uid string, at timestamp_ntz, kind string, body string"
PATCH = "seq bigint, uid string, at timestamp_ntz, kind string, target_id bigint, body string"
DELETE = "seq bigint, uid string, at timestamp_ntz, kind string, target_id bigint, query string"
CALLERS = [
    ("writer1", "team1", True, True, False, False),
    ("reader1", "team1", True, False, False, False),
    ("admin", "team_admin", True, True, True, True),
    ("noteam", None, True, True, False, False),
]


def callers(spark):
    return spark.createDataFrame(CALLERS, "uid string, team string, can_read boolean, can_write boolean, admin_scope boolean, is_admin boolean")


def test_authorize_commands(spark):
    paths = paths_df(spark, [path_row(1, team="team1"), path_row(2, team="team2")])
    routes = routes_df(spark, [route_row(10, 1), route_row(20, 2), route_row(30, 99)])
    def rb(p):
        return json.dumps({"path_id": p, "name": "n", "uses_common_filters": False})

    creates = spark.createDataFrame(
        [
            (1, "writer1", AT, "route", rb(1)),
            (2, "writer1", AT, "route", rb(2)),
            (3, "reader1", AT, "route", rb(1)),
            (4, "noteam", AT, "route", rb(1)),
            (5, "writer1", AT, "route", rb(7)),
            (6, "admin", AT, "route", rb(2)),
            (7, "writer1", AT, "route", "{bad"),
            (8, "reader1", AT, "path", json.dumps({"uri": "/a", "host_ids": [1]})),
            (9, None, AT, "path", json.dumps({"uri": "/a", "host_ids": [1]})),
        ],
        CREATE,
    )
    patches = spark.createDataFrame(
        [
            (11, "writer1", AT, "route", 10, "{}"),
            (12, "writer1", AT, "route", 99, "{}"),
            (13, "writer1", AT, "path", 1, json.dumps({"owned_by_team": "team2"})),
            (14, "writer1", AT, "path", 2, "{}"),
            (15, "admin", AT, "path", 5, "{}"),
            (16, "writer1", AT, "path", 5, "{}"),
            (17, "writer1", AT, "path", 1, json.dumps({"owned_by_team": "team1"})),
        ],
        PATCH,
    )
    deletes = spark.createDataFrame(
        [
            (21, "noteam", AT, "route", 99, None),
            (22, "writer1", AT, "route", 20, None),
            (23, "reader1", AT, "routes", None, "name=a"),
            (24, "noteam", AT, "routes", None, "name=a"),
            (25, "writer1", AT, "path", 1, None),
            (26, "reader1", AT, "path", 1, None),
            (27, "writer1", AT, "route", 30, None),
        ],
        DELETE,
    )
    got = {r["seq"]: (r["action"], r["code"]) for r in policy.authorize_commands(creates, patches, deletes, paths, routes, callers(spark)).collect()}
    assert got == {
        1: ("create route", None), 2: ("create route", "ITE"), 3: ("create route", "AUTH1"), 4: ("create route", "TNF"),
        5: ("create route", "PNF"), 6: ("create route", None), 7: ("create route", "UNMAR1"), 8: ("create path", "AUTH1"),
        9: ("create path", "TNF"),
        11: ("patch route", None), 12: ("patch route", "RNF"), 13: ("patch path", "AUTH4"), 14: ("patch path", "ITE"),
        15: ("patch path", "PNF"), 16: ("patch path", "PNF"), 17: ("patch path", None),
        21: ("delete route", "RNF"), 22: ("delete route", "ITE"), 23: ("delete routes", "AUTH1"), 24: ("delete routes", "TNF"),
        25: ("delete path", None), 26: ("delete path", "AUTH1"), 27: ("delete route", "PNF"),
    }

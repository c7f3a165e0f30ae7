"""Changes told by the audit trail, the stored catalog against it, undoing changes, and misread rules, on rows written by hand."""

import json
import random
import re

from waypost import schemas
from waypost.operators import misreads, trail
from tests.helpers import T, call, days, path_row, paths_df, route_row, routes_df, rule


def audits_df(spark, rows):
    """Audit rows from (resource, id, type, day, entity), numbered in the given order."""
    made = [(i, f"user{i}", r, rid, kind, T + days(day), e if isinstance(e, str) else json.dumps(e)) for i, (r, rid, kind, day, e) in enumerate(rows, 1)]
    return spark.createDataFrame(made, schemas.AUDITS)


def test_change_history(spark):
    rows = [
        ("Route", 1, "create", 0, {"NAME": "a", "DESCRIPTION": None, "HOST_IDS": [1, 2], "UPDATED_AT": "x"}),
        ("Route", 1, "update", 3, {"NAME": "a", "DESCRIPTION": "", "HOST_IDS": [1, 2], "UPDATED_AT": "z"}),
        ("Route", 1, "update", 2, {"NAME": " a ", "HOST_IDS": [2, 1], "FLAG": True, "UPDATED_AT": "y"}),  # written late
        ("Path", 1, "update", 4, {"URI": "/no image before"}),
        ("Route", 2, "create", 0, {"N": 1}),
        ("Route", 2, "delete", 1, ""),
        ("Route", 2, "update", 2, "[1]"),
        ("Route", 2, "update", 2, '{"N": 3} and more'),
        ("Route", 2, "update", 2, {"N": "1", "M": {"a": [None, 1.5]}}),
        ("Route", 2, "update", 2, {"N": 2}),
        ("Route", 2, "create", 3, {"N": 9}),
    ]
    made = trail.change_history(audits_df(spark, rows))
    assert sorted((r.audit_id, r.field, r.old_value, r.new_value) for r in made.rows.collect()) == sorted(
        [
            (3, "NAME", "a", " a "),
            (3, "HOST_IDS", "[1,2]", "[2,1]"),
            (3, "FLAG", None, "true"),
            (2, "NAME", " a ", "a"),
            (2, "HOST_IDS", "[2,1]", "[1,2]"),
            (2, "FLAG", "true", None),
            (2, "DESCRIPTION", None, ""),
            (9, "M", None, '{"a":[null,1.5]}'),
            (10, "M", '{"a":[null,1.5]}', None),
            (10, "N", "1", "2"),
        ]
    )
    row = made.rows.where("audit_id = 10 and field = 'N'").first()
    assert (row.resource, row.resource_id, row.user_id, row.timestamp) == ("Route", 2, "user10", T + days(2))
    assert sorted(r.audit_id for r in made.quarantine.collect()) == [7, 8]


def test_history_of_one_much_changed_route_equals_a_scan(spark):
    draw = random.Random(5)
    values = [{k: draw.randint(1, 2) for k in "ABC" if draw.random() < 0.8} for _ in range(600)]
    rows = [("Route", 7, draw.choice(["update", "update", "create"]), draw.randint(0, 40), v) for v in values]
    expected, before = [], None
    for i, (_, _, kind, _, image) in sorted(enumerate(rows, 1), key=lambda x: (x[1][3], x[0])):
        if before is not None and kind == "update":
            expected += [(i, k, before.get(k), image.get(k)) for k in "ABC" if before.get(k) != image.get(k)]
        before = image
    text = lambda v: None if v is None else str(v)
    found = trail.change_history(audits_df(spark, rows)).rows.collect()
    assert sorted((r.audit_id, r.field, r.old_value, r.new_value) for r in found) == sorted((i, k, text(a), text(b)) for i, k, a, b in expected)


def closes(text, mark):
    """Whether text between two marks ends at the second one, read from left to right."""
    i = 0
    while i < len(text):
        if text[i] == mark:
            return False
        i += 2 if text[i] == "\\" else 1
    return i == len(text)


def test_misread_rules(spark):
    draw = random.Random(9)
    rows, expected = [], []
    value = lambda: "".join(draw.choice(['"', "/", "\\", "\\", "a", "\n", "é", "😀", "1", ".", "-"]) for _ in range(draw.randint(0, 4)))
    paths = [path_row(i, value(), is_regex=i % 2 == 0, has_star=i % 3 == 0) for i in range(20)]
    marks = {"string": '"', "regex": "/"}
    for i in range(300):
        lists = [[call("f", *[(value(), draw.choice(["string", "regex", "number"])) for _ in range(draw.randint(0, 3))]) for _ in range(draw.randint(0, 2))] for _ in "ab"]
        endpoint = draw.choice([None, "", "<shunt>", value()])
        path = paths[draw.randint(0, 19)]
        rows.append(route_row(i, path[0], route_json=rule(*lists, endpoint=endpoint)))
        bad = lambda v, t: not (re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v) if t == "number" else closes(v, marks[t]))
        counts = {"uri": int(not closes(path[1], "/" if path[8] else '"')), "endpoint": int(not closes(endpoint or "", '"'))}
        counts |= {place: sum(bad(a["value"], a["type"]) for c in calls for a in c["args"]) for place, calls in zip(("predicates", "filters"), lists)}
        expected += [(i, place, f"R{i}", n) for place, n in counts.items() if n]
    rows += [route_row(900, 0, route_json="{"), route_row(901, 99, route_json=rule(endpoint='"'))]
    made = misreads.misread_rules(routes_df(spark, rows), paths_df(spark, paths))
    assert sorted(tuple(r) for r in made.rows.collect()) == sorted(expected)
    assert [r.route_id for r in made.quarantine.collect()] == [900]

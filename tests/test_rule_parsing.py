"""The strict rule parser against a plain Python statement of the same rules."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from waypost.functions import rules

ARG_TYPES = ("string", "regex", "number")


def python_ok(text: str) -> bool:
    def no_dupes(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    try:
        v = json.loads(text, object_pairs_hook=no_dupes)
    except ValueError:
        return False
    if not isinstance(v, dict):
        return False

    def calls_ok(x):
        if x is None:
            return True
        if not isinstance(x, list):
            return False
        for c in x:
            if not isinstance(c, dict) or not isinstance(c.get("name"), str) or not isinstance(c.get("args"), list):
                return False
            for a in c["args"]:
                if not isinstance(a, dict) or not isinstance(a.get("value"), str) or a.get("type") not in ARG_TYPES:
                    return False
                if not isinstance(a.get("type"), str):
                    return False
        return True

    ep = v.get("endpoint")
    return calls_ok(v.get("predicates")) and calls_ok(v.get("filters")) and (ep is None or isinstance(ep, str))


scalar = st.one_of(st.text(max_size=4), st.integers(-5, 5), st.booleans(), st.none(), st.floats(allow_nan=False, allow_infinity=False, width=16))
arg = st.one_of(
    st.fixed_dictionaries({"value": st.one_of(st.text(max_size=4), scalar), "type": st.sampled_from(ARG_TYPES + ("regexp", "String"))}),
    st.fixed_dictionaries({"value": st.text(max_size=3)}),
    scalar,
)
call = st.one_of(
    st.fixed_dictionaries({"name": st.one_of(st.text(max_size=4), scalar), "args": st.one_of(st.lists(arg, max_size=3), scalar)}),
    st.fixed_dictionaries({"name": st.text(max_size=3)}),
    st.fixed_dictionaries({"name": st.text(max_size=3), "args": st.lists(arg, max_size=2), "extra": scalar}),
)
calls = st.one_of(st.lists(call, max_size=3), scalar)
doc = st.one_of(
    st.fixed_dictionaries({}, optional={"predicates": calls, "filters": calls, "endpoint": scalar, "other": scalar}),
    st.lists(scalar, max_size=2),
    scalar,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(doc, min_size=1, max_size=30))
def test_parser_agrees_with_python(spark, docs):
    texts = [json.dumps(d) for d in docs] + ['{"predicates": [', "", "nul", '{"a": 1, "a": 2}']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, route_json string")
    got = {r["i"]: r["ok"] for r in rules.with_parsed_rule(df).select("i", F.col("_rule.ok").alias("ok")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_ok(t), t


def test_parsed_values_and_defaults(spark):
    text = json.dumps({"filters": [{"name": "f", "args": [{"value": "1", "type": "number"}], "x": 1}], "endpoint": ""})
    df = spark.createDataFrame([(text,)], "route_json string")
    r = rules.with_parsed_rule(df).select("_rule.*").collect()[0]
    assert r["ok"] is True
    assert r["predicates"] == []
    assert [(c["name"], [(a["value"], a["type"]) for a in c["args"]]) for c in r["filters"]] == [("f", [("1", "number")])]
    assert r["endpoint"] == ""


def test_text_after_a_stored_rule_is_refused(spark):
    texts = ["{}", "{} ", "{} x", "{}}", "{}]", "{},{}"]
    rows = rules.with_parsed_rule(spark.createDataFrame([(t,) for t in texts], "route_json string")).select("route_json", "_rule.ok").collect()
    assert {r["route_json"] for r in rows if r["ok"]} == {"{}", "{} "}

"""Routing rules: strict parsing of stored rule JSON and compiling to rule text.

A rule is a JSON object with optional predicates and filters, each a list of
calls {name, args: [{value, type}]}, and an optional endpoint.  Argument
values are text; types are 'string', 'regex' and 'number'.  Anything else is
not a rule: such rows are quarantined, never compiled as an empty rule.

The rule text ("eskip") of a route is

    name: Path(...) && Host(...) && pred(...) && ...
     -> filter(...)
     -> "endpoint"

with one filter per line, common filters around the route's own when the
route uses them, and a blank line when there are no filters.  Every step is a
built-in expression, so compiling is one projection inside whole-stage code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost import schemas
from waypost.functions import jsonstrict as js
from waypost.settings import CatalogSettings

ARG_TYPES = ("string", "regex", "number")
BARE_ENDPOINTS = ("<shunt>", "<loopback>")
DEFAULT_ENDPOINT = "<shunt>"


# A calls list is cast twice: to typed structs (lenient: a number becomes
# text) for its values, and to structs whose leaves stay variants, whose
# merged schema shows every leaf's JSON type at once.  A list is well formed
# when the typed cast has every name, args, value and type present and the
# merged schema is one of these (empty list, calls without arguments, calls
# with string arguments).
VARIANT_CALLS = "array<struct<name:variant,args:array<struct<value:variant,type:variant>>>>"
RULE_FIELDS = "struct<predicates:variant,filters:variant,endpoint:variant>"
WELL_FORMED_SCHEMAS = (
    "ARRAY<VOID>",
    "ARRAY<OBJECT<args: ARRAY<VOID>, name: STRING>>",
    "ARRAY<OBJECT<args: ARRAY<OBJECT<type: STRING, value: STRING>>, name: STRING>>",
)


def _stage(df: DataFrame, **cols: Column) -> DataFrame:
    """Evaluate cols once per row.

    A generator is a barrier for the optimizer: the values are computed once
    and later filters on them are not pushed below, so the big expressions
    of rule checking are neither duplicated nor inlined into one another.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(k) for k, c in cols.items()]))))


def _present(calls: Column) -> Column:
    return F.forall(
        calls,
        lambda c: c["name"].isNotNull()
        & c["args"].isNotNull()
        & F.forall(c["args"], lambda a: a["value"].isNotNull() & F.coalesce(a["type"].isin(*ARG_TYPES), F.lit(False))),
    )


def with_checked_calls(df: DataFrame, variant_col: str, prefix: str) -> DataFrame:
    """Add prefix_ok (absent, null or a well-formed calls list) and prefix_calls (typed, [] when absent).

    Most lists carry no extra keys, so their own merged schema already is one
    of the well-formed ones; only other lists pay for the projection onto
    the relevant fields, which a CASE evaluates lazily.
    """
    v = F.col(variant_col)
    staged = _stage(
        df,
        **{
            prefix + "_typed": F.try_variant_get(v, "$", schemas.CALLS),
            prefix + "_plain": F.schema_of_variant(v),
        },
    )
    typed, plain = F.col(prefix + "_typed"), F.col(prefix + "_plain")
    projected = F.schema_of_variant(F.to_variant_object(F.try_variant_get(v, "$", VARIANT_CALLS)))
    present = F.coalesce(_present(typed), F.lit(False))
    ok = (
        F.when(js.absent_or_null(v), F.lit(True))
        .when(~present, F.lit(False))
        .when(plain.isin(*WELL_FORMED_SCHEMAS), F.lit(True))
        .otherwise(F.coalesce(projected.isin(*WELL_FORMED_SCHEMAS), F.lit(False)))
    )
    empty = F.array().cast(schemas.CALLS)
    return staged.withColumns(
        {prefix + "_ok": ok, prefix + "_calls": F.when(js.absent_or_null(v), empty).otherwise(F.coalesce(typed, empty))}
    ).drop(prefix + "_typed", prefix + "_plain")


def calls_ok(v: Column) -> Column:
    """An optional list of calls as one expression (for small tables; see with_checked_calls)."""
    typed = F.try_variant_get(v, "$", schemas.CALLS)
    schema = F.schema_of_variant(F.to_variant_object(F.try_variant_get(v, "$", VARIANT_CALLS)))
    return F.when(js.absent_or_null(v), F.lit(True)).otherwise(
        F.coalesce(_present(typed) & schema.isin(*WELL_FORMED_SCHEMAS), F.lit(False))
    )


def calls_value(v: Column) -> Column:
    """The typed calls of a checked list; a missing or null list becomes []."""
    return F.coalesce(F.try_variant_get(v, "$", schemas.CALLS), F.array().cast(schemas.CALLS))


def with_parsed_rule(df: DataFrame, text_col: str = "route_json", out: str = "_rule") -> DataFrame:
    """Add out = struct<ok, predicates, filters, endpoint> parsed from rule JSON text.

    ok is false for text that is not JSON or not a rule; the other fields are
    then null.  Missing lists become []; the endpoint is null when absent or
    JSON null.
    """
    staged = _stage(df, _rv=js.parse_whole(F.col(text_col)))
    # One cast both tests that the document is an object (else null) and
    # picks its three fields; JSON null stays a variant null, absent is NULL.
    staged = _stage(staged, _rs=F.try_variant_get(F.col("_rv"), "$", RULE_FIELDS))
    staged = staged.select(
        "*",
        F.col("_rs").isNotNull().alias("_rtop"),
        F.col("_rs.predicates").alias("_rp"),
        F.col("_rs.filters").alias("_rf"),
        F.col("_rs.endpoint").alias("_re"),
    ).drop("_rs")
    staged = with_checked_calls(staged, "_rp", "_rpc")
    staged = with_checked_calls(staged, "_rf", "_rfc")
    ep = F.col("_re")
    ep_ok = js.absent_or_null(ep) | js.is_string(ep)
    ok = F.coalesce(F.col("_rtop") & F.col("_rpc_ok") & F.col("_rfc_ok") & ep_ok, F.lit(False))
    staged = _stage(staged, _rok=ok)
    rule = F.struct(
        F.col("_rok").alias("ok"),
        F.when(F.col("_rok"), F.col("_rpc_calls")).alias("predicates"),
        F.when(F.col("_rok"), F.col("_rfc_calls")).alias("filters"),
        F.when(F.col("_rok"), F.variant_get(ep, "$", "string")).alias("endpoint"),
    )
    return staged.withColumn(out, rule).drop(
        "_rv", "_rtop", "_rp", "_rf", "_re", "_rpc_ok", "_rpc_calls", "_rfc_ok", "_rfc_calls", "_rok"
    )


def rule_ok(v: Column) -> Column:
    """v is a JSON object holding a well-formed rule (one expression; for small tables)."""
    return (
        js.is_object(v)
        & calls_ok(js.field(v, "predicates"))
        & calls_ok(js.field(v, "filters"))
        & js.optional(js.field(v, "endpoint"), js.is_string)
    )


def parse_rule(text: Column) -> Column:
    """struct<ok, predicates, filters, endpoint> as one expression (for small tables).

    Large tables should use with_parsed_rule, which evaluates the same checks
    in stages.
    """
    v = js.parse_whole(text)
    ok = F.coalesce(rule_ok(v), F.lit(False))
    return F.struct(
        ok.alias("ok"),
        F.when(ok, calls_value(js.field(v, "predicates"))).alias("predicates"),
        F.when(ok, calls_value(js.field(v, "filters"))).alias("filters"),
        F.when(ok, F.variant_get(js.field(v, "endpoint"), "$", "string")).alias("endpoint"),
    )


def rule_json(predicates: Column, filters: Column, endpoint: Column) -> Column:
    """The JSON text stored for a rule: predicates, filters and endpoint."""
    return F.to_json(
        F.struct(predicates.alias("predicates"), filters.alias("filters"), endpoint.alias("endpoint")),
        {"ignoreNullFields": "true"},
    )


# --- rule text -------------------------------------------------------------


def arg_text(a: Column) -> Column:
    """A string argument is quoted, a regex is /^v$/, a number is bare; nothing is escaped."""
    return (
        F.when(a["type"] == "string", F.concat(F.lit('"'), a["value"], F.lit('"')))
        .when(a["type"] == "regex", F.concat(F.lit("/^"), a["value"], F.lit("$/")))
        .otherwise(a["value"])
    )


def call_text(c: Column) -> Column:
    return F.concat(c["name"], F.lit("("), F.array_join(F.transform(c["args"], arg_text), ","), F.lit(")"))


def path_predicate(uri: Column, has_star: Column, is_regex: Column) -> Column:
    """PathRegexp(/uri/) for a regex path, else PathSubtree("uri") for a star path, else Path("uri")."""
    return (
        F.when(is_regex, F.concat(F.lit("PathRegexp(/"), uri, F.lit("/)")))
        .when(has_star, F.concat(F.lit('PathSubtree("'), uri, F.lit('")')))
        .otherwise(F.concat(F.lit('Path("'), uri, F.lit('")')))
    )


def host_predicate(host_names: Column) -> Column:
    """Host(/^(a[.]com|b[.]com)$/) over the names in order; no names gives Host(/^()$/)."""
    escaped = F.transform(host_names, lambda n: F.replace(n, F.lit("."), F.lit("[.]")))
    return F.concat(F.lit("Host(/^("), F.array_join(escaped, "|"), F.lit(")$/)"))


def endpoint_text(endpoint: Column) -> Column:
    return (
        F.when(endpoint.isin(*BARE_ENDPOINTS), endpoint)
        .when(endpoint.isNull() | (endpoint == ""), F.lit(DEFAULT_ENDPOINT))
        .otherwise(F.concat(F.lit('"'), endpoint, F.lit('"')))
    )


def _text_array(values: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(v) for v in values]) if values else F.array().cast("array<string>")


def eskip(
    name: Column,
    uri: Column,
    has_star: Column,
    is_regex: Column,
    host_names: Column,
    predicates: Column,
    filters: Column,
    endpoint: Column,
    uses_common_filters: Column,
    settings: CatalogSettings,
) -> Column:
    """The complete rule text of one route."""
    preds = F.concat(
        F.array(path_predicate(uri, has_star, is_regex), host_predicate(host_names)),
        F.transform(predicates, call_text),
    )
    ucf = F.coalesce(uses_common_filters, F.lit(False))
    none = F.array().cast("array<string>")
    filter_calls = F.concat(
        F.when(ucf, _text_array(settings.common_prepend)).otherwise(none),
        F.transform(filters, call_text),
        F.when(ucf, _text_array(settings.common_append)).otherwise(none),
    )
    filter_lines = F.array_join(F.transform(filter_calls, lambda f: F.concat(F.lit(" -> "), f)), "\n")
    return F.concat(
        name,
        F.lit(": "),
        F.array_join(preds, " && "),
        F.lit("\n"),
        filter_lines,
        F.lit("\n -> "),
        endpoint_text(endpoint),
    )

"""Routes whose compiled rule text a proxy reads differently from the stored rule.

Compiling puts values between quotes or slashes without escaping them.  A value
that holds its own closing mark ends early, and what follows it is read as rule
text: it can add predicates, filters or whole routes, or make the table unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import rules
from waypost.operators.snapshot import Compiled

NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def ends_early(value: Column, mark: str) -> Column:
    """Whether text between two marks would not end at the second one.

    A backslash and the character after it are a pair.  Once all pairs are
    taken out, a backslash can only be the last character, escaping the mark.
    """
    rest = F.regexp_replace(value, r"(?s)\\.", "")
    return rest.contains(mark) | rest.contains("\\")


def _bad_arguments(calls: str) -> Column:
    """How many arguments of a list of calls are misread."""

    def bad(a: Column) -> Column:
        return (
            F.when(a["type"] == "string", ends_early(a["value"], '"'))
            .when(a["type"] == "regex", ends_early(a["value"], "/"))
            .otherwise(~a["value"].rlike(NUMBER))
        )

    return F.size(F.filter(F.flatten(F.transform(calls, lambda c: c["args"])), bad))


def misread_rules(routes: DataFrame, paths: DataFrame) -> Compiled:
    """One row per route and place (uri, predicates, filters, endpoint) with the number of values misread there.

    Routes without a stored path are not compiled and left out; rules that do
    not parse are quarantined.
    """
    located = routes.select("route_id", "path_id", "name", "route_json").join(paths.select("path_id", "uri", "is_regex"), "path_id")
    parsed = rules.with_parsed_rule(located)
    uri = F.when(F.col("is_regex"), ends_early(F.col("uri"), "/")).otherwise(ends_early(F.col("uri"), '"'))
    endpoint = F.col("_rule.endpoint")
    quoted = endpoint.isNotNull() & ~endpoint.isin(*rules.BARE_ENDPOINTS)
    counts = {
        "uri": uri.cast("int"),
        "predicates": _bad_arguments("_rule.predicates"),
        "filters": _bad_arguments("_rule.filters"),
        "endpoint": (quoted & ends_early(endpoint, '"')).cast("int"),
    }
    places = F.array(*[F.struct(F.lit(place).alias("place"), n.cast("bigint").alias("unsafe")) for place, n in counts.items()])
    rows = parsed.where("_rule.ok").select("route_id", "name", F.inline(places)).where("unsafe > 0")
    quarantine = parsed.where("not _rule.ok").select("route_id", "name", "route_json", F.lit("unparsable").alias("reason"))
    return Compiled(rows=rows.select("route_id", "place", "name", "unsafe"), quarantine=quarantine)

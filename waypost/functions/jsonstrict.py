"""Strict JSON type tests on variant values.

Spark's from_json is lenient: it turns a number into text for a string field
and fills missing fields with nulls.  Request bodies and stored rules must be
rejected when a field has the wrong JSON type, so bodies are parsed once with
parse_whole and every field's type is tested with schema_of_variant before
the typed value is extracted with variant_get.  All of this stays inside
built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_whole(text: Column) -> Column:
    """The variant of text that is one JSON value and nothing else, else null.

    try_parse_json stops after the first value and ignores what follows.  The
    text is therefore parsed as the first of two array elements, the second
    being the text's own hash: anything after the first value leaves no such
    pair.
    """
    seal = F.hex(F.xxhash64(text))
    sealed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')))
    pair = F.try_variant_get(sealed, "$", "array<variant>")

    def first(p: Column) -> Column:
        ends = F.try_variant_get(F.get(p, F.lit(1)), "$", "string") == seal
        return F.when((F.size(p) == 2) & ends, F.get(p, F.lit(0)))

    return F.get(F.transform(F.array(pair), first), F.lit(0))


def vtype(v: Column) -> Column:
    return F.schema_of_variant(v)


def field(v: Column, name: str) -> Column:
    """The variant at key name; SQL NULL when the key is absent."""
    return F.variant_get(v, f"$.{name}", "variant")


def absent_or_null(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(vtype(v).startswith("ARRAY"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(vtype(v) == "STRING", F.lit(False))


def is_boolean(v: Column) -> Column:
    return F.coalesce(vtype(v) == "BOOLEAN", F.lit(False))


def is_integer(v: Column) -> Column:
    return F.coalesce(vtype(v).isin(*INTEGER_TYPES), F.lit(False))


def elements(v: Column) -> Column:
    return F.variant_get(v, "$", "array<variant>")


def is_integer_list(v: Column) -> Column:
    return is_array(v) & F.coalesce(F.forall(elements(v), is_integer), F.lit(False))


def optional(v: Column, test) -> Column:
    """Absent and JSON null pass; anything else must satisfy test."""
    return F.when(absent_or_null(v), F.lit(True)).otherwise(test(v))


def present(v: Column) -> Column:
    return ~absent_or_null(v)


# ISO local date-time: date, 'T', hours and minutes, optional seconds and
# fraction, no zone.
ISO_LOCAL_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?\z"


def local_time(v: Column) -> Column:
    """The ISO local date-time text of a string variant as timestamp_ntz, else null."""
    s = F.variant_get(v, "$", "string")
    return F.when(s.rlike(ISO_LOCAL_PATTERN), s.try_cast("timestamp_ntz"))


def is_local_time(v: Column) -> Column:
    return is_string(v) & local_time(v).isNotNull()

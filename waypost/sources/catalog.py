"""Typed scans of stored tables.

Every job starts here.  A table is a Parquet folder or file named after the
table under a catalog location.  Its stored columns are checked against the
declared schema: a missing or mistyped column fails the job instead of being
filled with nulls or coerced.  Only footers are read for the check; the scan
itself stays lazy, so column pruning and filter pushdown still reach Parquet.
Spark takes a table's schema from one of its files, so load_catalog also checks
each of the others.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from waypost import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(location: str, name: str) -> str:
    single = os.path.join(location, f"{name}.parquet")
    return single


def _strip_nullability(t: T.DataType) -> T.DataType:
    if isinstance(t, T.StructType):
        return T.StructType([T.StructField(f.name, _strip_nullability(f.dataType), True) for f in t.fields])
    if isinstance(t, T.ArrayType):
        return T.ArrayType(_strip_nullability(t.elementType), True)
    if isinstance(t, T.MapType):
        return T.MapType(_strip_nullability(t.keyType), _strip_nullability(t.valueType), True)
    return t


def check_schema(name: str, stored: T.StructType, declared: T.StructType) -> None:
    have = {f.name: f.dataType for f in stored.fields}
    problems = []
    for f in declared.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif _strip_nullability(have[f.name]) != _strip_nullability(f.dataType):
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, declared {f.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, location: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Scan one stored table with its declared columns, in declared order."""
    declared = schema if schema is not None else schemas.TABLES[name]
    df = spark.read.parquet(table_path(location, name))
    check_schema(name, df.schema, declared)
    return df.select(*[F.col(f.name) for f in declared.fields])


#: Footers that are read at the same time.
FOOTER_READERS = 16


def check_files(spark: SparkSession, location: str, name: str) -> None:
    """Fail if any file of a table lacks a declared column or stores one with another type."""
    files = [unquote(f) for f in spark.read.parquet(table_path(location, name)).inputFiles()]

    def check(file: str) -> None:
        check_schema(f"{name}, file {file}", spark.read.parquet(file).schema, schemas.TABLES[name])

    if len(files) > 1:
        with ThreadPoolExecutor(FOOTER_READERS) as readers:
            list(readers.map(check, files))


@dataclass(frozen=True)
class Catalog:
    """The stored catalog: paths, routes, tombstones, audits and host entries."""

    paths: DataFrame
    routes: DataFrame
    deleted_routes: DataFrame
    audits: DataFrame
    host_entries: DataFrame


CATALOG_TABLES = ("paths", "routes", "deleted_routes", "audits", "host_entries")


def open_catalog(spark: SparkSession, location: str) -> Catalog:
    return Catalog(**{t: read_table(spark, location, t) for t in CATALOG_TABLES})


def load_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Read the catalog tables with their declared schemas and count their rows.

    One row per table: table_name and rows (repeats included).  Nothing is
    dropped or changed by the scan.  A single file that does not have all
    declared columns fails the job.
    """
    for t in CATALOG_TABLES:
        check_files(spark, location, t)
    cat = open_catalog(spark, location)
    parts = [
        getattr(cat, t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table_name"), "rows")
        for t in CATALOG_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_log(audits: DataFrame) -> DataFrame:
    """The append-only audit trail as stored: no order, filter or de-duplication."""
    return audits.select(*[f.name for f in schemas.AUDITS.fields])


def upgrade_snapshot(paths: DataFrame, routes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring an export made before the later schema changes up to date.

    Paths gain updated_at = created_at and false star and regex flags where the
    export lacks them; routes gain updated_at = created_at and null host_ids.
    Columns already present are kept as they are.
    """

    def fill(df: DataFrame, col: str, value) -> DataFrame:
        if col in df.columns:
            return df.withColumn(col, F.coalesce(F.col(col), value)) if col != "host_ids" else df
        return df.withColumn(col, value)

    p = fill(paths, "updated_at", F.col("created_at"))
    p = fill(p, "has_star", F.lit(False))
    p = fill(p, "is_regex", F.lit(False))
    r = fill(routes, "updated_at", F.col("created_at"))
    if "host_ids" not in r.columns:
        r = r.withColumn("host_ids", F.lit(None).cast(schemas.ids))
    return (
        p.select(*[F.col(f.name).cast(f.dataType) for f in schemas.PATHS.fields]),
        r.select(*[F.col(f.name).cast(f.dataType) for f in schemas.ROUTES.fields]),
    )

"""Resolving host ids to names.

The host dimension is configuration: its size does not grow with the
catalog.  When it holds at most settings.host_map_limit hosts it is shipped to
the tasks as one literal lookup map, so resolving names costs no shuffle.  A
larger dimension is joined instead: the distinct ids of each row are
exploded, joined to the hosts and gathered again by the row's key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.settings import CatalogSettings

HOST_STRUCT = "array<struct<id:bigint,name:string>>"


def _lookup_map(hosts: DataFrame, limit: int) -> Column | None:
    rows = hosts.select("host_id", "name").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    if not rows:
        return F.create_map().cast("map<bigint,string>")
    return F.map_from_arrays(
        F.lit([int(r["host_id"]) for r in rows]).cast("array<bigint>"),
        F.lit([r["name"] for r in rows]).cast("array<string>"),
    )


def with_known_hosts(
    df: DataFrame, ids_col: str, hosts: DataFrame, out_col: str, key: list[str], settings: CatalogSettings
) -> DataFrame:
    """Add out_col: {id, name} of the distinct known ids of ids_col, ascending by id.

    Unknown ids are dropped; a null or empty list gives [].  key must identify
    a row of df; it is used only when the dimension is too large for a map.
    """
    lookup = _lookup_map(hosts, settings.host_map_limit)
    if lookup is not None:
        ids = F.array_sort(F.array_distinct(F.coalesce(F.col(ids_col), F.array().cast("array<bigint>"))))
        pairs = F.transform(ids, lambda i: F.struct(i.alias("id"), F.try_element_at(lookup, i).alias("name")))
        return df.withColumn(out_col, F.filter(pairs, lambda p: p["name"].isNotNull()))
    exploded = df.select(*key, F.explode(F.array_distinct(F.col(ids_col))).alias("_hid"))
    joined = exploded.join(hosts.select(F.col("host_id").alias("_hid"), "name"), "_hid")
    gathered = joined.groupBy(*key).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_hid").alias("id"), F.col("name")))).alias(out_col)
    )
    return df.join(gathered, key, "left").withColumn(
        out_col, F.coalesce(F.col(out_col), F.array().cast(HOST_STRUCT))
    )

"""When polling proxies received each change of the catalog.

A poll asks for everything changed after its cursor and is answered at its own
time, so it carries the changes strictly between the two.  Comparing all polls
with all changes would not end on a large log.  The period is therefore cut into
cells, about one for each change.  In the first and last cell of its span a poll
is compared with the changes one by one.  The cells between are joined to pieces
of 1, 2, 4, ... cells that start at multiples of their length.  At most two pieces
of each length are needed.  Equal pieces are counted before anything is joined.  A
cell lies in exactly one piece of each length, so a change finds the polls that
carry it by equality.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waypost.functions import jsonstrict, timefmt
from waypost.operators.snapshot import ts_lit

POLL_PREFIX = "/updated-routes/"


def poll_spans(request_log: DataFrame) -> DataFrame:
    """Cursor and time of each successful poll of the change feed; repeated log rows count once."""
    cursor = F.substring("path", len(POLL_PREFIX) + 1, 64)
    valid = F.when(cursor.rlike(jsonstrict.ISO_LOCAL_PATTERN), cursor.try_cast("timestamp_ntz"))
    polls = request_log.where((F.col("method") == "GET") & F.col("status").between(200, 299) & F.col("path").startswith(POLL_PREFIX))
    # the cursor follows from the path, so distinct rows stay the same and it is read once a row
    return polls.withColumn("cursor", valid).distinct().select("cursor", "ts").where("cursor < ts")


def catalog_changes(routes: DataFrame, paths: DataFrame, deleted_routes: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """route_id, name and changed_at of each route's last change and of each deletion in the period."""
    live = routes.select("route_id", "path_id", "name", "activate_at", "updated_at").join(
        paths.select("path_id", F.col("updated_at").alias("path_updated_at")), "path_id"
    )
    changed = live.select("route_id", "name", F.greatest("activate_at", "updated_at", "path_updated_at").alias("changed_at"))
    deleted = deleted_routes.select(F.lit(None).cast("bigint").alias("route_id"), "name", F.col("deleted_at").alias("changed_at")).distinct()
    return changed.unionByName(deleted).where((F.col("changed_at") >= ts_lit(start)) & (F.col("changed_at") < ts_lit(end)))


def span_pieces(spans: DataFrame, first: Column, end: Column) -> DataFrame:
    """The pieces (size, piece) that make up first, first + 1, ... end - 1, with the other columns of spans.

    A piece covers the numbers from piece << size to the next multiple of 1 << size.
    """
    sizes = F.sequence(F.lit(0), F.ceil(F.log2(end - first + 1)).cast("int"))
    cut = spans.select("*", first.alias("_first"), end.alias("_end")).where("_first < _end").select("*", F.explode(sizes).alias("size"))
    cut = cut.select(
        "*",
        F.expr("shiftright(_first + shiftleft(1L, size) - 1, size)").alias("_low"),
        F.expr("shiftright(_end, size)").alias("_high"),
    ).where("_low < _high")
    odd = F.array_compact(F.array(F.expr("if(_low % 2 = 1, _low, null)"), F.expr("if(_high % 2 = 1, _high - 1, null)")))
    return cut.select(*spans.columns, "size", F.explode(odd).alias("piece"))


def change_delivery(
    request_log: DataFrame,
    routes: DataFrame,
    paths: DataFrame,
    deleted_routes: DataFrame,
    start: datetime = datetime(2018, 5, 1),
    end: datetime = datetime(2018, 6, 1),
) -> DataFrame:
    """Each change from start until end, when a poll first carried it, and how many polls did."""
    changes = catalog_changes(routes, paths, deleted_routes, start, end)
    # only the part of a span within the period can carry a change
    origin = timefmt.epoch_micros(ts_lit(start))
    first = F.greatest(timefmt.epoch_micros(F.col("cursor")) + 1 - origin, F.lit(0))
    stop = F.least(timefmt.epoch_micros(F.col("ts")), timefmt.epoch_micros(ts_lit(end))) - origin
    polls = poll_spans(request_log).select("ts", first.alias("_from"), stop.alias("_to")).where("_from < _to")
    period = max(1, int((end - start).total_seconds() * 1_000_000))
    bits = (period // max(1, changes.count())).bit_length()
    polls = polls.select("*", F.shiftright("_from", bits).alias("_cell"), F.shiftright(F.col("_to") - 1, bits).alias("_last_cell"))
    times = changes.select("changed_at", (timefmt.epoch_micros(F.col("changed_at")) - origin).alias("_at")).distinct()
    times = times.withColumn("cell", F.shiftright("_at", bits))

    ends = polls.select("ts", "_from", "_to", F.explode(F.array_distinct(F.array("_cell", "_last_cell"))).alias("cell"))
    at_ends = (
        ends.join(times, "cell")
        .where("_from <= _at and _at < _to")
        .groupBy("changed_at")
        .agg(F.min("ts").alias("delivered_at"), F.count(F.lit(1)).alias("polls"))
    )
    pieces = (
        span_pieces(polls.select("ts", "_cell", "_last_cell"), F.col("_cell") + 1, F.col("_last_cell"))
        .groupBy("size", "piece")
        .agg(F.min("ts").alias("delivered_at"), F.count(F.lit(1)).alias("polls"))
    )
    sizes = F.sequence(F.lit(0), F.lit((period >> bits).bit_length()))
    between = (
        times.select("changed_at", "cell", F.explode(sizes).alias("size"))
        .select("changed_at", "size", F.expr("shiftright(cell, size)").alias("piece"))
        # a merge, since a broadcast is planned by the number of times, not of their many pieces
        .join(pieces.hint("merge"), ["size", "piece"])
        .select("changed_at", "delivered_at", "polls")
    )
    carried = at_ends.unionByName(between).groupBy("changed_at").agg(F.min("delivered_at").alias("delivered_at"), F.sum("polls").alias("polls"))
    return changes.join(carried, "changed_at", "left").select(
        "route_id", "name", "changed_at", "delivered_at", F.coalesce("polls", F.lit(0)).cast("bigint").alias("polls")
    )

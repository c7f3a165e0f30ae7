"""Endpoint timer keys of the request log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_2XX_KEY = "NON2XX.ALL"


def metric_key(status: Column, method: Column, path: Column) -> Column:
    """'status.method.segment' for a 2xx request, 'NON2XX.ALL' otherwise.

    segment is the first non-empty path segment, written 'route' or 'path'
    for 'routes' or 'paths' when more segments follow.  A 2xx request with
    no segment ('/') has no key and is not counted.
    """
    segs = F.filter(F.split(path, "/"), lambda s: s != "")
    first = F.get(segs, 0)
    more = F.size(segs) > 1
    segment = (
        F.when((first == "routes") & more, F.lit("route"))
        .when((first == "paths") & more, F.lit("path"))
        .otherwise(first)
    )
    ok = (status >= 200) & (status <= 299)
    return F.when(~ok, F.lit(NON_2XX_KEY)).when(
        F.size(segs) > 0, F.concat_ws(".", status.cast("string"), method, segment)
    )

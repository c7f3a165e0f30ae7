"""The host dimension, id to name, built from configured name/value entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A host id is written as a decimal integer: an optional '-' and digits only.
HOST_ID_PATTERN = r"\A-?[0-9]+\z"


def list_hosts(host_entries: DataFrame) -> DataFrame:
    """One row per host id with the least name that configures it.

    Entries whose value is not a 32-bit decimal integer (spaces, '+', decimals,
    hex, empty text) are dropped.  Names are kept exactly as given.  The
    grouping is a partial aggregate, so a hot id costs no more than any other.
    """
    parsed = host_entries.select(
        F.when(F.col("value").rlike(HOST_ID_PATTERN), F.col("value").try_cast("int")).alias("host_id"),
        F.col("name"),
    ).where(F.col("host_id").isNotNull() & F.col("name").isNotNull())
    return parsed.groupBy(F.col("host_id").cast("bigint").alias("host_id")).agg(F.min("name").alias("name"))

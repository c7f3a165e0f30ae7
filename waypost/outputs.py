"""Storing everything a job produces and handing back its main result as stored.

Each run writes to a new folder under the session's shared checkpoint folder.
Results are read from there, so a run's outputs stay until their owner removes
the folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from waypost.session import checkpoint_dir


def new_folder(spark: SparkSession, job: str) -> str:
    """A folder name that no earlier run has used."""
    return f"{checkpoint_dir(spark).rstrip('/')}/waypost-{job}-{uuid.uuid4().hex}"


def read_back(df: DataFrame, location: str) -> DataFrame:
    """The table written from df at location, with df's columns in df's order."""
    return df.sparkSession.read.schema(df.schema).parquet(location).select(*df.columns)


def store(location: str, mode: str = "errorifexists", **tables: DataFrame) -> dict[str, DataFrame]:
    """Write each table to a folder of its name under location and return the stored tables."""
    for name, df in tables.items():
        df.write.mode(mode).parquet(f"{location}/{name}")
    return {name: read_back(df, f"{location}/{name}") for name, df in tables.items()}

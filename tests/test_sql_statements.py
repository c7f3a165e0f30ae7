"""Jobs against the SQL statements of their results, on the sf0.01 tables."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from waypost import jobs
from waypost.sql import statements

STATEMENTS = statements()


def _norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


@pytest.fixture(scope="module")
def tables(data_dir):
    d = os.path.join(data_dir, "sf0.01")
    con = duckdb.connect()
    for f in glob.glob(f"{d}/*.parquet"):
        con.execute(f"CREATE VIEW {os.path.basename(f)[:-8]} AS SELECT * FROM read_parquet('{f}')")
    return d, con


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_equals_statement(spark, tables, name):
    d, con = tables
    want = sorted((tuple(_norm(x) for x in r) for r in con.execute(STATEMENTS[name]).fetchall()), key=repr)
    got = sorted((tuple(_norm(x) for x in r) for r in getattr(jobs, f"{name}_job")(spark, d).collect()), key=repr)
    assert got == want

"""Shared fixtures: one local Spark session, DuckDB views over the test tables."""

from __future__ import annotations

import glob
import os
import tempfile
import time

import pytest
from table_rows import data_dir

from spindex.session import build_session


@pytest.fixture(scope="session")
def spark():
    # Collected timestamps become naive datetimes in the process zone: pin it to UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    s = build_session("local[4]", shuffle_partitions=4)
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def duck():
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir(), "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con

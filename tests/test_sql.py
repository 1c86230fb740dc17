"""Queries with a plain-SQL statement of their result, compared through DuckDB."""

from __future__ import annotations

import duckdb

from conftest import data_dir
from eventgate import jobs
from eventgate.sources.tables import ACCEPTED_HISTORY_SQL


def test_history_scan_matches_sql(spark):
    folder = data_dir("sf0.01")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW accepted_events AS SELECT * FROM read_parquet('{folder}/accepted_events.parquet')")
    expected = sorted(con.execute(ACCEPTED_HISTORY_SQL).fetchall())
    got = sorted(tuple(r) for r in jobs.history_scan(spark, folder).collect())
    assert got == expected

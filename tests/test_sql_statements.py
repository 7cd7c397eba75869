"""Tests that jobs requiring no JSON parsing match the reference SQL file next to their code."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

import trackloom
from tests.builders import assert_rows
from trackloom.jobs import available_jobs
from trackloom.sources.tables import SCHEMAS

_FILES = sorted(Path(trackloom.__file__).parent.rglob("*.sql"))
STATEMENTS = {
    path.stem: path.read_text() for path in _FILES if path.stem in available_jobs()
}


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(spark, data, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{data.folder}/{table}.parquet").create_view(table)
        expected = connection.sql(STATEMENTS[name])
        result = available_jobs()[name](spark, data.folder)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())

"""Tests that each job with a reference ``.sql`` file matches that query's result in DuckDB."""

from pathlib import Path

import pytest

import plugmart
from plugmart.cli import JOBS
from tests.support import assert_matches_sql

PACKAGE_DIR = Path(plugmart.__file__).parent
SQL_FILES = sorted(
    file
    for folder in ("plans", "streaming")
    for file in (PACKAGE_DIR / folder).rglob("*.sql")
)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, data_dir, sql_file):
    assert_matches_sql(
        JOBS[sql_file.stem](spark, data_dir),
        sql_file.read_text(encoding="utf-8"),
        data_dir,
    )

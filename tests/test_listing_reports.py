"""Landing-listing reports equal their DuckDB statements; spot checks of the listing rules."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.conftest import assert_same_rows, data_dir, duck, spark_rows
from tripyard import jobs
from tripyard.sources import listing_sql as ref

CASES = {
    "landing_file_names": ref.LANDING_FILE_NAMES,
    "pending_files": ref.PENDING_FILES,
    "missing_months": ref.MISSING_MONTHS,
    "file_arrival_lag": ref.FILE_ARRIVAL_LAG,
    "files_changed_after_load": ref.FILES_CHANGED_AFTER_LOAD,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    tables = data_dir(folder)
    actual = spark_rows(getattr(jobs, name)(spark, tables))
    expected = [tuple(r) for r in duck(tables).execute(CASES[name]).fetchall()]
    assert_same_rows(actual, expected)

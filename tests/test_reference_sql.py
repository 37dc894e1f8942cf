"""Every exactly-defined job against its DuckDB reference statement on shared test tables."""

import os

import pytest

from compare import diff, duck_rows, duckdb_for, spark_rows
from reelsmith.plans import jobs, reference_sql

FOLDERS = ["sf0.001", "odd"]
ORDERED = {"rating_by_year", "top_genres", "top_movies_min_support"}


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", reference_sql.names())
def test_job_matches_reference(spark, folder, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duck_rows(duckdb_for(folder), reference_sql.reference_sql(name))
    if name in ORDERED:
        assert got == want
    else:
        assert sorted(got, key=repr) == sorted(want, key=repr), diff(got, want)

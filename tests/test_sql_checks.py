"""Each job with a SQL statement of its result is compared with it, row for row.

The SQL files beside the jobs state what a job returns in plain relational terms;
DuckDB runs them over the same Parquet tables and the two result sets must match.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from pitwall.plans import jobs

from .duck import connect
from .frames import diff, rows_of_pandas, rows_of_spark

SQL_DIR = Path(jobs.__file__).parent / "sql"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def dataset(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def duck(dataset):
    return connect(dataset)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, dataset, duck, name):
    job = getattr(jobs, name)
    got = job(spark, dataset)
    want = duck.execute((SQL_DIR / f"{name}.sql").read_text()).df()
    assert sorted(got.columns) == sorted(want.columns), (got.columns, list(want.columns))
    cols = list(want.columns)
    left, right = rows_of_spark(got, cols), rows_of_pandas(want, cols)
    assert left == right, diff(left, right)

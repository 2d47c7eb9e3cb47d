"""Every query that has reference SQL, against that SQL run by DuckDB over the
same tables, compared as multisets of rows."""

from pathlib import Path

import duckdb
import pytest

import wattbook
from wattbook.plans import jobs, write_jobs
from wattbook.streaming import jobs as stream_jobs

from .compare import multiset_diff, rows_of_duckdb, rows_of_spark
from .conftest import data_dir

TABLES = ["places", "meters", "readings", "ledger_period", "submissions",
          "onboarding_feed", "retirements", "place_priority"]
SQL_FILES = {p.stem: p for p in Path(wattbook.__file__).parent.rglob("*.sql")}


def job_for(name):
    for module in (jobs, write_jobs, stream_jobs):
        if hasattr(module, f"{name}_job"):
            return getattr(module, f"{name}_job")
    raise LookupError(name)


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL_FILES))
def test_matches_reference_sql(spark, dataset, name):
    folder = data_dir(dataset)
    got = rows_of_spark(job_for(name)(spark, folder))
    expected = rows_of_duckdb(duck(folder), SQL_FILES[name].read_text())
    extra, missing = multiset_diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])

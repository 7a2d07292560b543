"""Every job that has a plain-SQL statement returns the same rows as DuckDB
running that statement, on the smallest scale and on the odd-rows copy."""

import pytest

from starloom.catalog import jobs
from starloom.plans import sqltext
from support import data_dir, diff, duck, duck_rows, spark_rows

NAMES = [n for n in sqltext.available() if n in jobs()]
SCALES = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {scale: duck(data_dir(scale)) for scale in SCALES}


def test_every_statement_names_a_job():
    assert set(sqltext.available()) <= set(jobs())


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, connections, name, scale):
    df = jobs()[name](spark, data_dir(scale))
    got = spark_rows(df)
    want = duck_rows(connections[scale], sqltext.statement(name), df.columns)
    assert got == want, diff(got, want)

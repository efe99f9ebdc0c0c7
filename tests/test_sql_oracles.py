"""Spark queries against DuckDB SQL that states their result."""

import duckdb
import pytest

from firmkit.operators import sql
from firmkit.plans import queries as q

from compare import assert_same

TABLES = ("key_lines", "captured_pages", "result_rows")


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(base):
    c = duckdb.connect()
    c.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        c.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    yield c
    c.close()


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql(name, spark, base, con):
    got = getattr(q, name)(spark, base).toPandas()
    want = con.sql(sql.load(name)).df()
    assert_same(got, want)

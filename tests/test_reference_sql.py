"""Each job with reference SQL returns the same rows as that SQL in DuckDB."""

from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from costcube.plans import jobs, oracle

TABLES = ["usage_records", "usage_tags", "usage_exports", "export_rows"]
SQL = oracle.reference_sql()


def _norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, duck, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.01")
    cols = df.columns
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in df.collect())
    res = duck.execute(SQL[name])
    dcols = [d[0] for d in res.description]
    assert sorted(dcols) == sorted(cols)
    idx = [dcols.index(c) for c in cols]
    expected = Counter(tuple(_norm(r[i]) for i in idx) for r in res.fetchall())
    assert got == expected

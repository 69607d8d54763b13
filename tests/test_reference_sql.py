"""Every ledger query against its DuckDB reference SQL, on the small and the odd tables."""

import duckdb
import pytest

from erario.operators.reference_sql import reference_sql, reference_sql_names
from erario.plans import batch, jobs
from tests.helpers import assert_same_rows

# Queries whose result order is part of their definition.
ORDERED = {
    "coverage", "complete_years", "distinct_years", "execution_rate", "execution_rate_top20",
    "execution_ranking", "execution_ranking_complete_years", "per_capita", "focus_vs_mean",
    "subfunction_breakdown", "coverage_report", "ranking_report", "stage_totals",
}

TABLES = ("ledger", "budget_functions", "budget_subfunctions")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, folder, duck, name):
    job = getattr(jobs, name, None) or getattr(batch, name)
    df = job(spark, folder)
    result = duck.execute(reference_sql(name))
    assert df.columns == [d[0] for d in result.description]
    assert_same_rows(df.collect(), result.fetchall(), ordered=name in ORDERED)

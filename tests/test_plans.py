"""Check every plan against the brute-force reference model on realistic, edge-case and empty tables.

Plans with a SQL equivalent are also compared with DuckDB.
"""

import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pytest

from logweir.plans.catalog import all_plans, equivalent_sql
from tests.model.checks import assert_matches_model
from tests.support import arrow_to_rows, assert_rows_equal, collect_rows

PLANS = all_plans()
EXPECTED_COLUMNS = json.loads((Path(__file__).parent / "plan_columns.json").read_text())


@pytest.fixture(scope="module")
def runs(request, spark, data_dirs):
    """Yield futures for the selected plans' dtypes and rows. Each is small, so several run at once."""

    def run_plan(name, dataset):
        result_df = PLANS[name](spark, data_dirs[dataset])
        return result_df.dtypes, collect_rows(result_df)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_plan, *case) for case in dict.fromkeys(selected_cases)}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", PLANS)
@pytest.mark.parametrize("tables", ["awkward", "empty", "sf0.01"])
def test_plan_matches_reference_model(runs, data_dirs, name, tables):
    dtypes, rows = runs[name, tables].result()
    assert ", ".join(map(" ".join, dtypes)) == EXPECTED_COLUMNS[name]
    assert_matches_model(name, data_dirs[tables], rows)


@pytest.mark.parametrize("name", equivalent_sql())
@pytest.mark.parametrize("tables", ["sf0.01"])
def test_plan_matches_equivalent_sql(runs, data_dirs, name, tables):
    with duckdb.connect() as connection:
        for table_path in Path(data_dirs[tables]).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = arrow_to_rows(
            connection.sql(equivalent_sql()[name]).to_arrow_table()
        )
    assert_rows_equal(runs[name, tables].result()[1], expected)

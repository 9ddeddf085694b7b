"""Tests for the catalog queries against hand-computed results."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from skyledger import schemas
from skyledger.plans.catalog import discover_queries
from tests.builders import arrow_table, collect_sorted_tuples
from tests.worked_examples import EXAMPLES


def result_of(spark, name: str, folder) -> list[tuple]:
    example = EXAMPLES[name]
    for table_name, rows in example.tables.items():
        schema = getattr(schemas, table_name.upper())
        pq.write_table(arrow_table(schema, rows), folder / f"{table_name}.parquet")
    result_df = discover_queries()[name](spark.newSession(), str(folder)).filter(
        example.where
    )
    return [
        tuple(str(value) if isinstance(value, dt.date) else value for value in row)
        for row in collect_sorted_tuples(result_df, *example.columns.split())
    ]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each mostly waits on small Spark jobs."""
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(5)
    folders = {name: tmp_path_factory.mktemp(name) for name in names}
    yield {name: pool.submit(result_of, spark, name, folders[name]) for name in names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_matches_hand_computed_result(results, name):
    expected = [pytest.approx(row, abs=1e-9) for row in EXAMPLES[name].expected]
    assert results[name].result() == expected

"""Compare catalog queries with their DuckDB reference SQL on typical, edge-case and empty data."""

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from threading import Lock

import pytest

from skyledger.plans import ingest_sql
from skyledger.plans.catalog import discover_queries
from tests.awkward_tables import write_empty_tables
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
# All sessions share the Spark catalog, so only one thread at a time may register its views.
CATALOG_LOCK = Lock()


def get_reference_sql(name: str) -> str | None:
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


def compare(spark, name: str, folder: str) -> None:
    with CATALOG_LOCK if name == "shared_views" else nullcontext():
        result_df = QUERIES[name](spark.newSession(), folder)
    if name == "load_status":
        assert_matches_sql(result_df.drop("error"), ingest_sql.LOAD_OUTCOMES, folder)
    elif reference_sql := get_reference_sql(name):
        assert_matches_sql(result_df, reference_sql, folder)
    else:
        result_df.toArrow()


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since each mostly waits on small Spark jobs."""
    data_dirs = {
        "ordinary": data_dir,
        "awkward": awkward_dir,
        "empty": write_empty_tables(tmp_path_factory.mktemp("empty")),
    }
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [item.callspec.params for item in selected_items]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], data_dirs[case["tables"]]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


QUERIES_WITH_SQL = [
    name for name in QUERIES if name == "load_status" or get_reference_sql(name)
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["ordinary", "awkward", "empty"])
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_reference_sql_runs_on_edge_case_tables(
    comparisons, name, tables
):
    comparisons[name, tables].result()

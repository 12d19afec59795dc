"""Tests that each query with a reference SQL statement returns exactly the same result."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from starmart.queries.catalog import QUERIES
from tests import awkward
from tests.compare import assert_results_equal, run_sql
from tests.shop import Shop

QUERIES_WITH_SQL = {
    name: (query, statement)
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
ORDERED_QUERIES = {"monthly_sales_star", "monthly_sales_source", "top_orders"}
# These queries join lines to orders, which uses a separate plan for large inputs without order skew.
ORDER_LINE_QUERIES = [
    "incremental_load",
    "reconcile_monthly_sales",
    "sales_rollup",
    "account_for_order_lines",
    "audit_order_totals",
    "allocate_header_amounts",
    "margin_at_historic_cost",
    "stream_fact_load",
]
CASES = [
    *((name, "sample", "small") for name in QUERIES_WITH_SQL),
    *((name, "sample", "large") for name in ORDER_LINE_QUERIES),
    *((name, "awkward", "large") for name in QUERIES_WITH_SQL),
]


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    shop = awkward.populate_edge_cases(
        Shop(spark, tmp_path_factory.mktemp("awkward")), seed=1
    )
    return {"sample": f"{data_dir}/sf0.01", "awkward": shop.source().folder}


@pytest.fixture(scope="module")
def results(request, spark, large_spark, folders):
    """Run the selected cases concurrently and yield their futures, keyed by case."""

    def run_case(name, dataset, plan_mode):
        query, _ = QUERIES_WITH_SQL[name]
        return query(
            large_spark if plan_mode == "large" else spark, folders[dataset]
        ).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(run_case, *case)
        for case in (t.callspec.params["case"] for t in tests)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(results, folders, case):
    name, dataset, _ = case
    _, statement = QUERIES_WITH_SQL[name]
    assert_results_equal(
        results[case].result(),
        run_sql(folders[dataset], statement),
        name in ORDERED_QUERIES,
    )

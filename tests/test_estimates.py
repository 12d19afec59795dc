"""Tests for estimates against exact results, and models against baselines on held-out orders."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from itertools import count

import pytest

from starmart.plans import forecasts
from starmart.queries import estimates
from starmart.queries.shared_sql import SOURCE_VIEWS
from tests import awkward
from tests.compare import collect_sorted_rows, run_sql
from tests.shop import IN_1, IN_2, Shop


@pytest.fixture(scope="module", params=["sf0.1", "awkward"])
def folder(request, spark, data_dir, tmp_path_factory):
    if request.param == "awkward":
        return (
            awkward.populate_edge_cases(
                Shop(spark, tmp_path_factory.mktemp("awkward")), 3
            )
            .source()
            .folder
        )
    return f"{data_dir}/{request.param}"


def query_exact_results(folder, statement, key_size):
    rows = (
        tuple(row.values())
        for row in run_sql(folder, SOURCE_VIEWS + statement).to_pylist()
    )
    return {row[:key_size]: row[key_size:] for row in rows}


def collect_by_key(df, key_size):
    rows = df.collect()
    values_by_key = {tuple(row[:key_size]): tuple(row[key_size:]) for row in rows}
    assert len(values_by_key) == len(rows)
    return values_by_key


def test_distinct_counts_are_within_five_percent(spark, folder):
    statement = """
        SELECT year, month, category, count(*), count(DISTINCT customer_id),
               count(DISTINCT product_id)
        FROM sales JOIN products USING (product_id) WHERE order_date IS NOT NULL
        GROUP BY year, category, ROLLUP (month)"""
    exact = query_exact_results(folder, statement, 3)
    estimated = collect_by_key(estimates.approx_distinct_buyers(spark, folder), 3)
    assert estimated.keys() == exact.keys()
    for key, (line_count, *distinct_counts) in exact.items():
        assert estimated[key][0] == line_count
        assert list(estimated[key][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    statement = """
        SELECT year, ship_method, measure, list(value ORDER BY value)
        FROM (UNPIVOT (SELECT year(order_date) AS year, ship_method, total_due::DOUBLE AS total_due,
                              (ship_date::DATE - order_date::DATE)::DOUBLE AS days_to_ship
                       FROM headers WHERE order_date IS NOT NULL)
              ON total_due, days_to_ship INTO NAME measure VALUE value)
        GROUP BY ALL"""
    exact = query_exact_results(folder, statement, 3)
    estimated = collect_by_key(estimates.approx_order_percentiles(spark, folder), 3)
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        group_size, *percentiles = estimated[key]
        assert group_size == len(values)
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in values
            assert bisect_right(values, value) >= (quantile - 0.005) * group_size
            assert bisect_left(values, value) <= (quantile + 0.005) * group_size


def test_hot_keys_match_one_percent_threshold_within_tolerance(spark, folder):
    statement = """
        SELECT year, kind, member_id, count(*), max(year_lines)
        FROM (UNPIVOT (SELECT year, product_id AS product, customer_id AS customer,
                              count(*) OVER (PARTITION BY year) AS year_lines
                       FROM sales WHERE order_date IS NOT NULL)
              ON product, customer INTO NAME kind VALUE member_id)
        GROUP BY ALL"""
    exact = query_exact_results(folder, statement, 3)
    estimated = collect_by_key(estimates.approx_hot_keys(spark, folder), 3)
    assert estimated.keys() >= {
        key for key, (n, total) in exact.items() if n >= 0.01 * total
    }
    for key, (estimated_count, year_lines) in estimated.items():
        line_count, total = exact[key]
        assert year_lines == total
        assert line_count >= 0.008 * total
        assert abs(estimated_count - line_count) <= 0.002 * total


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_shipping_predictions_beat_ship_method_median_baseline(spark, data_dir, size):
    statement = """,
        orders AS (
            SELECT *, if(ship_date::DATE - order_date::DATE BETWEEN 0 AND 180,
                         ship_date::DATE - order_date::DATE, NULL) AS days
            FROM headers WHERE order_date IS NOT NULL),
        training AS (FROM orders WHERE year(order_date) < 2026 AND days IS NOT NULL)
        SELECT order_id, days, coalesce(usual, (SELECT median(days) FROM training))
        FROM orders ANTI JOIN training USING (order_id)
        LEFT JOIN (SELECT ship_method, median(days) AS usual FROM training GROUP BY ALL)
            USING (ship_method)"""
    folder = f"{data_dir}/{size}"
    baseline = query_exact_results(folder, statement, 1)
    model_results = collect_by_key(estimates.predict_days_to_ship(spark, folder), 1)
    assert {k: v[0] for k, v in model_results.items()} == {
        k: v[0] for k, v in baseline.items()
    }
    assert all(0 <= predicted <= 180 for _, predicted in model_results.values())

    def sum_absolute_errors(results):
        return sum(
            abs(days - predicted)
            for days, predicted in results.values()
            if days is not None
        )

    assert sum_absolute_errors(model_results) < 0.7 * sum_absolute_errors(baseline)


def test_shipping_predictions_require_training_data_and_handle_unseen_inputs(shop):
    shop.order(1, IN_2, ship_date=IN_2 + timedelta(days=99), ship_method=77)
    shop.order(2, ship_date=IN_1 - timedelta(days=1))
    assert forecasts.predict_shipping_days(shop.source(), IN_2.year).isEmpty()
    shop.order(3, ship_date=IN_1 + timedelta(days=4), ship_method=1)
    predictions = forecasts.predict_shipping_days(shop.source(), IN_2.year)
    assert collect_sorted_rows(predictions) == [(1, 99, 4.0), (2, None, 4.0)]


def test_forecast_beats_prior_year_monthly_mean_baseline(spark, data_dir):
    statement = """
        SELECT category, year, month, count(DISTINCT order_id)
        FROM sales JOIN products USING (product_id) WHERE year BETWEEN 2019 AND 2026 GROUP BY ALL"""
    folder = f"{data_dir}/sf0.1"
    orders = {
        key: value
        for key, (value,) in query_exact_results(folder, statement, 3).items()
    }
    results = collect_by_key(estimates.forecast_category_orders(spark, folder), 2)
    months = range(1, 13)
    assert results.keys() == {
        (name, m) for name, year, _ in orders if year < 2026 for m in months
    }
    forecast_error = baseline_error = 0
    for (category, month), (actual, forecast) in results.items():
        assert actual == orders.get((category, 2026, month), 0)
        assert forecast >= 0
        forecast_error += abs(actual - forecast)
        monthly_mean = sum(orders.get((category, 2025, m), 0) for m in months) / 12
        baseline_error += abs(actual - monthly_mean)
    assert forecast_error < 0.5 * baseline_error


def test_forecast_has_no_data_leakage_from_target_year(shop):
    order_ids = count(1)
    for year in (2019, 2019, 2019, 2020):
        shop.sale(next(order_ids), datetime(year, 3, 1))
    before = collect_sorted_rows(forecasts.forecast_orders(shop.source(), [2019, 2020]))
    shop.product(2, category_id=21)
    for product_id in (1, 1, 2):
        shop.sale(next(order_ids), datetime(2021, 3, 1), product_id)
    after = collect_sorted_rows(forecasts.forecast_orders(shop.source(), [2019, 2020]))
    assert [row[:3] for row in after] == [
        ("Tools", m, 2 * (m == 3)) for m in range(1, 13)
    ]
    assert [row[3] for row in after] == [row[3] for row in before]
    assert all(row[3] >= 0 for row in after)

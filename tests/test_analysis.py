"""Edge case tests for the star schema reports, using hand-written rows."""

from datetime import date, datetime

from starmart.queries import groupings, reports
from starmart.sources import order_tables as src
from tests.shop import IN_1, IN_4


def test_rollup_measures_are_additive_except_customer_count(shop, ask):
    shop.sale(1, datetime(2020, 3, 31))
    shop.line(2, 1, order_qty="2.9", line_total=None)
    shop.sale(3, datetime(2020, 4, 1))
    period = ("level", "year", "quarter", "month")
    counts = ("line_count", "order_count")
    assert ask(
        reports.sales_rollup, *period, *counts, "customer_count", "gross_sales"
    ) == [
        ("all", None, None, None, 3, 2, 1, 40),
        ("month", 2020, 1, 3, 2, 1, 1, 30),
        ("month", 2020, 2, 4, 1, 1, 1, 10),
        ("quarter", 2020, 1, None, 2, 1, 1, 30),
        ("quarter", 2020, 2, None, 1, 1, 1, 10),
        ("year", 2020, None, None, 3, 2, 1, 40),
    ]


def test_daily_calendar_includes_days_without_sales(shop, ask):
    shop.sale(1)
    shop.line(2, 1, order_qty=4)
    days = ask(
        reports.daily_sales_calendar, "date_key", "order_count", "quantity", "net_sales"
    )
    assert len(days) == 11_323
    assert [day for day in days if day[1:] != (0, 0, 0)] == [(20200615, 1, 5, 20)]


def test_yoy_growth_requires_sales_in_same_month_of_prior_year(shop, ask):
    shop.customer(2)
    months = [
        (2019, 1, 0),
        (2019, 3, 10),
        (2020, 1, 5),
        (2020, 2, 7),
        (2020, 3, 15),
        (2022, 3, 1),
    ]
    for order_id, (year, month, amount) in enumerate(months):
        shop.order(order_id, datetime(year, month, 1), customer_id=2)
        shop.line(order_id, order_id, line_total=amount)
    assert ask(reports.year_over_year_sales) == [
        (2019, 1, None, "Tools", 0, 0, None, None),
        (2019, 3, None, "Tools", 10, 10, None, None),
        (2020, 1, None, "Tools", 5, 5, 0, None),
        (2020, 2, None, "Tools", 7, 12, None, None),
        (2020, 3, None, "Tools", 15, 27, 10, 0.5),
        (2022, 3, None, "Tools", 1, 1, None, None),
    ]


def test_top_products_break_ties_by_id_and_compute_share_of_all_sales(shop, ask):
    shop.order(1)
    for product_id in range(2, 14):
        shop.product(product_id)
        shop.line(
            product_id,
            1,
            product_id=product_id,
            line_total=9 if product_id == 13 else 1,
        )
    assert ask(reports.top_products_by_country, "position", "product_id", "share") == [
        (1, 13, 0.45),
        *((rank, rank, 0.05) for rank in range(2, 11)),
    ]


def test_customer_summary_counts_totals_once_and_includes_customers_without_orders(
    shop, ask
):
    shop.customer(2)
    shop.customer(3, modified_date=None)
    shop.sale(1)
    shop.line(2, 1, order_qty=2, unit_price_discount="0.5")
    shop.sale(3, datetime(2021, 1, 2), total_due=None)
    assert ask(reports.customer_sales_summary) == [
        (1, 2, 1, date(2020, 6, 15), date(2021, 1, 2), 100, 40, 0.25),
        (2, 0, 0, None, None, 0, 0, None),
    ]


def test_recovered_headers_count_amounts_once_and_exclude_rejected_lines(shop, ask):
    shop.sale(1, sub_total=40, freight=None)
    shop.line(2, 1)
    shop.line(3, 1, product_id=404)
    shop.order(4, sub_total=0)
    shop.line(4, 4, order_qty=None)
    assert ask(reports.recover_order_headers) == [
        (1, 1, 20200615, 20200615, 40, 6, None, 100, 2, 2, 20, 20, 0.5),
        (4, 1, 20200615, 20200615, 0, 6, 4, 100, 1, None, None, 10, None),
    ]


def test_weekly_report_allows_week_54_and_splits_weeks_at_year_boundary(shop, ask):
    shop.sale(1, datetime(2000, 12, 31), ship_date=datetime(2001, 1, 1))
    shop.line(2, 1)
    shop.sale(3, datetime(2000, 12, 30), ship_date=None)
    assert ask(reports.weekly_orders_and_shipments) == [
        (2000, 53, 1, 10, 1, 10),
        (2000, 54, 1, 20, 0, 0),
        (2001, 1, 0, 0, 1, 20),
    ]


def test_order_is_open_through_day_before_ship_date(shop, ask):
    shop.sale(1, ship_date=datetime(2020, 6, 17))
    shop.line(2, 1)
    shop.sale(3, datetime(2020, 6, 16), ship_date=datetime(2020, 6, 18), total_due=None)
    for order_id, ship_date in enumerate([None, IN_1, datetime(2020, 6, 1)], start=4):
        shop.sale(order_id, ship_date=ship_date)
    assert ask(reports.daily_open_orders) == [
        (date(2020, 6, 15), "Norland", 1, 100),
        (date(2020, 6, 16), "Norland", 2, 100),
        (date(2020, 6, 17), "Norland", 1, 0),
    ]


def test_category_change_restates_sales_and_fails_verification_for_earlier_year(
    shop, ask
):
    [product] = shop.rows[src.PRODUCT.name]
    shop.add(
        src.PRODUCT_EDITS,
        **product | {"category_id": 21, "modified_date": IN_4},
        edit_id=1,
    )
    shop.sale(1)
    shop.sale(2, IN_4)
    assert ask(reports.restate_category_sales) == [
        (2020, "Tools", "Garden", True, 1, 1, 10),
        (2023, "Garden", "Garden", False, 1, 1, 10),
    ]
    shop.sale(3, order_date=None)
    shop.sale(4, datetime(2024, 1, 1))
    shop.line(5, 4)
    assert ask(reports.verify_incremental_warehouse) == [
        (None, 1, 0, 0, 0, 1, 0, False),
        (2020, 1, 1, 0, 0, 1, 1, False),
        (2023, 1, 1, 1, 0, 0, 0, True),
        (2024, 1, 1, 0, 1, 0, 0, False),
    ]


def test_category_subtree_counts_each_member_once_despite_cycles(shop, ask):
    for category_id, parent in [(31, 32), (32, 31), (111, 11)]:
        shop.add(src.CATEGORY, category_id=category_id, parent_category_id=parent)
    for product_id, category_id in [(2, 111), (3, 31), (4, 404)]:
        shop.product(product_id, category_id=category_id)
    for product_id in (1, 2, 2, 3, 4):
        shop.line(product_id, None, product_id=product_id, line_total=product_id)
    assert ask(groupings.category_tree_sales) == [
        (1, "Tools", 4, 2, 0, 3),
        (2, "Garden", 2, 0, 0, 0),
        (11, "Saws", 2, 2, 1, 3),
        (12, "Awls", 1, 0, 0, 0),
        (21, "Saws", 1, 0, 0, 0),
        (31, None, 2, 1, 3, 3),
        (32, None, 2, 1, 0, 3),
        (111, None, 1, 1, 2, 2),
    ]

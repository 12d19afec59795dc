"""Tests for the monthly report, its summary table, and source-to-star reconciliation."""

from datetime import datetime

from pyspark.sql import functions as F

from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow
from starmart.plans import monthly_sales, repairs, verification
from starmart.plans.load import run_load
from starmart.plans.model import MONTHLY_SUMMARY
from starmart.plans.star import StarSchema
from starmart.sources import order_tables as src
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2, RUN_1, RUN_2


def compare_source_to_star(source, star):
    return monthly_sales.compare_reports(
        monthly_sales.build_source_report(source), monthly_sales.from_star(star)
    )


def test_order_is_counted_in_full_in_each_of_its_categories(shop):
    shop.product(2, category_id=21)
    shop.product(3, category_id=1)
    shop.order(1, ship_date=datetime(2020, 6, 27))
    shop.line(1, order_id=1, order_qty=3, unit_price_discount="0.2")
    shop.line(2, order_id=1, product_id=2, order_qty=2)
    shop.line(3, order_id=1, product_id=2, order_qty=-2)
    shop.sale(4, ship_date=datetime(2020, 6, 26))
    shop.sale(5, product_id=3, batch_month=13, total_due=0)
    source = shop.source()
    expected = [
        (2020, 6, "Norland", None, 1, 0, 10, 0.0, None, None, None),
        (2020, 6, "Norland", "Garden", 1, 100, 0, None, -3, 0.06, 0.04),
        (2020, 6, "Norland", "Tools", 2, 200, 40, 0.15, -3, 0.06, 0.04),
    ]
    star = StarSchema.preview(source, LoadWindow(MIN_TIMESTAMP, RUN_1))
    assert list(map(tuple, monthly_sales.from_star(star).collect())) == expected
    assert (
        list(map(tuple, monthly_sales.build_source_report(source).collect()))
        == expected
    )


def test_reports_match_after_initial_and_incremental_loads(shop, store):
    shop.product(2, category_id=21)
    for line_id in range(1, 13):
        shop.sale(line_id, IN_1.replace(month=line_id), product_id=1 + line_id % 2)
    run_load(shop.source(), store, initial=True, job_time=RUN_1)

    shop.edit(src.PRODUCT, 1, list_price=11, modified_date=IN_2)
    shop.edit(src.PRODUCT, 2, sell_end_date=IN_2, modified_date=IN_2)
    shop.product(3, modified_date=IN_2)
    shop.edit(src.ADDRESS, 10, country_region="Sudland")
    shop.edit(src.CUSTOMER, 1, modified_date=IN_2)
    shop.customer(2, modified_date=IN_2)
    shop.office(2, address_id=20, country="Ostland")
    for line_id in range(21, 33):
        sale_date = IN_2.replace(month=line_id - 20)
        shop.sale(
            line_id, sale_date, product_id=1 + line_id % 3, customer_id=1 + line_id % 2
        )
    source = shop.source()
    run_load(source, store, job_time=RUN_2)

    star = StarSchema.stored(store.snapshot())
    assert (
        collect_sorted_rows(compare_source_to_star(source, star), "status")
        == [("equal",)] * 24
    )
    assert verification.classify_report_differences(source, star).isEmpty()


def test_reconciliation_detects_and_classifies_every_mismatch_type(shop, store):
    """Each sale is in a separate month, and its line ID equals the month number."""
    sale_dates = {line_id: IN_1.replace(month=line_id) for line_id in range(1, 11)}
    for customer_id in (2, 3, 4):
        shop.customer(customer_id)
    shop.office(3, address_id=30, country="Norland")
    shop.office(3, address_id=31, country="Norland")
    shop.office(4, address_id=40, country="Norland")
    shop.product(2)
    overrides = {
        2: {"ship_date": None},
        3: {"customer_id": 2},
        4: {"customer_id": 3},
        5: {"product_id": 2},
        6: {"ship_date": datetime(2031, 1, 1)},
        7: {"customer_id": 4},
    }
    for line_id, sale_date in sale_dates.items():
        shop.sale(line_id, sale_date, **overrides.get(line_id, {}))
    shop.edit(src.ORDER_LINE, 8, order_qty="1.5")
    run_load(shop.source(), store, job_time=RUN_1)

    shop.edit(src.PRODUCT, 2, category_id=21)
    shop.edit(src.ADDRESS, 40, country_region="Sudland")
    shop.edit(src.ORDER_HEADER, 9, freight=5)
    shop.remove(src.ORDER_LINE, 10)
    source = shop.source()
    star = StarSchema.stored(store.snapshot())
    assert collect_sorted_rows(
        compare_source_to_star(source, star), "month", "status"
    ) == [
        (1, "equal"),
        (2, "different"),
        (3, "star_only"),
        (4, "different"),
        (5, "source_only"),
        (5, "star_only"),
        (6, "source_only"),
        (7, "source_only"),
        (7, "star_only"),
        (8, "different"),
        (9, "different"),
        (10, "star_only"),
    ]
    assert collect_sorted_rows(
        verification.classify_report_differences(source, star), "line_id", "cause"
    ) == [
        (2, "missing_ship_date"),
        (3, "no_office"),
        (4, "several_offices"),
        (5, "other_category"),
        (6, "not_loaded"),
        (7, "other_country"),
        (8, "fractional_quantity"),
        (9, "edited_since_load"),
        (10, "not_in_source"),
    ]


def test_integrity_check_counts_violations_in_invalid_star_schema(shop):
    shop.sale(1)
    shop.sale(2)
    valid_star = StarSchema.preview(shop.source(), LoadWindow(MIN_TIMESTAMP, RUN_1))
    orphan_facts_df = valid_star.facts.limit(1).withColumn(
        "customer_key", F.explode(F.lit([404, None]))
    )
    invalid_star = StarSchema(
        valid_star.facts.union(orphan_facts_df),
        valid_star.customers,
        valid_star.products.union(valid_star.products),
        valid_star.calendar,
    )
    assert collect_sorted_rows(
        verification.integrity(invalid_star).filter("violations > 0")
    ) == [
        ("dim_product", "unbroken_versions", 2, 1),
        ("dim_product", "unique_key", 2, 1),
        ("fact_sales", "known_customer_key", 4, 1),
        ("fact_sales", "required_customer_key", 4, 1),
        ("fact_sales", "unique_key", 4, 2),
    ]


def test_summary_refresh_reflects_backfills_address_changes_and_reloads(shop, store):
    def refresh_and_list_files():
        monthly_sales.refresh_summary(store)
        summary_df = store.read(MONTHLY_SUMMARY)
        expected_df = monthly_sales.from_star(StarSchema.stored(store.snapshot()))
        assert collect_sorted_rows(
            summary_df.drop("refreshed_at")
        ) == collect_sorted_rows(expected_df)
        return set(summary_df.inputFiles())

    shop.sale(1)
    shop.customer(2)
    shop.sale(2, IN_1.replace(month=7), customer_id=2)
    shop.sale(3, modified_date=None)
    run_load(shop.source(), store, job_time=RUN_1)
    initial_files = refresh_and_list_files()
    assert refresh_and_list_files() == initial_files

    repairs.backfill(shop.source(), store)
    files_after_backfill = refresh_and_list_files()
    (unchanged_file,) = files_after_backfill & initial_files
    assert "month=7" in unchanged_file

    shop.office(2, address_id=20, country="Sudland")
    shop.edit(src.CUSTOMER, 2, modified_date=IN_2)
    run_load(shop.source(), store, job_time=RUN_2)
    (unchanged_file,) = refresh_and_list_files() & files_after_backfill
    assert "month=6" in unchanged_file

    shop.remove(src.ORDER_LINE, 2)
    repairs.reload_year(shop.source(), store, IN_1.year)
    assert len(refresh_and_list_files()) == 1

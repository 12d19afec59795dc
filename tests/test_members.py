"""Edge-case tests for the customer and product jobs, using hand-written rows."""

from datetime import datetime
from decimal import Decimal

from starmart.queries import dimensions, maintenance
from starmart.queries.scenario import FIRST_RUN
from starmart.sources import order_tables as src
from tests.shop import IN_1, IN_2, IN_3, IN_4


def add_address_link(
    shop, customer_id, address_id, address_type="Main Office", stamp=None
):
    ids = {"customer_id": customer_id, "address_id": address_id}
    shop.add(
        src.CUSTOMER_ADDRESS, **ids, address_type=address_type, modified_date=stamp
    )


def test_repricing_rounds_half_away_from_zero_and_marks_null_amounts_updated(shop, ask):
    shop.edit(src.PRODUCT, 1, standard_cost="-0.0015", list_price="0.0015")
    shop.product(2, standard_cost=None, list_price=None, modified_date=IN_4)
    shop.product(3, sell_end_date=datetime(2099, 1, 1))
    columns = ("product_id", "standard_cost", "list_price", "modified_date", "updated")
    assert ask(maintenance.reprice_products, *columns) == [
        (1, Decimal("-0.0017"), Decimal("0.0017"), datetime(2023, 3, 1), True),
        (2, None, None, datetime(2023, 3, 1), True),
        (3, 6, 10, IN_1, False),
    ]


def test_retires_only_products_older_than_cutoff_with_no_sales_since(shop, ask):
    cutoff = datetime(2024, 6, 30)
    for product_id, start_date in [(2, IN_1), (3, cutoff), (4, None)]:
        shop.product(product_id, sell_start_date=start_date)
    shop.sale(1, datetime(2024, 6, 29))
    shop.line(2, None, cutoff)
    shop.order(3, cutoff)
    shop.line(3, 3, product_id=2, order_qty=0)
    unchanged_rows = [(product_id, None, IN_1, False) for product_id in (2, 3, 4)]
    assert ask(maintenance.end_product_sales) == [
        (1, cutoff, cutoff, True),
        *unchanged_rows,
    ]


def test_changed_address_link_updates_customer_timestamp_even_if_address_is_unknown(
    shop, ask
):
    shop.add(src.ADDRESS, address_id=11, modified_date=IN_4)
    for customer_id, modified_date in [(2, IN_1), (3, IN_1), (4, None), (5, IN_4)]:
        shop.customer(customer_id, modified_date=modified_date)
    add_address_link(shop, 1, 11, stamp=IN_4)
    add_address_link(shop, 2, 404, stamp=IN_4)
    add_address_link(shop, 3, 404, stamp=FIRST_RUN)
    add_address_link(shop, 4, 11)
    add_address_link(shop, 5, 11)
    assert ask(maintenance.touch_customers_with_changed_office) == [
        (1, IN_1, False),
        (2, datetime(2023, 4, 10), True),
        (3, IN_1, False),
        (4, datetime(2023, 4, 10), True),
        (5, IN_4, False),
    ]


def test_history_keeps_last_edit_per_timestamp_and_creates_version_on_revert(shop, ask):
    shop.log_edit(src.PRODUCT, 1, IN_1, list_price=11)
    shop.log_edit(src.PRODUCT, 1, IN_4, list_price=11)
    shop.log_edit(src.PRODUCT, 1, IN_2, list_price=11, color="")
    shop.log_edit(src.PRODUCT, 1, IN_3, list_price=11, name="Saw ")
    shop.log_edit(src.PRODUCT, 1, None, list_price=99)
    columns = ("version", "effective_start", "effective_end", "product_name", "price")
    assert ask(dimensions.rebuild_product_history, *columns) == [
        (1, IN_1, IN_3, "Saw", 11),
        (2, IN_3, IN_4, "Saw ", 11),
        (3, IN_4, None, "Saw", 11),
    ]


def test_drift_reports_changes_ignored_by_merges_up_to_last_load(shop, ask):
    shop.log_edit(src.PRODUCT, 1, IN_4, color="", weight=2, sell_end_date=IN_4)
    shop.log_edit(src.PRODUCT, 1, datetime(2027, 1, 1), product_number="N")
    assert ask(dimensions.find_product_drift) == [
        (1, "color", FIRST_RUN, IN_4),
        (1, "weight", FIRST_RUN, IN_4),
    ]


def test_change_log_sorts_null_timestamps_first_and_distinguishes_null_from_empty(
    shop, ask
):
    shop.log_edit(src.CUSTOMER, 1, IN_1, title="")
    shop.log_edit(src.CUSTOMER, 1, None, first_name="ann")
    shop.log_edit(src.CUSTOMER, 1, IN_2, title="")
    assert ask(dimensions.customer_change_log) == [
        (1, None, "first_name", IN_1, "ann", "Ann"),
        (1, 1, "title", IN_1, None, ""),
    ]


def test_descriptions_do_not_fall_back_to_other_links_or_languages(shop, ask):
    shop.product(2, model_id=5)
    shop.add(src.DESCRIPTION, description_id=8, description="Sharp")
    for desc_id, culture in [(7, "en"), (8, "EN "), (8, "en"), (8, "en-gb"), (8, None)]:
        shop.add(
            src.MODEL_DESCRIPTION, model_id=5, description_id=desc_id, culture=culture
        )
    assert ask(dimensions.localize_product_descriptions) == [
        (1, "en", 0, None, None),
        (1, "en-gb", 0, None, None),
        (2, "en", 2, 7, None),
        (2, "en-gb", 1, 8, "Sharp"),
    ]


def test_customers_with_any_known_office_are_returned_once(shop, ask):
    for customer_id in (2, 3, 4):
        shop.customer(customer_id)
    shop.office(1, address_id=11, country="Sudland")
    add_address_link(shop, 2, 1)
    add_address_link(shop, 2, 10, "MAIN OFFICE  ")
    add_address_link(shop, 3, 10, " Main Office")
    add_address_link(shop, 4, 404)
    add_address_link(shop, 404, 10)
    assert ask(dimensions.customers_with_office, "customer_id") == [(1,), (2,)]

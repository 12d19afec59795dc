"""Tests for source data quality checks, using hand-written boundary cases."""

from datetime import datetime, timedelta
from decimal import Decimal

from starmart.functions.dates import MIN_TIMESTAMP
from starmart.queries import quality
from starmart.queries.scenario import FIRST_RUN
from starmart.sources import order_tables as src
from tests.shop import IN_1, IN_4


def test_schema_check_counts_code_points_and_requires_int32_quantities(shop, ask):
    shop.customer(2, title="𝄞" * 8, first_name=" " + "x" * 46 + " ")
    shop.customer(3, title="Director ", first_name="x" * 47)
    quantities = [None, 2**31 - 1, -(2**31), 2**31, "0.5"]
    for line_id, quantity in [*enumerate(quantities)] * 2:
        shop.line(line_id, 1, order_qty=quantity)
    assert ask(quality.check_schema_fit) == [
        ("src_customer", 3, "full_name", "too_long", 51),
        ("src_customer", 3, "title", "too_long", 9),
        ("src_order_line", 3, "order_qty", "not_int", None),
        ("src_order_line", 4, "order_qty", "not_int", None),
    ]


def test_one_id_can_violate_multiple_key_constraints(shop, ask):
    shop.sale(1)
    assert ask(quality.check_keys) == []
    shop.product(2, sell_start_date=None)
    for _ in range(3):
        shop.line(2, None)
    assert ask(quality.check_keys) == [
        ("src_order_line", 2, "line_id", "duplicate_key", 3),
        ("src_order_line", 2, "order_id", "null_value", 3),
        ("src_product", 2, "sell_start_date", "null_value", 1),
    ]


def test_lookups_with_zero_or_multiple_distinct_matches_are_ambiguous(shop, ask):
    shop.customer(2)
    shop.customer(3)
    customer_addresses = [
        (1, 10, "Main Office"),
        (2, 8, "MAIN OFFICE "),
        (2, 7, "main office"),
    ]
    for customer_id, address_id, address_type in [
        *customer_addresses,
        (3, 10, " Main Office"),
    ]:
        shop.add(
            src.CUSTOMER_ADDRESS,
            customer_id=customer_id,
            address_id=address_id,
            address_type=address_type,
        )
    for _ in range(2):
        shop.sale(1, customer_id=2)
    assert ask(quality.find_ambiguous_lookups) == [
        ("description", 1, 0, None, 1),
        ("office", 2, 2, 7, 1),
        ("office", 3, 0, None, 0),
    ]


def test_totals_are_audited_after_rounding_half_away_from_zero(shop, ask):
    shop.order(1, sub_total="-0.0001", total_due="9.9999")
    shop.line(
        1, 1, unit_price="-0.0001", unit_price_discount="0.5", line_total="-0.0001"
    )
    shop.order(2, sub_total=10, total_due=20)
    shop.line(2, 2, unit_price_discount=None)
    shop.order(3, sub_total="0.0001", freight=None)
    assert ask(quality.audit_order_totals) == [
        (2, 1, 1, 0, 0),
        (3, 0, 0, Decimal("0.0001"), None),
    ]


def test_batch_summary_uses_inclusive_cutoff_and_counts_duplicates(shop, ask):
    after_cutoff = FIRST_RUN + timedelta(microseconds=1)
    for line_id, timestamp in [
        (1, after_cutoff),
        (2, None),
        (3, FIRST_RUN),
        (4, after_cutoff),
        (4, after_cutoff),
    ]:
        shop.line(line_id, 1, modified_date=timestamp)
    assert ask(quality.batch_summary) == [
        ("src_customer", 1, 1, 0, 0, IN_1),
        ("src_order_header", 0, 0, 0, 0, MIN_TIMESTAMP),
        ("src_order_line", 3, 3, 2, 1, after_cutoff),
        ("src_product", 1, 1, 0, 0, IN_1),
    ]


def test_each_line_gets_first_matching_load_status(shop, ask):
    shop.customer(2, modified_date=IN_4)
    shop.sale(1, modified_date=FIRST_RUN)
    shop.line(2, 404, modified_date=datetime(2027, 1, 1))
    shop.line(3, None)
    shop.line(4, 1, IN_4)
    shop.sale(5, order_date=None)
    shop.sale(6, IN_4, order_date=IN_1, customer_id=404)
    shop.sale(7, order_date=IN_4)
    shop.sale(8, customer_id=2)
    shop.sale(9, IN_4, customer_id=2)
    assert ask(quality.account_for_order_lines, "line_id", "run", "fate") == [
        (1, 1, "loaded"),
        (2, None, "not_staged"),
        (3, 1, "no_header"),
        (4, 2, "header_not_staged"),
        (5, 1, "no_order_date"),
        (6, 2, "back_dated"),
        (7, 1, "future_dated"),
        (8, 1, "rejected"),
        (9, 2, "loaded"),
    ]

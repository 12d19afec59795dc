"""Tests for header amount allocation and default values on new orders."""

from datetime import datetime, timedelta
from uuid import UUID

from starmart.plans import order_entry, pricing
from starmart.sources import order_tables as src
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2


def test_allocations_sum_to_header_amount_with_remainder_on_largest_line(shop):
    shop.order(1, tax_amt=-1, freight=None)
    shop.order(2, tax_amt=1)
    totals = {
        1: (1, 5),
        2: (1, 20),
        3: (1, 20),
        4: (1, -3),
        5: (2, None),
        6: (2, 0),
        7: (2, -1),
    }
    for line_id, (order_id, line_total) in totals.items():
        shop.line(line_id, order_id, line_total=line_total)
    allocations = collect_sorted_rows(pricing.allocated_amounts(shop.source()))
    assert [(str(tax), str(freight)) for *_, tax, freight in allocations] == [
        ("-0.1111", "None"),
        ("-0.4445", "None"),
        ("-0.4444", "None"),
        ("0.0000", "None"),
        ("0.3334", "1.3334"),
        ("0.3333", "1.3333"),
        ("0.3333", "1.3333"),
    ]


def test_orders_get_identifiers_and_defaults(shop):
    shop.order(7, ship_date=IN_2, online_order_flag=True)
    shop.order(7, ship_date=IN_2, online_order_flag=True)
    shop.order(2**40, ship_date=None, modified_date=None, online_order_flag=False)
    shop.order(-1, ship_date=None, order_date=None)
    orders_df = order_entry.with_identifiers(shop.source().read(src.ORDER_HEADER))
    assert collect_sorted_rows(orders_df.drop("row_guid", "loaded_at")) == [
        (-1, "SO-1", None, IN_1, None),
        (7, "SO7", IN_2, IN_1, 1),
        (2**40, "SO1099511627776", IN_1, datetime(1900, 1, 1), 0),
    ]
    guids, load_times = zip(
        *collect_sorted_rows(orders_df, "row_guid", "loaded_at"), strict=True
    )
    assert [str(UUID(guid)) for guid in guids] == sorted(set(guids))
    (loaded_at,) = set(load_times)
    assert abs(loaded_at - datetime.now()) < timedelta(days=1)

"""Tests for order pricing, line expansion and ranking, using hand-written rows."""

from decimal import Decimal

from starmart.queries import orders


def test_order_totals_skip_unpriced_lines_and_round_tax_half_up(shop, ask):
    shop.product(2, list_price="0.004")
    shop.order(1)
    shop.order(2, freight=None)
    for _ in range(2):
        shop.line(1, 1, product_id=2, unit_price_discount="0.5")
    shop.line(2, 1, product_id=404)
    shop.line(3, 1, order_qty=None)
    shop.line(4, 404)
    assert ask(orders.compute_order_totals) == [
        (1, 1, Decimal("0.002"), Decimal("0.0002"), 4, Decimal("4.0022")),
        (2, 0, 0, 0, 0, 0),
    ]


def test_line_expansion_is_capped_only_above_16_whole_units(shop, ask):
    quantities = [16, "16.9999", 17, "0.9999", -2, None]
    for line_id, quantity in [*enumerate(quantities)] * 2:
        shop.line(line_id, None, order_qty=quantity)
    assert ask(
        orders.expand_line_units, "line_id", "unit_number", "units", "capped"
    ) == [
        (line_id, unit, 16, line_id == 2)
        for line_id in range(3)
        for unit in range(1, 17)
    ]


def test_top_orders_breaks_ties_by_id_and_limits_to_100_rows(shop, ask):
    for order_id in [*range(2, 103), 2]:
        shop.order(order_id)
    shop.order(1, total_due=None)
    for _ in range(2):
        shop.sale(200, total_due=101, customer_id=404)
    assert ask(orders.top_orders, "position", "order_id", "line_count") == [
        (1, 200, 1),
        *((rank, rank, 0) for rank in range(2, 101)),
    ]

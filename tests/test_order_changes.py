"""Tests for order updates and deletes, using hand-written rows."""

from datetime import datetime

import pytest

from starmart.plans import order_changes
from starmart.plans.load import run_load
from starmart.plans.model import FACT_SALES, REJECTS
from starmart.plans.star import StarSchema
from starmart.queries import corrections
from starmart.queries.scenario import YEARLY_RUNS
from starmart.sources import order_tables as src
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2, IN_3, IN_4, RUN_1, RUN_2


@pytest.fixture
def edited(shop, store):
    """Run two loads, giving product 1 surrogate key 3, then return the source with order edits."""
    shop.product(2)
    for sale_id in range(1, 8):
        shop.sale(sale_id)
    shop.sale(8, product_id=404)
    shop.sale(9, batch_year=1999)
    run_load(shop.source(), store, job_time=RUN_1)
    shop.edit(src.PRODUCT, 1, list_price=11, modified_date=IN_2)
    run_load(shop.source(), store, job_time=RUN_2)

    shop.log_edit(src.ORDER_LINE, 1, IN_1, is_deleted=True)
    shop.log_edit(src.ORDER_HEADER, 2, IN_2, is_deleted=True)
    shop.log_edit(src.ORDER_LINE, 3, IN_2, product_id=2)
    shop.log_edit(src.ORDER_HEADER, 4, IN_2, batch_year=None)
    shop.log_edit(src.ORDER_HEADER, 5, IN_2, ship_date=IN_1.replace(hour=9))
    shop.log_edit(src.ORDER_LINE, 6, IN_2, order_qty="1.5")
    shop.log_edit(src.ORDER_LINE, 7, None, is_deleted=True)
    shop.log_edit(src.ORDER_LINE, 8, IN_2, product_id=1)
    return shop.source()


def test_stale_facts_are_detected_and_corrected_idempotently(edited, store):
    def collect_stale_facts():
        stale_df = order_changes.stale_facts(
            edited, StarSchema.stored(store.snapshot())
        )
        return collect_sorted_rows(stale_df, "line_id", "reason", "current_line_total")

    assert collect_stale_facts() == [
        (1, "line_deleted", None),
        (2, "header_missing", None),
        (3, "line_changed", 10),
        (4, "header_changed", 10),
        (5, "header_changed", 10),
    ]
    initial_files = set(store.read(FACT_SALES).inputFiles())
    changes_df = order_changes.apply_order_edits(edited, store)
    assert collect_sorted_rows(changes_df, "line_id", "action", "product_key") == [
        (1, "deleted", 1),
        (2, "deleted", 1),
        (3, "updated", 2),
        (4, "updated", 1),
        (5, "deleted", 1),
        (8, "inserted", 3),
    ]
    assert order_changes.apply_order_edits(edited, store).isEmpty()
    assert collect_stale_facts() == []
    assert collect_sorted_rows(store.read(FACT_SALES), "line_id") == [
        (n,) for n in (3, 4, 6, 7, 8, 9)
    ]
    assert collect_sorted_rows(store.read(REJECTS), "line_id", "error_description") == [
        (5, "ship_date")
    ]
    [unchanged_file] = initial_files & set(store.read(FACT_SALES).inputFiles())
    assert "batch_year=1999" in unchanged_file


def test_roll_forward_breaks_down_movements_per_period(shop, ask):
    for sale_id in (1, 2, 3):
        shop.sale(sale_id)
    shop.line(4, 1, modified_date=None)
    shop.log_edit(src.ORDER_LINE, 1, IN_3, line_total=None)
    shop.log_edit(src.ORDER_LINE, 1, IN_4, order_id=2, line_total=3)
    shop.log_edit(src.ORDER_LINE, 2, YEARLY_RUNS[1], is_deleted=True)
    shop.log_edit(src.ORDER_HEADER, 3, IN_4, batch_month=None)
    shop.log_edit(src.ORDER_HEADER, 3, datetime(2024, 1, 1), is_deleted=True)
    rows = [
        (row[0].year, *row[2:]) for row in ask(corrections.roll_forward_booked_sales)
    ]
    assert rows == [
        (2022, 6, 3, 0, 20, 0, 0, 20),
        (2023, None, 1, 0, 10, 0, 0, 10),
        (2023, 6, 1, 20, 0, 20, 3, 3),
        (2024, None, 0, 10, 0, 10, 0, 0),
        *((year, 6, 1, 3, 0, 0, 0, 3) for year in (2024, 2025, 2026)),
    ]

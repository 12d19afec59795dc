"""Tests that repairs and bulk updates are idempotent."""

from datetime import datetime, timedelta

import pytest

from starmart.operators.constraints import ConstraintError
from starmart.plans import maintenance, repairs
from starmart.plans.load import run_load
from starmart.plans.model import FACT_SALES, REJECTS
from starmart.plans.warehouse import read_watermark
from starmart.sources import order_tables as src
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2, IN_3, RUN_1, RUN_2


def get_fact_and_reject_line_ids(store):
    return [
        [row[0] for row in collect_sorted_rows(store.read(t), "line_id")]
        for t in (FACT_SALES, REJECTS)
    ]


def test_backfill_loads_eligible_skipped_lines(shop, store):
    shop.sale(1)
    shop.sale(2, customer_id=404)
    run_load(shop.source(), store, job_time=RUN_1)
    shop.sale(3, modified_date=None)
    shop.line(4, order_id=1, day=IN_2)
    shop.sale(5, product_id=404)
    shop.sale(6, IN_2)
    shop.line(7, order_id=None)

    assert collect_sorted_rows(
        repairs.backfill(shop.source(), store).facts, "line_id"
    ) == [(3,), (4,)]
    assert repairs.backfill(shop.source(), store).facts.isEmpty()
    assert get_fact_and_reject_line_ids(store) == [[1, 3, 4], [2, 5]]
    assert read_watermark(store.snapshot()) == RUN_1


def test_replay_moves_recovered_lines_from_rejects_to_facts(shop, store):
    shop.sale(1, customer_id=2)
    shop.sale(2, order_date=IN_1 + timedelta(hours=9))
    shop.sale(3, customer_id=2, ship_date=datetime(2031, 1, 1))
    shop.sale(4, customer_id=2)
    run_load(shop.source(), store, job_time=RUN_1)
    shop.customer(2, modified_date=IN_2)
    shop.remove(src.ORDER_LINE, 4)
    run_load(shop.source(), store, job_time=RUN_2)

    replay_df = repairs.replay_rejects(shop.source(), store)
    assert collect_sorted_rows(
        replay_df, "line_id", "first_error", "remaining_error", "order_date_key"
    ) == [
        (1, "customer", None, 20200615),
        (2, "order_date", None, 20200615),
        (3, "customer", "ship_date", None),
        (4, "customer", "customer", None),
    ]
    assert repairs.replay_rejects(shop.source(), store).filter("recovered").isEmpty()
    assert get_fact_and_reject_line_ids(store) == [[1, 2], [3, 4]]


def test_replay_does_not_duplicate_reloaded_line(shop, store):
    shop.sale(1, customer_id=2)
    run_load(shop.source(), store, job_time=RUN_1)
    shop.edit(src.ORDER_HEADER, 1, customer_id=1)
    repairs.reload_year(shop.source(), store, IN_1.year)
    repairs.replay_rejects(shop.source(), store)
    assert get_fact_and_reject_line_ids(store) == [[1], []]


def test_reload_year_applies_updates_and_deletes_to_target_year_only(shop, store):
    for line_id, year in [(1, 2019), (2, 2020), (3, 2020), (4, None)]:
        shop.sale(line_id, batch_year=year)
    run_load(shop.source(), store, job_time=RUN_1)
    for line_id in (1, 2, 4):
        shop.edit(src.ORDER_LINE, line_id, line_total=99)
    shop.remove(src.ORDER_LINE, 3)
    for _ in range(2):
        repairs.reload_year(shop.source(), store, 2020)
        amounts = collect_sorted_rows(store.read(FACT_SALES), "line_id", "line_total")
        assert amounts == [(1, 10), (2, 99), (4, 10)]

    shop.edit(src.ORDER_HEADER, 1, batch_year=2020)
    with pytest.raises(ConstraintError):
        repairs.reload_year(shop.source(), store, 2020)


def test_product_merge_and_customer_insert_are_idempotent(shop, store):
    shop.add(
        src.PRODUCT_EDITS, edit_id=1, product_id=1, name="Newest", modified_date=IN_3
    )
    shop.add(
        src.PRODUCT_EDITS, edit_id=2, product_id=1, name="Late", modified_date=IN_2
    )
    shop.add(
        src.CUSTOMER_EDITS,
        edit_id=1,
        customer_id=1,
        first_name="Eve",
        modified_date=IN_2,
    )
    shop.add(src.CUSTOMER_EDITS, edit_id=2, customer_id=2, first_name="Bo")
    source = shop.source()
    for table in (src.PRODUCT, src.CUSTOMER):
        maintenance.copy_table(source, store, table)
    for is_first_run in (True, False):
        maintenance.merge_product_edits(store, source.read(src.PRODUCT_EDITS))
        assert collect_sorted_rows(store.read(src.PRODUCT), "name", "list_price") == [
            ("Newest", None)
        ]
        customers_df = maintenance.insert_customers(
            store, source.read(src.CUSTOMER_EDITS)
        )
        assert collect_sorted_rows(customers_df, "first_name", "inserted") == [
            ("Ann", False),
            ("Bo", is_first_run),
        ]

"""Tests for the warehouse load rules, using hand-written rows."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow
from starmart.operators.calendar import DIM_DATE
from starmart.operators.constraints import ConstraintError
from starmart.plans import staging, warehouse
from starmart.plans.customers import flatten_customers, merge_customers
from starmart.plans.facts import append_facts
from starmart.plans.load import LoadConfig, run_load, write_load
from starmart.plans.misfits import LimitViolationError
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, REJECTS, RUN_LOG
from starmart.plans.products import flatten_products, merge_products
from starmart.queries import loads
from starmart.queries.scenario import FIRST_RUN, LAST_RUN
from starmart.sources import order_tables as src
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2, IN_3, IN_4, RUN_1, RUN_2, RUN_3, RUN_4

RUNS = [MIN_TIMESTAMP, RUN_1, RUN_2, RUN_3, RUN_4]


def load_products(shop, store, run):
    changed_dfs = staging.extract(shop.source(), staging.PRODUCT_FEEDS, RUNS[run - 1])
    with store.transaction() as txn:
        return merge_products(txn, flatten_products(*changed_dfs), RUNS[run])


def load_customers(shop, store, run):
    changed_dfs = staging.extract(shop.source(), staging.CUSTOMER_FEEDS, RUNS[run - 1])
    with store.transaction() as txn:
        return merge_customers(txn, flatten_customers(*changed_dfs))


def test_customers_are_overwritten_only_when_customer_row_changes(shop, store):
    shop.customer(2)
    shop.office(2, address_id=22, country="Second")
    shop.office(2, address_id=21, country="First")
    shop.customer(3)
    load_customers(shop, store, run=1)

    shop.edit(src.CUSTOMER, 1, phone=None, modified_date=IN_2)
    shop.edit(src.ADDRESS, 21, country_region="Moved")
    shop.edit(src.CUSTOMER, 2, phone="stamped on the watermark", modified_date=RUN_1)
    shop.remove(src.CUSTOMER, 3)
    shop.customer(0, modified_date=IN_2)
    customers_df = load_customers(shop, store, run=2)
    assert collect_sorted_rows(
        customers_df, "customer_key", "customer_id", "phone", "country"
    ) == [
        (1, 1, None, "Norland"),
        (2, 2, "555-0100", "First"),
        (3, 3, "555-0100", None),
        (4, 0, "555-0100", None),
    ]


def test_merge_writes_only_changed_dimension_rows(shop, store):
    def load_and_count_written_rows(run):
        existing_files = set(Path(store.root.path).rglob("*.parquet"))
        load_customers(shop, store, run)
        load_products(shop, store, run)
        new_files = set(Path(store.root.path).rglob("*.parquet")) - existing_files
        return [pq.read_metadata(file).num_rows for file in new_files]

    for member_id in range(2, 51):
        shop.customer(member_id)
        shop.product(member_id)
    assert sum(load_and_count_written_rows(run=1)) == 100
    initial_files = set(store.read(DIM_CUSTOMER).inputFiles())
    assert load_and_count_written_rows(run=2) == []

    shop.edit(src.CUSTOMER, 7, phone="555-0199", modified_date=IN_3)
    shop.customer(-1, modified_date=IN_3)
    shop.edit(src.PRODUCT, 7, list_price=11, modified_date=IN_3)
    assert sum(load_and_count_written_rows(run=3)) == 4
    assert initial_files < set(store.read(DIM_CUSTOMER).inputFiles())
    for table in (DIM_CUSTOMER, DIM_PRODUCT):
        assert collect_sorted_rows(store.read(table), table.id_column) == [
            (n,) for n in range(1, 52)
        ]


def test_only_tracked_column_changes_create_scd2_versions(shop, store):
    tracked = [
        {"name": "saw"},
        {"list_price": 11},
        {"standard_cost": 7},
        {"color": "Red"},
        {"size": "L"},
        {"category_id": 12},
        {"category_id": 21},
    ]
    ignored = [
        {"weight": 3},
        {"product_number": "N"},
        {"sell_start_date": IN_2},
        {"color": ""},
    ]
    edits = dict(enumerate(tracked + ignored, start=2))
    for product_id in edits:
        shop.product(product_id)
    load_products(shop, store, run=1)
    for product_id, values in edits.items():
        shop.edit(src.PRODUCT, product_id, modified_date=IN_2, **values)

    versions_df = load_products(shop, store, run=2)
    changed_ids = range(2, 2 + len(tracked))
    assert collect_sorted_rows(
        versions_df, "product_key", "product_id", "effective_start", "effective_end"
    ) == [
        *((n, n, RUN_1, RUN_2 if n in changed_ids else None) for n in range(1, 13)),
        *((n + 11, n, RUN_2, None) for n in changed_ids),
    ]


def test_sell_end_date_updates_all_versions_unless_tracked_column_changes(shop, store):
    columns = ("product_key", "price", "weight", "sell_end_date", "effective_end")
    load_products(shop, store, run=1)
    shop.edit(src.PRODUCT, 1, list_price=11, modified_date=IN_2)
    load_products(shop, store, run=2)

    shop.edit(
        src.PRODUCT, 1, list_price=12, weight=3, sell_end_date=IN_3, modified_date=IN_3
    )
    assert collect_sorted_rows(load_products(shop, store, run=3), *columns) == [
        (1, 10, None, None, RUN_2),
        (2, 11, None, None, RUN_3),
        (3, 12, 3, IN_3, None),
    ]
    shop.edit(src.PRODUCT, 1, weight=4, sell_end_date=IN_4, modified_date=IN_4)
    assert collect_sorted_rows(load_products(shop, store, run=4), *columns) == [
        (1, 10, None, IN_4, RUN_2),
        (2, 11, None, IN_4, RUN_3),
        (3, 12, 3, IN_4, None),
    ]


@pytest.mark.parametrize(
    ("language", "text"), [("en", "lowest"), ("FR", "autre"), ("de", None)]
)
def test_descriptions_use_load_language_without_fallback(shop, language, text):
    shop.edit(src.PRODUCT, 1, model_id=5)
    for desc_id, culture, desc in [
        (2, "en", "second"),
        (1, "EN  ", "lowest"),
        (3, "fr", "autre"),
    ]:
        shop.add(src.DESCRIPTION, description_id=desc_id, description=desc)
        shop.add(
            src.MODEL_DESCRIPTION, model_id=5, description_id=desc_id, culture=culture
        )
    products_df = flatten_products(
        *staging.extract(shop.source(), staging.PRODUCT_FEEDS), language
    )
    assert collect_sorted_rows(products_df, "description") == [(text,)]


def test_line_is_rejected_once_with_first_failure_reason(shop, store):
    late_morning = IN_1 + timedelta(hours=10, minutes=30)
    shop.sale(1, ship_date=None)
    shop.sale(2, product_id=404, customer_id=404)
    shop.sale(2, product_id=404, customer_id=404)
    shop.sale(3, product_id=404, order_date=late_morning)
    shop.sale(4, order_date=late_morning, ship_date=None)
    shop.sale(5, ship_date=datetime(2031, 1, 1))
    shop.sale(6, order_date=None)
    run_load(shop.source(), store, job_time=RUN_1)
    assert collect_sorted_rows(store.read(FACT_SALES), "line_id", "ship_date_key") == [
        (1, 20200615)
    ]
    assert collect_sorted_rows(
        store.read(REJECTS), "line_id", "error_description", "ship_date"
    ) == [
        (2, "customer", IN_1),
        (3, "product", IN_1),
        (4, "order_date", None),
        (5, "ship_date", datetime(2031, 1, 1)),
    ]


def test_run_log_counts_skipped_lines(shop, store):
    shop.sale(1)
    shop.sale(2, RUN_1)
    shop.sale(3, order_date=IN_2)
    run_load(shop.source(), store, initial=True, job_time=RUN_1)

    shop.sale(4, IN_2, order_date=RUN_1)
    shop.line(5, order_id=1, day=IN_2)
    shop.sale(6, IN_2)
    shop.edit(src.PRODUCT, 1, list_price=11, modified_date=IN_2 + timedelta(days=30))
    run_load(shop.source(), store, job_time=RUN_2)
    run_load(shop.source(), store, job_time=RUN_3)

    # Line 6 was ordered before the price change, but uses the version current at load time.
    assert collect_sorted_rows(store.read(FACT_SALES), "line_id", "product_key") == [
        (1, 1),
        (2, 1),
        (6, 2),
    ]
    assert collect_sorted_rows(store.read(RUN_LOG)) == [
        (RUN_1, True, MIN_TIMESTAMP, 3, 0, 1, 2, 0, 1, 1),
        (RUN_2, False, RUN_1, 3, 1, 1, 1, 0, 0, 1),
        (RUN_3, False, RUN_2, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert warehouse.read_watermark(store.snapshot()) == RUN_3


def test_loads_are_atomic_and_idempotent(shop, store):
    shop.sale(1)
    shop.sale(2, customer_id=404)
    source = shop.source()
    write_load(store.transaction(), source, RUN_1)
    assert warehouse.read_watermark(store.snapshot()) == MIN_TIMESTAMP
    assert store.read(FACT_SALES).isEmpty()

    run_load(source, store, job_time=RUN_1)
    run_load(source, store, job_time=RUN_1)
    with pytest.raises(ValueError, match="not after the watermark"):
        run_load(source, store, job_time=IN_1)
    tables = (FACT_SALES, REJECTS, DIM_CUSTOMER, DIM_PRODUCT, RUN_LOG)
    assert [store.read(table).count() for table in tables] == [1] * 5

    with pytest.raises(
        ConstraintError, match="duplicate_rows=1"
    ), store.transaction() as txn:
        replayed_dfs = staging.extract(source, staging.ORDER_FEEDS)
        append_facts(txn, *replayed_dfs, LoadWindow(MIN_TIMESTAMP, RUN_2))
    assert store.snapshot().version == 1


def test_initial_load_resets_warehouse_but_keeps_rejects(shop, store):
    shop.sale(1)
    shop.sale(2, customer_id=404)
    run_load(shop.source(), store, job_time=RUN_1)
    shop.edit(src.PRODUCT, 1, list_price=11)
    start_time = datetime.now()
    run_load(shop.source(), store, initial=True)
    assert collect_sorted_rows(store.read(DIM_PRODUCT), "product_key", "price") == [
        (1, 11)
    ]
    assert collect_sorted_rows(store.read(FACT_SALES), "line_id") == [(1,)]
    assert collect_sorted_rows(store.read(REJECTS), "line_id") == [(2,), (2,)]
    assert start_time <= warehouse.read_watermark(store.snapshot()) <= datetime.now()


@pytest.mark.parametrize(
    ("table", "values", "message"),
    [
        (src.CUSTOMER, {"first_name": "x" * 47}, "dim_customer.name is longer than 50"),
        (src.PRODUCT, {"size": "x" * 6}, "stg_product.size is longer than 5"),
        (
            src.PRODUCT,
            {"sell_start_date": None},
            "dim_product.sell_start_date is required",
        ),
        (src.ORDER_LINE, {"order_qty": 2**31}, "fact_sales.quantity exceeds 32 bits"),
    ],
)
def test_strict_load_fails_on_limit_violations(shop, store, table, values, message):
    shop.sale(1)
    shop.edit(table, 1, **values)
    with pytest.raises(LimitViolationError, match=message):
        run_load(shop.source(), store, LoadConfig(strict=True), job_time=RUN_1)
    assert store.snapshot().version == 0


def test_strict_load_accepts_max_length_text_and_does_not_stage_passwords(
    spark, shop, store
):
    # The password hash is a dummy test value.
    shop.edit(src.CUSTOMER, 1, first_name="x" * 46, password_hash="not-a-real-hash")
    shop.order(1)
    shop.line(1, 1, order_qty=f"{2**31 - 1}.5")
    run_load(shop.source(), store, LoadConfig(strict=True), job_time=RUN_1)
    files = store.read(staging.CUSTOMER.table).inputFiles()
    assert not [
        name for name in spark.read.parquet(*files).columns if "password" in name
    ]
    assert collect_sorted_rows(
        store.read(staging.ADDRESS.table), "region", "country"
    ) == [("Norland",) * 2]


def test_date_dimension_extends_but_never_shrinks(store):
    warehouse.create(store, (date(2020, 1, 1), date(2020, 1, 10)))
    warehouse.create(store, (date(2020, 1, 5), date(2020, 1, 31)))
    assert collect_sorted_rows(store.read(DIM_DATE), "date_key") == [
        (20200101 + n,) for n in range(31)
    ]


def test_failed_strict_load_reports_all_violations_and_non_strict_retry_succeeds(
    shop, ask
):
    shop.sale(1, order_date=IN_1 + timedelta(hours=9))
    shop.edit(src.ADDRESS, 10, country_region="x" * 51)
    shop.log_edit(src.CUSTOMER, 1, IN_4, last_name="x" * 51)
    shop.log_edit(src.PRODUCT, 1, IN_4, color="", sell_start_date=None)
    shop.order(2, IN_4)
    shop.line(2, 2, IN_4, order_qty=2**31)
    shop.line(3, 2, IN_4, order_qty=2**31, product_id=404)
    assert ask(loads.guarded_load) == [
        (1, True, None, None, None, 1, 0, 1, 1, FIRST_RUN),
        (2, False, 3, 1, 1, 1, 0, 1, 1, FIRST_RUN),
        (3, True, None, None, None, 2, 1, 1, 2, LAST_RUN),
    ]


def test_compaction_rewrites_files_and_preserves_rows(shop, ask):
    shop.sale(1)
    shop.sale(2, IN_4, batch_year=IN_1.year)
    shop.log_edit(src.CUSTOMER, 1, IN_4, phone=None)
    shop.log_edit(src.PRODUCT, 1, IN_4, list_price=11)
    report = ask(loads.compact_warehouse)
    assert [row[:6] for row in report] == [
        ("dim_customer", 1, 1, 1, None, LAST_RUN),
        ("dim_product", 2, 2, 1, 21, LAST_RUN),
        ("fact_sales", 2, 2, 2, 20, LAST_RUN),
        ("rejects", 0, 0, 0, None, LAST_RUN),
    ]
    for *_, files_before, files_after, obsolete_files in report:
        assert 1 == files_after < files_before == obsolete_files

"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from collections import Counter
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starmart.functions.dates import MIN_TIMESTAMP
from starmart.plans import staging
from starmart.plans.load import load_dimensions
from starmart.plans.model import DIM_CUSTOMER, FACT_SALES, REJECTS
from starmart.plans.star import StarSchema
from starmart.queries import loads, streams
from starmart.queries.scenario import FIRST_RUN, LAST_RUN, create_store_with_dimensions
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource
from starmart.sources.store import Transaction
from starmart.streaming import corrections, dimensions, orders
from tests import awkward
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.shop import IN_1, IN_2, RUN_1, RUN_2, Shop, write_rows


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    return awkward.populate_edge_cases(
        Shop(spark, tmp_path_factory.mktemp("awkward")), seed=2
    ).source()


@pytest.fixture
def deliver(spark, source, tmp_path, monkeypatch):
    """Stream randomly ordered rows to a query in three batches, yielding after each is processed.

    The query stops after each batch. It crashes just before committing the second batch to the
    store, and just after committing the third, before Spark records that batch in its checkpoint.
    """
    original_commit = Transaction.commit

    def crash_before_commit(txn):
        raise ConnectionError("made-up crash")

    def crash_after_commit(txn):
        original_commit(txn)
        raise ConnectionError("made-up crash")

    def run_batches(start_query, *tables):
        stream_source = ParquetSource(spark, str(tmp_path))
        for batch_index, failing_commit in enumerate(
            [None, crash_before_commit, crash_after_commit]
        ):
            for table in tables:
                arrow_table = pq.read_table(f"{source.folder}/{table.name}.parquet")
                row_indices = random.Random(0).sample(
                    range(arrow_table.num_rows), arrow_table.num_rows
                )
                folder = tmp_path / f"{table.name}.parquet"
                folder.mkdir(exist_ok=True)
                pq.write_table(
                    arrow_table.take(row_indices[batch_index::3]),
                    folder / f"part{batch_index}.parquet",
                )
            if failing_commit:
                with monkeypatch.context() as patch:
                    patch.setattr(Transaction, "commit", failing_commit)
                    with pytest.raises(StreamingQueryException, match="made-up crash"):
                        start_query(
                            *map(stream_source.stream, tables)
                        ).awaitTermination()
            start_query(*map(stream_source.stream, tables)).awaitTermination()
            yield

    return run_batches


@pytest.fixture
def send(spark, tmp_path):
    """Return a helper that writes rows to a new input file and returns the table's stream."""
    file_ids = count()

    def add_file(table, *rows):
        write_rows(
            tmp_path / f"inbox/{table.name}.parquet/{next(file_ids)}", table, list(rows)
        )
        return ParquetSource(spark, str(tmp_path / "inbox")).stream(table)

    return add_file


def line(line_id, order_id, **overrides):
    defaults = {"product_id": 1, "line_total": 10, "modified_date": IN_1}
    return {"line_id": line_id, "order_id": order_id} | defaults | overrides


def count_rows_on_disk(store):
    """Count the rows written to each table across all versions."""
    root = Path(store.root.path)
    row_counts = Counter()
    for file in root.glob("*/write=*/**/*.parquet"):
        row_counts[file.relative_to(root).parts[0]] += pq.read_metadata(file).num_rows
    return row_counts


def test_lines_are_staged_exactly_once(source, store, deliver):
    list(
        deliver(
            lambda lines_df: orders.stage_lines(lines_df, store, FIRST_RUN),
            src.ORDER_LINE,
        )
    )
    expected = run_sql(source.folder, streams.STREAM_STAGE_ORDER_LINES_SQL)
    assert_results_equal(store.read(staging.ORDER_LINE.table), expected)


def test_streamed_facts_and_rejects_match_batch_load(source, deliver):
    store = create_store_with_dimensions(source)
    list(
        deliver(
            lambda lines_df: orders.load_facts(lines_df, source, store, LAST_RUN),
            src.ORDER_LINE,
        )
    )
    facts_df = StarSchema.stored(store.snapshot()).facts_with_ids()
    assert_results_equal(facts_df, run_sql(source.folder, loads.LOAD_FACT_SALES_SQL))
    assert_results_equal(
        store.read(REJECTS), run_sql(source.folder, loads.QUARANTINE_FACT_ROWS_SQL)
    )


def test_headers_and_lines_match_regardless_of_arrival_order(source, store, deliver):
    tables = (src.ORDER_HEADER, src.ORDER_LINE)
    list(
        deliver(
            lambda headers_df, lines_df: orders.match_orders(
                headers_df, lines_df, store
            ),
            *tables,
        )
    )
    expected = run_sql(source.folder, streams.STREAM_MATCH_ORDERS_SQL)
    assert_results_equal(store.read(orders.ORDER_STATES), expected)


def test_order_split_across_batches_is_counted_once(source, store, deliver):
    list(
        deliver(
            lambda lines_df: orders.sum_monthly_sales(lines_df, source, store),
            src.ORDER_LINE,
        )
    )
    expected = run_sql(source.folder, streams.STREAM_MONTHLY_SALES_SQL)
    assert_results_equal(store.read(orders.CATEGORY_MONTHS), expected)


def test_customer_upsert_ignores_stale_edits_and_preserves_surrogate_keys(
    source, store, deliver
):
    def start_query(edits_df):
        return dimensions.upsert_customers(edits_df, source, store)

    keys = set()
    for _ in deliver(start_query, src.CUSTOMER_EDITS):
        customers_df = store.read(DIM_CUSTOMER)
        previous_keys, keys = keys, set(
            collect_sorted_rows(customers_df, "customer_key", "customer_id")
        )
        assert previous_keys <= keys
        assert sorted(key for key, _ in keys) == list(range(1, len(keys) + 1))
    attributes_df = customers_df.drop("customer_key", "edit_id")
    assert_results_equal(
        attributes_df, run_sql(source.folder, streams.NEWEST_CUSTOMER_VALUES)
    )


def test_late_arriving_edits_correct_price_history(source, store, deliver):
    list(
        deliver(
            lambda edits_df: dimensions.version_prices(edits_df, source, store),
            src.PRODUCT_EDITS,
        )
    )
    expected = run_sql(source.folder, streams.STREAM_PRICE_HISTORY_SQL)
    assert_results_equal(store.read(dimensions.PRICE_HISTORY), expected)


def test_order_edits_retract_previously_aggregated_values(source, store, deliver):
    def start_query(header_edits_df, line_edits_df):
        return corrections.correct_customer_sales(
            header_edits_df, line_edits_df, source, store
        )

    list(deliver(start_query, src.ORDER_HEADER_EDITS, src.ORDER_LINE_EDITS))
    expected = run_sql(source.folder, streams.STREAM_ORDER_CORRECTIONS_SQL)
    assert_results_equal(store.read(corrections.CUSTOMER_YEARLY_TOTALS), expected)


def test_stream_customer_upsert_returns_latest_values(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    customers_df = streams.stream_customer_upsert(spark, folder)
    assert_results_equal(
        customers_df.drop("customer_key"),
        run_sql(folder, streams.NEWEST_CUSTOMER_VALUES),
    )
    assert collect_sorted_rows(customers_df, "customer_key") == [
        (n + 1,) for n in range(customers_df.count())
    ]


def test_streaming_missing_table_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=src.ORDER_LINE.name):
        ParquetSource(spark, str(tmp_path)).stream(src.ORDER_LINE)


def test_early_line_is_buffered_until_header_arrives_and_order_date_is_reached(
    spark, shop, tmp_path
):
    store = create_store_with_dimensions(shop.source())
    input_dir = tmp_path / "inbox"

    def load_line_and_get_facts(line_id, order_id, job_time):
        shop.line(line_id, order_id, order_qty="2.5", unit_price_discount="0.25")
        new_rows = shop.rows[src.ORDER_LINE.name][-1:]
        write_rows(
            input_dir / f"{src.ORDER_LINE.name}.parquet/{line_id}",
            src.ORDER_LINE,
            new_rows,
        )
        lines_df = ParquetSource(spark, str(input_dir)).stream(src.ORDER_LINE)
        orders.load_facts(lines_df, shop.source(), store, job_time).awaitTermination()
        return collect_sorted_rows(
            store.read(FACT_SALES), "line_id", "quantity", "discount"
        )

    shop.order(2, IN_2)
    assert load_line_and_get_facts(1, order_id=1, job_time=RUN_1) == []
    shop.order(1)
    assert load_line_and_get_facts(2, order_id=2, job_time=RUN_1) == [(1, 2, 0.25)]
    assert load_line_and_get_facts(3, order_id=None, job_time=RUN_2) == [
        (1, 2, 0.25),
        (2, 2, 0.25),
    ]
    assert store.read(orders.WAITING_LINES).isEmpty()


def test_streamed_customer_is_preserved_by_batch_merge_and_joins_to_facts(shop, send):
    shop.order(1, customer_id=2)
    source = shop.source()
    store = create_store_with_dimensions(source)
    edit = {"phone": "new", "modified_date": IN_2}
    edits = [{"edit_id": n, "customer_id": n} | edit for n in (1, 2)]
    dimensions.upsert_customers(
        send(src.CUSTOMER_EDITS, *edits), source, store
    ).awaitTermination()
    load_dimensions(source, store)
    orders.load_facts(
        send(src.ORDER_LINE, line(1, 1)), source, store, RUN_1
    ).awaitTermination()
    assert collect_sorted_rows(store.read(DIM_CUSTOMER), "customer_key", "phone") == [
        (1, "new"),
        (2, "new"),
    ]
    assert collect_sorted_rows(store.read(FACT_SALES), "line_id", "customer_key") == [
        (1, 2)
    ]


def test_line_arriving_before_header_or_product_is_counted_once(shop, store, send):
    def send_lines_and_get_counts(*lines):
        lines_df = send(src.ORDER_LINE, *lines)
        orders.sum_monthly_sales(lines_df, shop.source(), store).awaitTermination()
        return collect_sorted_rows(
            store.read(orders.CATEGORY_MONTHS), "line_count", "order_count"
        )

    shop.order(1)
    assert send_lines_and_get_counts(
        line(1, 1), line(2, 2), line(3, 1, product_id=2)
    ) == [(1, 1)]
    shop.order(2)
    shop.product(2)
    assert send_lines_and_get_counts(line(2, 2)) == [(3, 2)]
    assert store.read(orders.UNCOUNTED_LINES).isEmpty()


def test_stream_recovers_from_concurrent_commit(shop, store, send, monkeypatch):
    source = shop.source()
    original_commit = Transaction.commit

    def commit_after_another_job(txn):
        monkeypatch.setattr(Transaction, "commit", original_commit)
        load_dimensions(source, store)
        original_commit(txn)

    monkeypatch.setattr(Transaction, "commit", commit_after_another_job)
    orders.stage_lines(
        send(src.ORDER_LINE, line(1, 1)), store, MIN_TIMESTAMP
    ).awaitTermination()
    assert (
        store.read(staging.ORDER_LINE.table).count()
        == store.read(DIM_CUSTOMER).count()
        == 1
    )


def test_sparse_ids_do_not_cause_write_amplification(shop, send):
    ids = random.Random(0).sample(range(2, 2**40), 300)
    for entity_id in ids:
        shop.customer(entity_id)
        shop.product(entity_id)
    source = shop.source()
    store = create_store_with_dimensions(source)

    def run_streams(entity_ids, edit_id):
        edit = {"edit_id": edit_id, "phone": str(edit_id), "list_price": edit_id}
        edits = [
            {"customer_id": n, "product_id": n, "modified_date": IN_2} | edit
            for n in entity_ids
        ]
        lines_df = send(src.ORDER_LINE, *(line(n + edit_id, n) for n in entity_ids))
        for start_query in (
            lambda: dimensions.upsert_customers(
                send(src.CUSTOMER_EDITS, *edits), source, store
            ),
            lambda: dimensions.version_prices(
                send(src.PRODUCT_EDITS, *edits), source, store
            ),
            lambda: orders.match_orders(send(src.ORDER_HEADER), lines_df, store),
            lambda: orders.load_facts(lines_df, source, store, RUN_1),
        ):
            start_query().awaitTermination()
        return count_rows_on_disk(store)

    initial_counts = run_streams(ids, edit_id=1)
    rows_written = run_streams(ids[:20], edit_id=2) - initial_counts
    assert {
        "dim_customer",
        "price_history",
        "order_states",
        "waiting_lines",
    } < rows_written.keys()
    assert set(rows_written.values()) == {20}

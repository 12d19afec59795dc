"""Tests for shuffles, writes and task sizes when Spark does not auto-broadcast any table."""

import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starmart.operators import joins, skew
from starmart.operators.constraints import Constraints, Violations, count_violations
from starmart.plans import order_changes
from starmart.plans.load import LoadConfig, run_load
from starmart.plans.misfits import LimitViolationError
from starmart.plans.model import FACT_SALES, MONTHLY_SUMMARY
from starmart.plans.star import StarSchema
from starmart.plans.warehouse import compute_control_totals
from starmart.queries import corrections, loads, other_schema, reports, streams
from starmart.queries.scenario import create_loaded_store
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources import upkeep
from starmart.sources.source import ParquetSource
from starmart.sources.store import Transaction
from starmart.streaming import orders as streamed_orders
from starmart.tables import AMOUNT, BIGINT, INT, TEXT, Table, schema
from tests.compare import assert_results_equal, collect_sorted_rows, run_sql
from tests.shop import IN_1, IN_4, RUN_1


@pytest.fixture
def tight_spark(spark):
    """A session with broadcast joins enabled, but a threshold that every table exceeds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    return session


@pytest.fixture
def folder(shop):
    """A source directory with sales for two loads, some later updated, moved or deleted."""
    for sale_id in range(1, 9):
        shop.sale(sale_id, IN_1 if sale_id < 7 else IN_4)
    shop.line(9, 1, order_qty=1.5)
    shop.line(9, 1, order_qty=1.5)
    shop.line(10, 1, IN_4)
    shop.log_edit(src.ORDER_LINE, 1, IN_4, is_deleted=True)
    shop.log_edit(src.ORDER_LINE, 2, IN_4, order_id=7)
    shop.log_edit(src.ORDER_LINE, 3, IN_4)
    shop.log_edit(src.ORDER_HEADER, 4, IN_4, freight=5)
    shop.log_edit(src.ORDER_HEADER, 5, IN_4, is_deleted=True)
    return shop.source().folder


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to a store, keyed by table name."""
    dfs_by_table = defaultdict(list)
    original_write = Transaction._write

    def spy_write(txn, table, df, *args):
        dfs_by_table[table.name].append(df)
        original_write(txn, table, df, *args)

    monkeypatch.setattr(Transaction, "_write", spy_write)
    return dfs_by_table


@pytest.fixture
def shuffles(capsys):
    """A helper listing the first key and partition count of each hash shuffle with a column."""

    def find_shuffles(df, column):
        df.select("*").explain("formatted")
        pattern = (
            r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+).*, (\d+)\), "
        )
        matches = re.findall(pattern, capsys.readouterr().out)
        return [
            (key, int(n))
            for columns, key, n in matches
            if re.search(rf"\b{column}#", columns)
        ]

    return find_shuffles


def test_order_changes_do_not_shuffle_unchanged_facts(
    tight_spark, folder, written, shuffles
):
    result_df = corrections.apply_order_changes(tight_spark, folder)
    rewritten_df = written[FACT_SALES.name][-2]
    assert (
        shuffles(rewritten_df, "line_total") == shuffles(result_df, "line_total") == []
    )
    assert_results_equal(
        result_df, run_sql(folder, corrections.APPLY_ORDER_CHANGES_SQL)
    )


def test_bitmap_joins_distinguish_boundary_ids(any_spark):
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]
    df = materialize(any_spark.createDataFrame([(n,) for n in ids], "id bigint"))
    for batch_ids in (ids[::2], ids[1::2]):
        batch_df = df.filter(skew.null_safe_isin("id", batch_ids))
        unmatched = [(n,) for n in ids if n is None or n not in batch_ids]
        assert (
            collect_sorted_rows(joins.anti_join_ids(df, batch_df.union(batch_df), "id"))
            == unmatched
        )
        matched = [(n,) for n in batch_ids if n is not None]
        assert collect_sorted_rows(joins.semi_join_batch(df, batch_df, "id")) == matched


def test_dimension_broadcast_depends_on_decoded_size(tight_spark, shuffles):
    facts_df = tight_spark.range(50_000).withColumn("amount", F.col("id") * 2)
    for repeats, expected in [(1, 0), (2_000, 1)]:
        dim_df = tight_spark.range(1_000).withColumn(
            "text", F.repeat(F.lit("text "), repeats)
        )
        joined_df = joins.lookup_members(
            facts_df, materialize(dim_df), "id", spread_by="id"
        )
        assert len(shuffles(joined_df, "amount")) == expected


@pytest.mark.parametrize("task_bytes", [2**23, 2**9])
def test_lines_join_facts_in_one_shuffle(tight_spark, folder, shuffles, task_bytes):
    tight_spark.conf.set("spark.starmart.taskBytes", task_bytes)
    causes_df = reports.explain_report_differences(tight_spark, folder)
    assert [key for key, _ in shuffles(causes_df, "line_id")] == ["order_id"]
    assert collect_sorted_rows(causes_df) == [
        (9, 1, "fractional_quantity"),
        (10, 1, "not_loaded"),
    ]


def test_reports_do_not_shuffle_lines_by_product(tight_spark, folder, shuffles):
    result_df = reports.verify_incremental_warehouse(tight_spark, folder)
    assert {key for key, _ in shuffles(result_df, "order_id")} == {"order_id"}
    assert_results_equal(
        result_df, run_sql(folder, reports.VERIFY_INCREMENTAL_WAREHOUSE_SQL)
    )


def test_deduplication_partition_count_scales_with_batch_size(tight_spark):
    cores = tight_spark.sparkContext.defaultParallelism
    tight_spark.conf.set("spark.starmart.taskBytes", 8 * 1_000)
    tight_spark.conf.set(skew.HOT_KEY_BYTES_CONF, 0)
    for batch_size in (2_000 * cores, 6_000 * cores):
        batch_df = tight_spark.range(batch_size).selectExpr(
            "if(id % 2 = 0, -1, id) AS id"
        )
        new_df = joins.find_new_rows(batch_df, tight_spark.range(10), "id")
        row_counts = [
            n for _, n in new_df.groupBy(F.spark_partition_id()).count().collect()
        ]
        assert sum(row_counts) == batch_size // 2 + 1 - 5
        assert max(row_counts) < 1_000


def test_only_updated_moved_and_deleted_lines_are_joined_on_line_id(
    tight_spark, shop, folder, monkeypatch
):
    star = StarSchema.stored(
        create_loaded_store(ParquetSource(tight_spark, folder)).snapshot()
    )
    shop.edit(src.ORDER_LINE, 6, order_id=8)
    shop.edit(src.ORDER_LINE, 7, line_total=None)
    shop.remove(src.ORDER_LINE, 8)
    dedup_inputs = {}
    original_newest_per_key = order_changes.newest_per_key

    def spy_newest_per_key(df, key, order):
        dedup_inputs[key[0]] = df
        return original_newest_per_key(df, key, order)

    monkeypatch.setattr(order_changes, "newest_per_key", spy_newest_per_key)
    stale_df = order_changes.stale_facts(
        ParquetSource(tight_spark, shop.source().folder), star
    )
    assert collect_sorted_rows(
        stale_df, "line_id", "order_id", "reason", "current_batch_year"
    ) == [
        (1, 1, "line_deleted", None),
        (2, 2, "line_changed", IN_4.year),
        (4, 4, "header_changed", IN_1.year),
        (5, 5, "header_missing", None),
        (6, 6, "line_changed", IN_4.year),
        (7, 7, "line_changed", IN_4.year),
        (8, 8, "line_deleted", None),
    ]
    assert {
        line_id
        for (line_id,) in collect_sorted_rows(dedup_inputs["line_id"], "line_id")
    } == {1, 2, 3, 6}


def test_compaction_limits_decoded_size_per_task(spark, store, monkeypatch):
    monkeypatch.setattr(upkeep, "SORT_BYTES", 2**20, raising=False)
    table = Table("texts", schema(id=BIGINT, text=TEXT))
    txn = store.transaction()
    txn.append(
        table,
        spark.range(4_000, numPartitions=20).withColumn("text", F.lit("x" * 1000)),
    )
    for _ in range(2):
        upkeep.compact_table(txn, table)
        row_counts = [
            n for _, n in txn.read(table).groupBy(F.input_file_name()).count().collect()
        ]
        assert (len(row_counts), sum(row_counts)) == (4, 4_000)
        assert max(row_counts) < 1_300


def test_loads_shuffle_orders_only_by_order_id_and_write_zstd(
    tight_spark, folder, written, shuffles
):
    details_df = loads.incremental_load(tight_spark, folder)
    for facts_df in written[FACT_SALES.name]:
        assert [key for key, _ in shuffles(facts_df, "order_id")] == ["order_id"] * 2
    assert shuffles(details_df, "line_id") == []
    footers = [pq.read_metadata(path) for path in details_df.inputFiles()]
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
    assert_results_equal(details_df, run_sql(folder, loads.INCREMENTAL_LOAD_SQL))


def test_strict_load_fails_before_writing_facts(shop, store, written):
    shop.sale(1)
    shop.line(2, 1, order_qty=2**31)
    shop.line(2, 1, order_qty=2**31)
    shop.line(3, 1, order_qty=-(2**31) - 1)
    shop.line(4, 1, order_qty=2**31 - 0.5)
    shop.line(5, 1, order_qty=2**31, product_id=404)
    shop.line(6, 404, order_qty=2**31)
    with pytest.raises(LimitViolationError) as exc_info:
        run_load(shop.source(), store, LoadConfig(strict=True), job_time=RUN_1)
    assert exc_info.value.misfits.oversized_quantities == 2
    assert FACT_SALES.name not in written


def test_load_partition_count_scales_with_order_line_bytes(
    tight_spark, folder, written, shuffles
):
    cores = tight_spark.sparkContext.defaultParallelism
    tight_spark.conf.set("spark.starmart.taskBytes", 2**11 // cores)
    details_df = loads.initial_load(tight_spark, folder)
    ((key, num_partitions),) = shuffles(written[FACT_SALES.name][0], "line_id")
    assert (key, num_partitions) == ("order_id", 2 * cores)
    assert shuffles(written[FACT_SALES.name][0], "freight") == [(key, num_partitions)]
    assert_results_equal(details_df, run_sql(folder, loads.INITIAL_LOAD_SQL))


def test_other_schema_avoids_fact_shuffle_by_dimension_key(
    tight_spark, shop, written, shuffles
):
    shop.add(other_schema.CUSTOMER, c_custkey=1)
    shop.add(other_schema.PART, p_partkey=1)
    for year in (1998, 2001):
        order = {"o_orderdate": IN_1.replace(year=year), "o_orderpriority": str(year)}
        shop.add(other_schema.ORDERS, o_orderkey=year, o_custkey=1, **order)
        shop.add(other_schema.LINEITEM, l_orderkey=year, l_partkey=1)
    folder = shop.source().folder
    details_df = other_schema.incremental_load_other_schema(tight_spark, folder)
    shuffle_keys = [key for df in written["facts"] for key, _ in shuffles(df, "amount")]
    assert shuffle_keys == ["order_id"] * 2
    assert_results_equal(
        details_df, run_sql(folder, other_schema.INCREMENTAL_LOAD_OTHER_SCHEMA_SQL)
    )


def test_summary_refresh_shuffles_facts_only_by_order_id(
    tight_spark, folder, written, shuffles
):
    summary_df = reports.refresh_monthly_summary(tight_spark, folder)
    refresh_dfs = written[MONTHLY_SUMMARY.name]
    assert [key for df in refresh_dfs for key, _ in shuffles(df, "order_id")] == [
        "order_id"
    ] * 2
    assert_results_equal(
        summary_df, run_sql(folder, reports.REFRESH_MONTHLY_SUMMARY_SQL)
    )


def test_streamed_lines_are_shuffled_twice_into_bounded_partitions(
    tight_spark, folder, shuffles, monkeypatch
):
    cores = tight_spark.sparkContext.defaultParallelism
    recorded_shuffles = []
    tight_spark.conf.set("spark.starmart.taskBytes", 2**9 // cores)

    def spy_materialize(df):
        recorded_shuffles.extend(shuffles(df, "line_total"))
        return materialize(df)

    monkeypatch.setattr(streamed_orders, "materialize", spy_materialize)
    totals_df = streams.stream_monthly_sales(tight_spark, folder)
    assert [key for key, _ in recorded_shuffles] == ["line_id", "order_id"]
    assert all(num_partitions > cores for _, num_partitions in recorded_shuffles)
    assert_results_equal(totals_df, run_sql(folder, streams.STREAM_MONTHLY_SALES_SQL))


def test_roll_forward_partition_count_scales_with_order_line_bytes(
    tight_spark, folder, shuffles
):
    cores = tight_spark.sparkContext.defaultParallelism
    num_bytes = skew.estimate_input_bytes(
        ParquetSource(tight_spark, folder).states(src.ORDER_LINE)
    )
    tight_spark.conf.set("spark.starmart.taskBytes", num_bytes // (3 * cores) + 1)
    movements_df = corrections.roll_forward_booked_sales(tight_spark, folder)
    assert [n for _, n in shuffles(movements_df, "line_id")] == [3 * cores] * 3
    assert_results_equal(
        movements_df, run_sql(folder, corrections.ROLL_FORWARD_BOOKED_SALES_SQL)
    )


def test_skew_handling_keeps_non_skewed_keys_in_bounded_partitions(
    tight_spark, shop, folder, shuffles
):
    for amount in range(50):
        shop.log_edit(src.ORDER_LINE, 6, IN_4, line_total=amount)
        shop.log_edit(src.ORDER_HEADER, 6, IN_4, batch_month=amount)
    folder = shop.source().folder
    cores = tight_spark.sparkContext.defaultParallelism
    num_bytes = skew.estimate_input_bytes(
        ParquetSource(tight_spark, folder).states(src.ORDER_LINE)
    )
    tight_spark.conf.set("spark.starmart.taskBytes", num_bytes // (3 * cores) + 1)
    tight_spark.conf.set(skew.HOT_KEY_BYTES_CONF, 0)
    movements_df = corrections.roll_forward_booked_sales(tight_spark, folder)
    assert [n for _, n in shuffles(movements_df, "line_id")].count(3 * cores) == 3
    assert_results_equal(
        movements_df, run_sql(folder, corrections.ROLL_FORWARD_BOOKED_SALES_SQL)
    )


@pytest.mark.parametrize(
    ("late_amount", "late_digits"),
    [
        ("99999999999999.9999", 18),
        ("100000000000000.0000", 19),
        ("-999999999999999.9999", 19),
    ],
)
def test_restart_narrows_decimal_precision_when_all_amounts_fit(
    tight_spark, shop, folder, written, late_amount, late_digits
):
    tight_spark.conf.set(skew.TASK_BYTES_CONF, 2**10)
    shop.line(20, 1, line_total=Decimal("-99999999999999.9999"), order_qty=-2.5)
    shop.line(21, 1, line_total=None)
    shop.line(22, 7, IN_4, line_total=Decimal(late_amount))
    folder = shop.source().folder
    totals_df = loads.restart_interrupted_load(tight_spark, folder)
    assert_results_equal(totals_df, run_sql(folder, loads.RESTART_INTERRUPTED_LOAD_SQL))
    for table_name in ("stg_order_line", FACT_SALES.name):
        precisions = [
            df.schema["line_total"].dataType.precision for df in written[table_name]
        ]
        assert precisions == [18, late_digits, late_digits]
    assert collect_sorted_rows(
        written[FACT_SALES.name][0].filter("line_id = 20"), "quantity"
    ) == [(-2,)]


def test_control_totals_do_not_shuffle_lines(spark, folder, shuffles):
    totals_df = compute_control_totals(
        create_loaded_store(ParquetSource(spark, folder), [RUN_1]).snapshot()
    )
    assert shuffles(totals_df, "line_id") == []
    assert collect_sorted_rows(totals_df, "row_count", "distinct_ids") == [
        (0, 0),
        (1, 1),
        (1, 1),
        (7, 7),
    ]


def test_valid_batch_is_checked_without_shuffling_ids(spark, shuffles, monkeypatch):
    lines_df = spark.range(2_000).selectExpr(
        "id div 7 AS order_id", "id AS line_id", "id % 9 AS item"
    )
    stored_df, batch_df = (
        materialize(lines_df.filter(f"line_id % 2 = {parity}")) for parity in (0, 1)
    )
    constraints = Constraints(
        key=["order_id", "line_id"], references={"item": spark.range(9)}
    )
    executed_dfs = []
    for action in ("first", "count"):

        def spy_action(df, original_action=getattr(type(lines_df), action)):
            executed_dfs.append(df)
            return original_action(df)

        monkeypatch.setattr(type(lines_df), action, spy_action)
    assert count_violations(batch_df, stored_df, constraints) == Violations(
        1_000, 0, 0, 0
    )
    assert executed_dfs
    assert not any(
        shuffles(df, c) for df in executed_dfs for c in ("line_id", "missing_id")
    )


def test_single_violation_is_detected_among_adjacent_ids(spark):
    ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    schema_ddl = "part bigint, id bigint, target bigint"
    stored_df = spark.createDataFrame([(1, n, n) for n in ids], schema_ddl)
    constraints = Constraints(
        key=["part", "id"], references={"target": stored_df.select("target")}
    )
    for extra_rows, duplicate_count, dangling_count in [
        ([(2, None, None)], 0, 0),
        ([(2, None, 0), (2, None, 62)], 2, 1),
        ([(1, 63, 128)], 1, 1),
        ([(2, -1, -2)], 2, 1),
    ]:
        batch_df = spark.createDataFrame(
            [(2, n, n) for n in ids] + extra_rows, schema_ddl
        )
        expected = Violations(
            len(ids) + len(extra_rows), 0, duplicate_count, dangling_count
        )
        assert count_violations(batch_df, stored_df, constraints) == expected


@pytest.mark.parametrize("step", [1, 1_000])
def test_count_keys_shuffles_only_sparse_keys(spark, shuffles, step):
    df = spark.range(-3_000, 3_000).selectExpr(
        f"nullif(id div 2, 0) * {step} AS number"
    )
    subtotals_df = joins.count_keys(df, ["number"], 12)
    assert collect_sorted_rows(
        subtotals_df.agg(F.sum("row_count"), F.sum("distinct_keys"))
    ) == [(6_000, 2_999)]
    assert shuffles(subtotals_df, "number") == ([("_word", 12)] if step > 1 else [])


def test_files_with_mixed_decimal_precision_are_read_as_one_table(spark, store):
    table = Table(
        "amounts", schema(id=BIGINT, amount=AMOUNT, year=INT), partition_by=("year",)
    )
    max_amount = Decimal("999999999999999.9999")
    batches = {
        18: [(1, Decimal("-0.0001"), 2020), (2, None, None)],
        19: [(3, max_amount, 2020)],
    }
    for precision, rows in batches.items():
        with store.transaction() as txn:
            schema_ddl = f"id bigint, amount decimal({precision},4), year int"
            appended_df = txn.append(table, spark.createDataFrame(rows, schema_ddl))
        file_schemas = map(pq.read_schema, appended_df.inputFiles())
        assert {s.field("amount").type.precision for s in file_schemas} == {precision}
        assert appended_df.schema == table.schema
    stored_df = store.read(table)
    assert (stored_df.schema, collect_sorted_rows(stored_df)) == (
        table.schema,
        batches[18] + batches[19],
    )
    assert collect_sorted_rows(
        stored_df.filter(F.col("amount") <= max_amount), "id"
    ) == [(1,), (3,)]
    assert upkeep.obsolete_files(store).isEmpty()
    with store.transaction() as txn:
        txn.truncate(table)
    assert upkeep.obsolete_files(store).count() == 3

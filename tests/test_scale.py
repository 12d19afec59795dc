"""Tests for query plan properties that matter at scale."""

import re
from concurrent.futures import ThreadPoolExecutor, wait
from itertools import count

import pytest
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.skew import estimate_input_bytes
from starmart.operators.windows import (
    number_within_group,
    with_group_totals,
    with_neighbour,
)
from starmart.plans import repairs, staging
from starmart.plans.orders import order_lines
from starmart.queries import dimensions, estimates, loads, orders, quality, reports
from starmart.queries.scenario import FIRST_RUN
from starmart.scratch import materialize
from starmart.sources.source import ParquetSource
from tests.compare import assert_results_equal, run_sql

NUM_ROWS = 60_000
NUM_PARTITIONS = 16
UNMATERIALIZED_QUERIES = [
    reports.reconcile_monthly_sales,
    reports.sales_rollup,
    reports.top_products_by_country,
    reports.customer_sales_summary,
    reports.daily_open_orders,
    dimensions.flatten_product_catalog,
    dimensions.localize_product_descriptions,
    dimensions.rebuild_product_history,
    quality.account_for_order_lines,
    quality.batch_summary,
    orders.allocate_header_amounts,
    orders.margin_at_historic_cost,
    orders.expand_line_units,
    estimates.approx_hot_keys,
    estimates.forecast_category_orders,
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture(scope="module")
def wide_spark(large_spark):
    original_partitions = large_spark.conf.get("spark.sql.shuffle.partitions")
    large_spark.conf.set("spark.sql.shuffle.partitions", NUM_PARTITIONS)
    yield large_spark
    large_spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


@pytest.fixture(scope="module")
def lines(wide_spark):
    """Return skewed order lines: one order has a third of the rows, one product another third."""
    return materialize(
        wide_spark.range(NUM_ROWS).selectExpr(
            "id AS line_id",
            "if(id % 3 = 0, 0, id div 7) AS order_id",
            "if(id % 3 = 1, 0, id % 1000) AS product_id",
        )
    )


def members(lines_df, join_key):
    return materialize(lines_df.sparkSession.range(NUM_ROWS).toDF(join_key))


@pytest.mark.parametrize(
    "step",
    [
        lambda df: lookup(
            df, members(df, "product_id"), "product_id", spread_by="line_id"
        ),
        lambda df: order_lines(df, orders=members(df, "order_id")),
        lambda df: with_neighbour(
            df, "product_id", ["line_id"], F.col("order_id"), "before"
        ),
        lambda df: number_within_group(df, "product_id", ["line_id"]),
        lambda df: with_group_totals(df, "order_id", {"n": F.count("*")}),
    ],
    ids=[
        "lookup",
        "order_lines",
        "with_neighbour",
        "number_within_group",
        "with_group_totals",
    ],
)
def test_hot_keys_do_not_skew_partitions(lines, step):
    result_df = step(lines)
    partition_sizes = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max(F.struct("*")))
        .collect()
    )
    assert sum(row[1] for row in partition_sizes) == NUM_ROWS
    assert max(row[1] for row in partition_sizes) < 2 * NUM_ROWS / NUM_PARTITIONS


def test_highly_compressed_large_table_is_not_broadcast(spark, plan_of):
    session = spark.newSession()
    lookup_df = materialize(
        session.range(50_000).selectExpr("id", "repeat('text ', 80) AS text")
    )
    session.conf.set(
        "spark.sql.autoBroadcastJoinThreshold", estimate_input_bytes(lookup_df) // 2
    )
    joined_df = lookup(session.range(NUM_ROWS), lookup_df, "id", spread_by="id")
    assert joined_df.toArrow().num_rows == NUM_ROWS
    assert "Broadcast" not in plan_of(joined_df)


@pytest.mark.parametrize(
    "query", UNMATERIALIZED_QUERIES, ids=lambda query: query.__name__
)
def test_plans_use_only_equi_joins_and_no_python_udfs(spark, data_dir, plan_of, query):
    plan = plan_of(query(spark, f"{data_dir}/sf0.001"))
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas", plan
    )


def test_large_order_line_table_is_scanned_once_and_shuffled_twice(
    large_spark, data_dir, plan_of
):
    plan = plan_of(reports.monthly_sales_star(large_spark, f"{data_dir}/sf0.01"))
    assert plan.count("src_order_line.parquet") == 1
    shuffles = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((\w+)", plan
    )
    assert [key for columns, key in shuffles if "line_id" in columns] == [
        "product_id",
        "order_id",
    ]


def test_only_date_dimension_is_broadcast_regardless_of_size(
    large_spark, data_dir, plan_of
):
    plan = plan_of(reports.monthly_sales_star(large_spark, f"{data_dir}/sf0.001"))
    join_keys = re.findall(r"\) BroadcastHashJoin\nLeft keys \[1\]: \[(.*)\]", plan)
    assert len(join_keys) == 4
    assert all("date" in key for key in join_keys)


def test_repairs_filter_lines_before_deduplicating(large_spark, data_dir, plan_of):
    source = ParquetSource(large_spark, f"{data_dir}/sf0.001")
    line_ids_df = materialize(
        staging.ORDER_LINE.extract(source).select("line_id").limit(5)
    )
    plan_tree = plan_of(repairs.get_lines_by_ids(source, line_ids_df)).partition(
        "\n\n"
    )[0]
    plan_nodes = re.findall(r"Aggregate|\w+Join LeftSemi|Scan parquet", plan_tree)
    assert plan_nodes[: plan_nodes.index("Scan parquet")] == [
        "Aggregate",
        "Aggregate",
        "SortMergeJoin LeftSemi",
        "BroadcastHashJoin LeftSemi",
    ]


def test_extraction_pushes_down_watermark_filter_and_prunes_columns(
    spark, data_dir, plan_of
):
    source = ParquetSource(spark, f"{data_dir}/sf0.001")
    plan = plan_of(staging.ORDER_HEADER.extract(source, FIRST_RUN))
    assert "GreaterThan(modified_date" in plan
    assert "order_comment" not in plan


def test_load_recovers_from_lost_shuffle_files(large_spark, data_dir):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    folder = f"{data_dir}/sf0.001"
    map_output_tracker = large_spark._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(2) as pool:
        facts_future = pool.submit(
            lambda: loads.incremental_load(large_spark, folder).toArrow()
        )
        products_future = pool.submit(
            lambda: dimensions.load_dim_product(large_spark, folder).toArrow()
        )
        # Increase the interval between failures so the loads can also finish on slow machines.
        timeouts = count(1, 0.5)
        while wait([facts_future, products_future], timeout=next(timeouts)).not_done:
            map_output_tracker.removeOutputsOnHost(
                large_spark.conf.get("spark.driver.host")
            )
    assert_results_equal(
        facts_future.result(), run_sql(folder, loads.INCREMENTAL_LOAD_SQL)
    )
    assert_results_equal(
        products_future.result(), run_sql(folder, dimensions.LOAD_DIM_PRODUCT_SQL)
    )


def test_incremental_read_prunes_daily_partitions_before_watermark(
    spark, data_dir, tmp_path
):
    unpartitioned_source = ParquetSource(spark, f"{data_dir}/sf0.001")
    table = staging.PRODUCT.origin
    products_df = unpartitioned_source.read(table).withColumn(
        "modified_day", F.col("modified_date").cast("date")
    )
    products_df.write.partitionBy("modified_day").parquet(
        str(tmp_path / f"{table.name}.parquet")
    )
    # Add a corrupt file to the earliest partition so the read fails unless that partition is pruned.
    earliest_partition = min(
        (tmp_path / f"{table.name}.parquet").glob("modified_day=*")
    )
    (earliest_partition / "damaged.parquet").write_text("not Parquet")
    changed_df = ParquetSource(spark, str(tmp_path)).changed_since(table, FIRST_RUN)
    assert_results_equal(
        changed_df, unpartitioned_source.changed_since(table, FIRST_RUN).toArrow()
    )

"""Streaming jobs for order lines and headers."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.aggregates import sum_or_zero, whole_total
from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow
from starmart.operators.joins import (
    lookup_members,
    prune_to_batch,
    find_new_rows,
    semi_join_batch,
    repartition_by_key,
    union_all,
    with_membership_flags,
)
from starmart.operators.skew import task_count
from starmart.operators.updates import first_matching_route
from starmart.plans import staging
from starmart.plans.facts import append_facts, get_processed_line_ids
from starmart.plans.orders import get_dated_orders
from starmart.plans.products import get_product_categories
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source, is_modified_after
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import start_stream
from starmart.tables import AMOUNT, BIGINT, INT, TEXT, TOTAL, Table, schema

WAITING_LINES = Table(
    "waiting_lines",
    schema(
        line_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        order_qty=AMOUNT,
        unit_price=AMOUNT,
        unit_price_discount=AMOUNT,
        line_total=AMOUNT,
    ),
    key=("line_id",),
)

_LINE_AMOUNT = schema(line_id=BIGINT, order_id=BIGINT, line_total=AMOUNT)

MATCHED_LINES = Table("matched_lines", _LINE_AMOUNT)
ORDER_STATES = Table(
    "order_states",
    schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        sub_total=AMOUNT,
        line_count=BIGINT,
        lines_total=TOTAL,
        status=TEXT,
    ),
    key=("order_id",),
)

COUNTED_LINES = Table("counted_lines", _LINE_AMOUNT).with_columns(product_id=BIGINT)
UNCOUNTED_LINES = Table("uncounted_lines", COUNTED_LINES.schema, key=("line_id",))
COUNTED_ENTRIES = Table("counted_entries", schema(order_id=BIGINT, category=TEXT))
CATEGORY_MONTHS = Table(
    "category_months",
    schema(
        year=INT,
        month=INT,
        category=TEXT,
        line_count=BIGINT,
        order_count=BIGINT,
        total_sales=TOTAL,
        net_sales=TOTAL,
    ),
)


def stage_lines(
    lines: DataFrame, store: TableStore, watermark: datetime, every: str | None = None
) -> StreamingQuery:
    """Append each line modified after the watermark to the staging table, exactly once."""
    table = staging.ORDER_LINE.table

    def apply_batch(change: Transaction, batch: DataFrame) -> None:
        _append_new_lines(change, table, batch)

    modified_lines = lines.filter(is_modified_after(watermark))
    return start_stream(modified_lines, store, "stage_lines", apply_batch, every)


def load_facts(
    lines: DataFrame,
    source: Source,
    store: TableStore,
    job_time: datetime | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Load each new line as one fact or one reject, using the same rules as the batch load.

    Every micro-batch reads the current source headers and stored dimensions, and processes orders
    dated up to ``job_time`` (default: the current time). A line that arrives before its header or
    its order date is buffered in a table, with no expiry.
    """

    def apply_batch(change: Transaction, batch: DataFrame) -> None:
        window = LoadWindow(MIN_TIMESTAMP, job_time or datetime.now())
        headers = staging.ORDER_HEADER.extract(source).filter(
            window.contains("order_date")
        )
        ready_lines = _release_ready_lines(
            change,
            WAITING_LINES,
            batch,
            get_processed_line_ids(change),
            {"order_id": headers},
        )
        append_facts(
            change,
            prune_to_batch(headers, ready_lines, "order_id"),
            ready_lines,
            window,
        )

    modified_lines = lines.filter(is_modified_after(MIN_TIMESTAMP))
    return start_stream(modified_lines, store, "load_facts", apply_batch, every)


def match_orders(
    headers: DataFrame, lines: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Track whether each order's header and lines have arrived and their totals reconcile."""

    def apply_batch(change: Transaction, batch: DataFrame) -> None:
        new_lines = _append_new_lines(
            change, MATCHED_LINES, batch.dropna(subset="line_id")
        )
        updates = union_all(
            [
                batch.filter("has_header"),
                new_lines.selectExpr(
                    "order_id", "1 AS line_count", "line_total AS lines_total"
                ),
            ]
        )
        affected_ids = materialize(updates.select("order_id").distinct())
        stored = semi_join_batch(change.read(ORDER_STATES), affected_ids, "order_id")
        previous = stored.withColumn("has_header", F.col("status") != "no_header")
        change.upsert(
            ORDER_STATES, _aggregate_order_states(union_all([previous, updates]))
        )

    streams = [
        headers.selectExpr(
            "order_id", "customer_id", "sub_total", "true AS has_header"
        ),
        lines.select(MATCHED_LINES.columns).dropna(subset="order_id"),
    ]
    return start_stream(union_all(streams), store, "match_orders", apply_batch, every)


def sum_monthly_sales(
    lines: DataFrame, source: Source, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate sales by month and category.

    An order's total is added only with its first line in each category, so the job tracks the
    (order, category) pairs already counted as well as the lines. A line that arrives before its
    dated header or its product is buffered in a table and counted once both exist.
    """
    group_keys = ["year", "month", "category"]

    def apply_batch(change: Transaction, batch: DataFrame) -> None:
        dated_headers = source.read(src.ORDER_HEADER).dropna(subset="order_date")
        dependencies = {
            "order_id": dated_headers,
            "product_id": source.read(src.PRODUCT),
        }
        ready_lines = _release_ready_lines(
            change, UNCOUNTED_LINES, batch, change.read(COUNTED_LINES), dependencies
        )
        new_lines = change.append(COUNTED_LINES, ready_lines)
        headers = prune_to_batch(dated_headers, new_lines, "order_id")
        counted_pairs = prune_to_batch(
            change.read(COUNTED_ENTRIES), new_lines, "order_id"
        )
        categories = get_product_categories(source)
        pair_key = F.struct(*COUNTED_ENTRIES.columns)
        categorized_lines = lookup_members(
            new_lines, categories, "product_id", "inner", spread_by="line_id"
        )
        num_partitions = task_count(new_lines)
        order_categories = materialize(
            repartition_by_key(
                categorized_lines, "order_id", num_partitions, sample_from=new_lines
            )
            .groupBy("order_id", "category")
            .agg(
                F.count("*").alias("line_count"), F.sum("line_total").alias("net_sales")
            )
            .join(
                get_dated_orders(headers, "total_due", tasks=num_partitions), "order_id"
            )
            .join(
                counted_pairs.select(pair_key.alias("counted")),
                pair_key == F.col("counted"),
                "left",
            )
        )
        is_new = F.col("counted").isNull()
        change.append(COUNTED_ENTRIES, order_categories.filter(is_new))
        deltas = order_categories.withColumns(
            {
                "order_count": F.when(is_new, 1),
                "total_sales": F.when(is_new, F.col("total_due")),
            }
        )
        grouped = union_all([change.read(CATEGORY_MONTHS), deltas]).groupBy(*group_keys)
        counts = (
            whole_total(name).alias(name) for name in ("line_count", "order_count")
        )
        amounts = (
            sum_or_zero(name).alias(name) for name in ("total_sales", "net_sales")
        )
        change.overwrite(CATEGORY_MONTHS, grouped.agg(*counts, *amounts))

    return start_stream(
        lines.select(COUNTED_LINES.columns), store, "monthly", apply_batch, every
    )


def _release_ready_lines(
    change: Transaction,
    buffer_table: Table,
    batch: DataFrame,
    processed_lines: DataFrame,
    dependencies: Mapping[str, DataFrame],
) -> DataFrame:
    """Return the new and buffered lines whose foreign keys all resolve.

    ``dependencies`` maps each foreign key column to the DataFrame it references. Lines in
    ``processed_lines`` are ignored, as are lines with a null key, which could never resolve. Only
    lines added to or removed from the buffer cause writes to ``buffer_table``.
    """
    buffered_lines = change.read(buffer_table)
    seen_ids = union_all(
        df.select("line_id") for df in (processed_lines, buffered_lines)
    )
    incoming_lines = batch.select(buffer_table.columns).dropna(
        subset=list(dependencies)
    )
    new_lines = materialize(find_new_rows(incoming_lines, seen_ids, "line_id"))
    candidates = union_all(
        [new_lines, buffered_lines.withColumn("waited", F.lit(True))]
    )
    checked = candidates.withColumn("is_ready", F.lit(True))
    match_flag = {"is_met": F.lit(True)}
    for key, df in dependencies.items():
        parent_rows = prune_to_batch(df, candidates, key)
        flagged = with_membership_flags(
            checked,
            parent_rows,
            key,
            match_flag,
            spread_by="line_id",
            sample_from=candidates,
        )
        checked = flagged.withColumn(
            "is_ready", F.col("is_ready") & F.col("is_met")
        ).drop("is_met")
    checked = materialize(checked)
    ready_lines = checked.filter("is_ready").drop("is_ready")
    lines_to_buffer = checked.filter(~F.col("is_ready") & F.col("waited").isNull())
    change.upsert(buffer_table, lines_to_buffer, removed=ready_lines.filter("waited"))
    return ready_lines.drop("waited")


def _append_new_lines(change: Transaction, table: Table, lines: DataFrame) -> DataFrame:
    return change.append(table, find_new_rows(lines, change.read(table), "line_id"))


def _aggregate_order_states(df: DataFrame) -> DataFrame:
    status_conditions = {
        "no_header": ~F.col("has_header").eqNullSafe(True),
        "no_lines": F.col("line_count") == 0,
        "complete": F.col("lines_total") == F.col("sub_total"),
    }
    return (
        df.groupBy("order_id")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("has_header", "customer_id", "sub_total")
            ),
            whole_total("line_count").alias("line_count"),
            sum_or_zero("lines_total").alias("lines_total"),
        )
        .withColumn("status", first_matching_route(status_conditions, "unbalanced"))
    )

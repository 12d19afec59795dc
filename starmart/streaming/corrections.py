"""Maintain yearly sales per customer as orders and lines are updated, reassigned and deleted.

Changes propagate through three tables as deltas between each row's new and old state: from lines
to their orders, and from orders to the totals per customer and booking year.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmart.functions.aggregates import sum_or_zero, whole_total
from starmart.operators.changes import newest_per_key
from starmart.operators.joins import (
    prune_to_batch,
    semi_join_batch,
    null_safe_join_condition,
    union_all,
)
from starmart.plans.order_changes import is_not_deleted
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import start_stream
from starmart.tables import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    INT,
    TIMESTAMP,
    TOTAL,
    Table,
    schema,
)

# Deleted rows are kept as versioned tombstones, so that an older edit cannot restore them.
_STATE_FIELDS = {"modified_date": TIMESTAMP, "edit_id": BIGINT, "live": BOOLEAN}
_HEADER_FIELDS = {
    "customer_id": BIGINT,
    "batch_year": INT,
    "total_due": AMOUNT,
    **_STATE_FIELDS,
}

CURRENT_LINES = Table(
    "current_lines",
    schema(line_id=BIGINT, order_id=BIGINT, line_total=AMOUNT, **_STATE_FIELDS),
    key=("line_id",),
)
# The header columns are null until the order's header arrives.
CURRENT_ORDERS = Table(
    "current_orders",
    schema(order_id=BIGINT, **_HEADER_FIELDS, line_count=BIGINT, net_sales=TOTAL),
    key=("order_id",),
)
CUSTOMER_YEARLY_TOTALS = Table(
    "customer_years",
    schema(
        customer_id=BIGINT,
        batch_year=INT,
        line_count=BIGINT,
        order_count=BIGINT,
        total_sales=TOTAL,
        net_sales=TOTAL,
    ),
    key=("customer_id", "batch_year"),
)


def correct_customer_sales(
    header_edits: DataFrame,
    line_edits: DataFrame,
    source: Source,
    store: TableStore,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain totals over non-deleted lines and headers, bootstrapped from the source tables."""

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        is_line = F.col("line_id").isNotNull()
        line_deltas = _upsert_line_edits(txn, batch.filter(is_line))
        updates = materialize(
            _aggregate_by_order(union_all([batch.filter(~is_line), line_deltas]))
        )
        before = materialize(
            semi_join_batch(txn.read(CURRENT_ORDERS), updates, "order_id")
        )
        after = txn.upsert(
            CURRENT_ORDERS, _aggregate_by_order(union_all([before, updates]))
        )
        _apply_deltas_to_totals(
            txn,
            union_all(
                [
                    _get_signed_order_totals(before, -1),
                    _get_signed_order_totals(after, 1),
                ]
            ),
        )

    snapshot = _union_headers_and_lines(
        source.before_edits(src.ORDER_HEADER), source.before_edits(src.ORDER_LINE)
    )
    edits = _union_headers_and_lines(header_edits, line_edits)
    return start_stream(
        edits, store, "correct_customer_sales", apply_batch, every, snapshot
    )


def _union_headers_and_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    combined = union_all([headers, lines]).withColumn("live", is_not_deleted())
    return combined.select("line_id", "order_id", "line_total", *_HEADER_FIELDS)


def _upsert_line_edits(txn: Transaction, edits: DataFrame) -> DataFrame:
    """Upsert edits that are newer than the stored line and return the deltas for their orders."""
    latest_edits = newest_per_key(
        edits.select(CURRENT_LINES.columns), ["line_id"], src.EDIT_ORDER
    )
    stored = prune_to_batch(txn.read(CURRENT_LINES), edits, "line_id")
    version = F.struct(*src.EDIT_ORDER)
    previous = stored.select(
        "line_id", F.struct("*", version.alias("rank")).alias("old")
    )
    is_newer = F.col("old").isNull() | (version > F.col("old.rank"))
    updates = materialize(
        latest_edits.join(previous, "line_id", "left").filter(is_newer)
    )
    txn.upsert(CURRENT_LINES, updates)

    def to_deltas(lines: DataFrame, sign: int) -> DataFrame:
        measures = {
            "line_count": F.lit(sign),
            "net_sales": _apply_sign("line_total", sign),
        }
        active_lines = lines.filter(F.col("live") & F.col("order_id").isNotNull())
        return active_lines.withColumns(measures).select("order_id", *measures)

    return union_all([to_deltas(updates.select("old.*"), -1), to_deltas(updates, 1)])


def _aggregate_by_order(df: DataFrame) -> DataFrame:
    """Return each order's latest header, if any, with its line count and net sales."""
    header_version = F.when(F.col("live").isNotNull(), F.struct(*src.EDIT_ORDER))
    orders = df.groupBy("order_id").agg(
        F.max_by(F.struct(*_HEADER_FIELDS), header_version).alias("header"),
        whole_total("line_count").alias("line_count"),
        sum_or_zero("net_sales").alias("net_sales"),
    )
    return orders.select("order_id", "header.*", "line_count", "net_sales")


def _get_signed_order_totals(orders: DataFrame, sign: int) -> DataFrame:
    return orders.filter(F.col("live") & (F.col("line_count") > 0)).select(
        *CUSTOMER_YEARLY_TOTALS.key,
        _apply_sign("line_count", sign).alias("line_count"),
        F.lit(sign).alias("order_count"),
        _apply_sign("total_due", sign).alias("total_sales"),
        _apply_sign("net_sales", sign).alias("net_sales"),
    )


def _apply_deltas_to_totals(txn: Transaction, deltas: DataFrame) -> None:
    def aggregate_totals(df: DataFrame) -> DataFrame:
        counts = (
            whole_total(name).alias(name) for name in ("line_count", "order_count")
        )
        amounts = (
            sum_or_zero(name).alias(name) for name in ("total_sales", "net_sales")
        )
        return materialize(
            df.groupBy(*CUSTOMER_YEARLY_TOTALS.key).agg(*counts, *amounts)
        )

    net_deltas = aggregate_totals(deltas)
    stored = txn.read(CUSTOMER_YEARLY_TOTALS)
    before = stored.join(
        net_deltas,
        null_safe_join_condition(stored, net_deltas, CUSTOMER_YEARLY_TOTALS.key),
        "left_semi",
    )
    after = aggregate_totals(union_all([before, net_deltas]))
    has_lines = F.col("line_count") > 0
    txn.upsert(
        CUSTOMER_YEARLY_TOTALS,
        after.filter(has_lines),
        removed=after.filter(~has_lines),
    )


def _apply_sign(column: str, sign: int) -> Column:
    return F.col(column) if sign > 0 else -F.col(column)

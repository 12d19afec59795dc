"""Sales warehouse management: watermark, date dimension, resets and status metrics."""

from collections.abc import Iterable
from datetime import date, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import whole_total
from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow, timestamp_ntz_literal
from starmart.operators.calendar import DIM_DATE, build_date_dimension
from starmart.operators.dimensions import current_versions
from starmart.operators.joins import count_keys, union_all
from starmart.operators.reconcile import count_rows
from starmart.operators.skew import task_count
from starmart.plans import staging
from starmart.plans.model import (
    CALENDAR_RANGE,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    MONTHLY_SUMMARY,
    REJECTS,
    RUN_LOG,
)
from starmart.session import run_concurrently
from starmart.sources.store import Snapshot, TableStore, Transaction
from starmart.sources.upkeep import compact_table, get_file_sizes, obsolete_files
from starmart.tables import TIMESTAMP, TOTAL, Table

STAR_TABLES = (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, MONTHLY_SUMMARY)
STAGING_TABLES = tuple(feed.table for feed in staging.ALL_FEEDS)
TABLES = (*STAGING_TABLES, *STAR_TABLES, DIM_DATE, REJECTS, RUN_LOG)


class ResetScope(StrEnum):
    STAGING = "staging"
    STAR = "star"
    WAREHOUSE = "warehouse"


def read_watermark(snapshot: Snapshot) -> datetime:
    """Return the job time of the last completed load, or 1900-01-01 if there was none."""
    watermark = snapshot.properties.get("watermark")
    return datetime.fromisoformat(watermark) if watermark else MIN_TIMESTAMP


def get_loaded_window(snapshot: Snapshot) -> LoadWindow:
    """Return the time window covered by all loads so far."""
    return LoadWindow(MIN_TIMESTAMP, read_watermark(snapshot))


def write_watermark(change: Transaction, watermark: datetime) -> None:
    """Set the watermark. It commits atomically with the data, so it can never get ahead of it."""
    change.properties["watermark"] = watermark.isoformat()


def write_calendar(
    change: Transaction, days: tuple[date, date] = CALENDAR_RANGE
) -> DataFrame:
    return change.overwrite(DIM_DATE, build_date_dimension(change.spark, *days))


def ensure_calendar(change: Transaction) -> None:
    """Seed the date dimension if missing. Other tables start empty with their declared schemas."""
    if not change.folders(DIM_DATE):
        write_calendar(change)


def widen_calendar(change: Transaction, days: tuple[date, date]) -> None:
    """Extend the date dimension to cover ``days``. Existing dates are never removed."""
    current_range = tuple(
        change.read(DIM_DATE).agg(F.min("full_date"), F.max("full_date")).first()
    )
    bounds = [*days, *filter(None, current_range)]
    if (min(bounds), max(bounds)) != current_range:
        write_calendar(change, (min(bounds), max(bounds)))


def create(store: TableStore, days: tuple[date, date] = CALENDAR_RANGE) -> None:
    """Create an empty warehouse, or extend an existing one's date dimension to cover ``days``."""
    with store.transaction() as txn:
        widen_calendar(txn, days)


def compact_tables(store: TableStore, tables: Iterable[Table] = TABLES) -> None:
    """Compact the tables' small files in one commit. Rows, keys and the watermark are unchanged."""
    with store.transaction() as txn:
        run_concurrently(
            store.spark, *(partial(compact_table, txn, table) for table in tables)
        )


def reset(store: TableStore, scope: ResetScope) -> None:
    """Truncate the tables in ``scope``. Rejects and the run log are always preserved.

    ``staging`` truncates the staging tables and ``star`` the facts, both business dimensions and
    the monthly summary. ``warehouse`` does the same as ``star``, then rebuilds the date dimension
    and resets the watermark, so the next incremental load reprocesses everything.
    """
    scope = ResetScope(scope)
    with store.transaction() as txn:
        if scope is ResetScope.STAGING:
            txn.truncate(*STAGING_TABLES)
        else:
            txn.truncate(*STAR_TABLES)
        if scope is ResetScope.WAREHOUSE:
            write_calendar(txn)
            write_watermark(txn, MIN_TIMESTAMP)


def get_table_sizes(snapshot: Snapshot) -> DataFrame:
    """Return one row with the row counts of the main tables and the watermark."""
    return count_rows(
        staged_lines=snapshot.read(staging.ORDER_LINE.table),
        facts=snapshot.read(FACT_SALES),
        customers=snapshot.read(DIM_CUSTOMER),
        product_versions=snapshot.read(DIM_PRODUCT),
        rejects=snapshot.read(REJECTS),
        calendar_days=snapshot.read(DIM_DATE),
    ).withColumn("watermark", timestamp_ntz_literal(read_watermark(snapshot)))


def compute_audit_metrics(snapshot: Snapshot, since_year: int) -> DataFrame:
    """Return one row of audit metrics for post-load sign-off."""
    facts = snapshot.read(FACT_SALES)
    versions = snapshot.read(DIM_PRODUCT)
    recent_facts = facts.filter(F.col("order_date_key") > since_year * 10_000)
    return count_rows(
        facts=facts,
        **{f"facts_since_{since_year}": recent_facts},
        rejects=snapshot.read(REJECTS),
        customers=snapshot.read(DIM_CUSTOMER),
        product_versions=versions,
        open_versions=current_versions(versions),
        expired_versions=versions.dropna(subset="effective_end"),
    ).withColumn("watermark", timestamp_ntz_literal(read_watermark(snapshot)))


def compute_control_totals(snapshot: Snapshot) -> DataFrame:
    """Return row count, distinct ids and amount per table to detect missing or duplicate rows."""
    null_amount = F.lit(None).cast(TOTAL)
    table_specs = [
        (DIM_CUSTOMER, "customer_id", null_amount),
        (DIM_PRODUCT, "product_id", F.sum("price")),
        (FACT_SALES, "line_id", F.sum("line_total")),
        (REJECTS, "line_id", null_amount),
    ]

    def compute_subtotals(df: DataFrame, id_column: str, amount: Column) -> DataFrame:
        return count_keys(df, [id_column], task_count(df), amount.alias("amount"))

    return union_all(
        compute_subtotals(snapshot.read(table), id_column, amount).select(
            F.lit(table.name).alias("table_name"),
            whole_total("row_count").alias("row_count"),
            whole_total("distinct_keys").alias("distinct_ids"),
            F.sum("amount").cast(TOTAL).alias("amount"),
        )
        for table, id_column, amount in table_specs
    )


def build_compaction_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Report control totals and file counts of the main tables before and after a compaction."""

    def count_files(snapshot: Snapshot) -> Column:
        counts = (
            (t.name, sum(map(len, get_file_sizes(snapshot, t).values())))
            for t in TABLES
        )
        counts_by_table = F.create_map(
            *(F.lit(item) for entry in counts for item in entry)
        )
        return counts_by_table[F.col("table_name")].cast("bigint")

    counts_before = compute_control_totals(before).select(
        "table_name", F.col("row_count").alias("rows_before")
    )
    obsolete_counts = obsolete_files(after.store).groupBy("table_name").count()
    totals = (
        compute_control_totals(after)
        .join(counts_before, "table_name")
        .join(obsolete_counts, "table_name", "left")
    )
    return totals.select(
        "table_name",
        "rows_before",
        F.col("row_count").alias("rows_after"),
        "distinct_ids",
        "amount",
        timestamp_ntz_literal(read_watermark(after)).alias("watermark"),
        count_files(before).alias("files_before"),
        count_files(after).alias("files_after"),
        F.coalesce("count", F.lit(0)).alias("obsolete_files"),
    )


def summarize_staging_tables(snapshot: Snapshot) -> DataFrame:
    """Return counts per staging table and, for incremental feeds, the ``modified_date`` range."""

    def summarize_feed(feed: staging.Feed) -> DataFrame:
        modified_date = (
            F.col("modified_date") if feed.incremental else F.lit(None).cast(TIMESTAMP)
        )
        return snapshot.read(feed.table).select(
            F.lit(feed.origin.name).alias("source_table"),
            F.lit("incremental" if feed.incremental else "full").alias("extract_mode"),
            F.count("*").alias("row_count"),
            F.count_distinct(feed.origin.id_column).alias("distinct_ids"),
            F.min(modified_date).alias("min_modified"),
            F.max(modified_date).alias("max_modified"),
        )

    return union_all(map(summarize_feed, staging.ALL_FEEDS))

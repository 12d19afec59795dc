"""Warehouse load: stage, merge dimensions, append facts, log the run, advance the watermark."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow, timestamp_ntz_literal
from starmart.operators.amounts import shorten_amounts
from starmart.operators.dimensions import max_or_zero
from starmart.operators.reconcile import count_rows
from starmart.operators.skew import exceeds_one_task
from starmart.plans.customers import (
    flatten_changed_customers,
    flatten_customers,
    merge_customers,
)
from starmart.plans.facts import (
    FactBatch,
    DimensionKeyLookups,
    append_facts,
    is_valid_fact,
    resolve_lines,
)
from starmart.plans.misfits import overflows_int32, validate_load_limits
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, RUN_LOG
from starmart.plans.products import (
    DEFAULT_LANGUAGE,
    flatten_changed_products,
    flatten_products,
    merge_products,
)
from starmart.plans.staging import (
    CUSTOMER_FEEDS,
    ORDER_FEEDS,
    PRODUCT_FEEDS,
    Feed,
    extract,
    stage_feeds,
)
from starmart.plans.warehouse import (
    STAR_TABLES,
    ensure_calendar,
    read_watermark,
    write_watermark,
)
from starmart.scratch import scratch_scope
from starmart.session import run_concurrently
from starmart.sources.source import Source, SourceAsOf
from starmart.sources.store import TableStore, Transaction


@dataclass(frozen=True)
class LoadConfig:
    """Settings that should stay consistent across all loads of a warehouse.

    ``language`` selects the product descriptions. With ``edits``, the customer and product edit
    feeds are applied, and the source is read as of the job time. ``any_time`` accepts order and
    ship dates with a non-midnight time. With ``strict_nulls``, a null product attribute is distinct
    from '', 0 and 1900-01-01. A ``strict`` load raises ``LimitViolationError`` instead of storing
    over-length text, a product version without a sell start date, or a quantity that overflows int32.
    """

    language: str = DEFAULT_LANGUAGE
    edits: bool = False
    any_time: bool = False
    strict_nulls: bool = False
    strict: bool = False

    def view_of(self, source: Source, job_time: datetime) -> Source:
        return SourceAsOf(source, job_time) if self.edits else source


DEFAULT_LOAD_CONFIG = LoadConfig()
LOAD_CONFIG_WITH_EDITS = LoadConfig(edits=True)


def run_load(
    source: Source,
    store: TableStore,
    rules: LoadConfig = DEFAULT_LOAD_CONFIG,
    *,
    initial: bool = False,
    job_time: datetime | None = None,
) -> None:
    """Atomically load changes since the watermark and advance it to ``job_time``.

    An ``initial`` load ignores the watermark and truncates the star schema; rejects are kept.
    ``job_time`` (default: now) is the upper bound for order dates and the effective date of new
    product versions. The watermark also advances past any edits excluded by ``rules``, so later
    loads will not pick them up.

    A failed load leaves the warehouse unchanged and is safe to retry. Rerunning a completed
    incremental load with the same job time is a no-op.
    """
    job_time = job_time or datetime.now()
    change = store.transaction()
    if not initial and job_time == read_watermark(change):
        return
    write_load(change, source, job_time, rules, initial=initial)
    write_watermark(change, job_time)
    change.commit()


def run_schedule(
    source: Source,
    store: TableStore,
    job_times: Iterable[datetime],
    rules: LoadConfig = LOAD_CONFIG_WITH_EDITS,
) -> None:
    """Run pending loads in order. By default, each reads the source as of its job time."""
    for job_time in sorted(job_times):
        watermark = read_watermark(store.snapshot())
        if job_time > watermark:
            run_load(
                source,
                store,
                rules,
                initial=watermark == MIN_TIMESTAMP,
                job_time=job_time,
            )


@scratch_scope()
def load_dimensions(
    source: Source,
    store: TableStore,
    rules: LoadConfig = DEFAULT_LOAD_CONFIG,
    job_time: datetime | None = None,
) -> None:
    """Merge the current state of all customers and products without changing facts or watermark.

    Intended for warehouses with streaming fact ingestion; it can run concurrently with the stream.
    The ``any_time`` and ``strict`` settings are ignored.
    """
    job_time = job_time or datetime.now()
    source = rules.view_of(source, job_time)
    customers = flatten_customers(*extract(source, CUSTOMER_FEEDS))
    products = flatten_products(*extract(source, PRODUCT_FEEDS), rules.language)

    def merge_dimensions(change: Transaction) -> None:
        run_concurrently(
            source.spark,
            lambda: merge_customers(change, customers),
            lambda: merge_products(change, products, job_time, rules.strict_nulls),
            lambda: ensure_calendar(change),
        )

    store.transact(merge_dimensions)


@scratch_scope()
def write_load(
    change: Transaction,
    source: Source,
    job_time: datetime,
    rules: LoadConfig = DEFAULT_LOAD_CONFIG,
    *,
    initial: bool = False,
) -> None:
    """Write all tables for one load without advancing the watermark or committing."""
    source = rules.view_of(source, job_time)
    window = LoadWindow(MIN_TIMESTAMP if initial else read_watermark(change), job_time)
    if job_time <= window.after:
        raise ValueError(
            f"The job time {job_time} is not after the watermark {window.after}"
        )
    if initial:
        change.truncate(*STAR_TABLES)
    previous_max_customer_key = max_or_zero(
        change.read_unmerged(DIM_CUSTOMER), "customer_key"
    )

    def stage(feeds: tuple[Feed, ...]) -> list[DataFrame]:
        return stage_feeds(change, source, feeds, window.after)

    def load_customers() -> None:
        merge_customers(change, flatten_changed_customers(*stage(CUSTOMER_FEEDS)))

    def load_products() -> None:
        changed_products = flatten_changed_products(
            *stage(PRODUCT_FEEDS), rules.language
        )
        merge_products(change, changed_products, job_time, rules.strict_nulls)

    def write_run_log(batch: FactBatch) -> None:
        entry = _build_run_log_entry(change, batch, previous_max_customer_key, window)
        change.append(RUN_LOG, entry.withColumn("is_initial", F.lit(initial)))

    (headers, lines), *_ = run_concurrently(
        source.spark,
        lambda: stage(ORDER_FEEDS),
        load_customers,
        load_products,
        lambda: ensure_calendar(change),
    )
    if exceeds_one_task(lines):
        headers, lines = map(shorten_amounts, (headers, lines))
    if rules.strict:
        # Quantity is the only limit on facts, so resolve just the overflowing lines to fail fast.
        overflow_lines = lines.filter(overflows_int32("order_qty"))
        resolved = resolve_lines(
            headers,
            overflow_lines,
            DimensionKeyLookups.of(change),
            window,
            rules.any_time,
        )
        validate_load_limits(change, resolved.filter(is_valid_fact()), job_time)
    append_facts(change, headers, lines, window, write_run_log, rules.any_time)


def _build_run_log_entry(
    change: Transaction,
    batch: FactBatch,
    previous_max_customer_key: Column,
    window: LoadWindow,
) -> DataFrame:
    """Build the run log entry from the written rows, so counts stay exact if tasks are rerun."""
    job_time = timestamp_ntz_literal(window.until)
    lines_by_outcome = {
        "lines_without_header": batch.without_header,
        "lines_outside_window": batch.outside_window,
        "facts_added": batch.facts,
        "rejects_added": batch.rejects,
    }
    customers, product_versions = map(change.read_unmerged, (DIM_CUSTOMER, DIM_PRODUCT))
    return count_rows(
        **lines_by_outcome,
        customers_added=customers.filter(
            F.col("customer_key") > previous_max_customer_key
        ),
        versions_added=product_versions.filter(F.col("effective_start") == job_time),
    ).withColumns(
        {
            "job_time": job_time,
            "last_job_time": timestamp_ntz_literal(window.after),
            "lines_staged": sum(map(F.col, lines_by_outcome)),
        }
    )

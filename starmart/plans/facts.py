"""Transform order lines into fact rows and rejects."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import LoadWindow, timestamp_ntz_literal
from starmart.operators.calendar import DIM_DATE, lookup_date_keys
from starmart.operators.constraints import Constraints, require_valid
from starmart.operators.dimensions import current_versions
from starmart.operators.joins import lookup_members, union_all
from starmart.operators.skew import task_count
from starmart.operators.updates import first_matching_route
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, REJECTS
from starmart.plans.orders import deduplicate_orders, effective_ship_date, order_lines
from starmart.session import run_concurrently
from starmart.sources.store import Snapshot, Transaction

# Dimension lookups and their surrogate keys. Order matters: the first failure is reported.
LOOKUPS = {
    "customer": "customer_key",
    "product": "product_key",
    "order_date": "order_date_key",
    "ship_date": "ship_date_key",
}
HEADER_COLUMNS = (
    "customer_id",
    "order_date",
    "ship_date",
    "batch_year",
    "batch_month",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
)
RAW_VALUE_COLUMNS = ("customer_id", "product_id", "order_date", "ship_date")
FACT_COLUMN_RENAMES = {
    "tax_amt": "tax",
    "total_due": "total_amount",
    "unit_price_discount": "discount",
}


@dataclass(frozen=True)
class DimensionKeyLookups:
    """Lookup tables with one surrogate key per customer, product and date."""

    customers: DataFrame
    products: DataFrame
    calendar: DataFrame

    @classmethod
    def of(cls, snapshot: Snapshot) -> Self:
        """Build lookups from the stored dimensions, using each product's current version."""
        return cls(
            snapshot.read(DIM_CUSTOMER).select("customer_id", "customer_key"),
            current_versions(snapshot.read(DIM_PRODUCT)).select(
                "product_id", "product_key"
            ),
            snapshot.read(DIM_DATE),
        )

    def fact_constraints(self) -> Constraints:
        date_keys = self.calendar.select("date_key")
        return Constraints(
            key=("order_id", "line_id"),
            required=("order_id", "line_id", "customer_key", "product_key"),
            references={
                "customer_key": self.customers.select("customer_key"),
                "product_key": self.products.select("product_key"),
                "order_date_key": date_keys,
                "ship_date_key": date_keys,
            },
        )


@dataclass(frozen=True)
class FactBatch:
    """A batch of order lines split by outcome. Each line is in exactly one DataFrame."""

    facts: DataFrame
    rejects: DataFrame
    without_header: DataFrame
    outside_window: DataFrame


def resolve_lines(
    headers: DataFrame,
    lines: DataFrame,
    lookups: DimensionKeyLookups,
    window: LoadWindow,
    any_time: bool = False,
) -> DataFrame:
    """Resolve dimension keys for each distinct line, returning both fact and reject columns.

    ``in_window`` indicates whether the order date is within the load window, and is null for lines
    without a header. ``error_description`` names the first failed lookup, if any. Customers and
    dates are looked up once per order, before joining the much larger order lines table.
    """
    orders = deduplicate_orders(headers, *HEADER_COLUMNS, tasks=task_count(lines))
    orders = orders.withColumn(
        "in_window", window.contains("order_date").eqNullSafe(True)
    )
    orders = lookup_members(
        orders,
        lookups.customers,
        "customer_id",
        spread_by="order_id",
        sample_from=headers,
    )
    dates = {
        "order_date_key": F.col("order_date"),
        "ship_date_key": effective_ship_date(),
    }
    orders = lookup_date_keys(orders, lookups.calendar, dates, any_time)
    failure_conditions = {name: F.col(key).isNull() for name, key in LOOKUPS.items()}
    return (
        order_lines(lines, products=lookups.products, orders=orders, how="left")
        .withColumnsRenamed(FACT_COLUMN_RENAMES)
        .withColumns(
            {
                "quantity": F.col("order_qty").cast("bigint"),
                "loaded_at": timestamp_ntz_literal(window.until),
                "error_description": first_matching_route(failure_conditions),
            }
        )
        .drop("order_qty", "modified_date")
    )


def is_valid_fact() -> Column:
    """Return a predicate for resolved lines that are in the load window and passed all lookups."""
    return reduce(
        and_, (F.col(key).isNotNull() for key in LOOKUPS.values()), F.col("in_window")
    )


def validate_facts(
    snapshot: Snapshot, facts: DataFrame, existing_facts: DataFrame
) -> None:
    """Raise ``ConstraintError`` if new facts violate primary or foreign key constraints."""
    # Unmerged reads are safe: dimension members are never deleted and their keys are stable, so
    # superseded rows cannot make an invalid key pass.
    lookups = DimensionKeyLookups(
        *map(snapshot.read_unmerged, (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE))
    )
    require_valid(facts, existing_facts, lookups.fact_constraints())


def get_processed_line_ids(snapshot: Snapshot) -> DataFrame:
    """Return the ids of lines already stored as facts or rejects."""
    return union_all(
        snapshot.read(table).select("line_id") for table in (FACT_SALES, REJECTS)
    )


def append_facts(
    txn: Transaction,
    headers: DataFrame,
    lines: DataFrame,
    window: LoadWindow,
    on_batch: Callable[[FactBatch], object] = lambda batch: None,
    any_time: bool = False,
) -> FactBatch:
    """Append order lines in the load window to the fact table, routing failed lookups to rejects.

    The lines are joined and written once. Keys are then validated on the written files, within the
    batch and against existing facts; a violation raises, so nothing is committed. ``on_batch`` is
    called with the batch concurrently with validation and can write additional data about it.
    """
    lookups = DimensionKeyLookups.of(txn)
    existing_facts = txn.read(FACT_SALES)
    resolved = resolve_lines(headers, lines, lookups, window, any_time)
    is_valid = is_valid_fact()
    # Facts do not need the raw values, and the other lines do not need partitioning by batch year.
    output_rows = resolved.withColumns(
        {name: F.when(~is_valid, F.col(name)) for name in RAW_VALUE_COLUMNS}
        | {"batch_year": F.when(is_valid, F.col("batch_year"))}
    )
    facts, excluded_lines = txn.append_where(FACT_SALES, output_rows, is_valid)

    in_window = F.col("in_window")
    batch = FactBatch(
        facts=facts,
        rejects=excluded_lines.filter(in_window).withColumn(
            "error_timestamp", timestamp_ntz_literal(window.until)
        ),
        without_header=excluded_lines.filter(in_window.isNull()),
        outside_window=excluded_lines.filter(~in_window),
    )
    run_concurrently(
        txn.spark,
        lambda: validate_facts(txn, facts, existing_facts),
        lambda: txn.append(REJECTS, batch.rejects),
        lambda: on_batch(batch),
    )
    return batch

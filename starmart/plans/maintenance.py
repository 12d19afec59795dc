"""Bulk maintenance jobs for stored operational tables.

Changes that should propagate to the warehouse also update the row's ``modified_date``, because
incremental loads rely on it for change detection. Each job commits once and returns the stored
table with an additional status column describing the action applied to each row.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.money import times
from starmart.operators.changes import newest_per_key
from starmart.operators.constraints import (
    Constraints,
    Violations,
    count_violations,
    require_valid,
)
from starmart.operators.joins import lookup, find_new_rows, union_all
from starmart.operators.updates import first_matching_route, update_where
from starmart.plans.customers import filter_main_office_links
from starmart.plans.orders import deduplicate_orders, order_lines
from starmart.sources import order_tables as src
from starmart.sources.source import Source, is_modified_after
from starmart.sources.store import TableStore
from starmart.tables import Table


def copy_table(source: Source, store: TableStore, table: Table) -> None:
    """Copy a source table into the store, where it can be modified."""
    with store.transaction() as txn:
        txn.overwrite(table, source.read(table))


def append_if_valid(
    store: TableStore, table: Table, batch: DataFrame, constraints: Constraints
) -> Violations:
    """Append the batch only if every row satisfies the constraints, and return any violations.

    The batch is scanned several times, so it should be read directly from files.
    """
    txn = store.transaction()
    violations = count_violations(batch, txn.read(table), constraints)
    if not violations:
        txn.append(table, batch)
        txn.commit()
    return violations


def build_order_line_constraints(source: Source) -> Constraints:
    """Build constraints requiring a unique line id and valid order and product foreign keys."""
    return Constraints(
        key=["line_id"],
        required=["order_id", "product_id"],
        references={
            "order_id": source.read(src.ORDER_HEADER).select("order_id"),
            "product_id": source.read(src.PRODUCT).select("product_id"),
        },
    )


def merge_product_edits(store: TableStore, edits: DataFrame) -> DataFrame:
    """Upsert edits, keeping the latest record for each product.

    ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    existing = store.read(src.PRODUCT)
    latest = newest_per_key(
        union_all([edits, existing]), ["product_id"], src.EDIT_ORDER
    )
    existing_ids = existing.select("product_id", F.lit(True).alias("known"))
    action_conditions = {
        "inserted": F.col("known").isNull(),
        "updated": F.col("edit_id").isNotNull(),
    }
    merged = latest.join(existing_ids, "product_id", "left")
    return _overwrite_with_status(
        store,
        src.PRODUCT,
        merged.withColumn("action", first_matching_route(action_conditions, "kept")),
    )


def reprice(store: TableStore, factor: Decimal, changed_at: datetime) -> DataFrame:
    """Multiply the cost and price of active products by a factor with up to four decimal places."""
    prices = {
        c: times(F.col(c), F.lit(factor)) for c in ("standard_cost", "list_price")
    }
    is_active = F.col("sell_end_date").isNull()
    assignments = {**prices, "modified_date": timestamp_ntz_literal(changed_at)}
    return _overwrite_with_status(
        store,
        src.PRODUCT,
        update_where(store.read(src.PRODUCT), is_active, assignments),
    )


def retire_unsold_products(
    source: Source, store: TableStore, cutoff: datetime
) -> DataFrame:
    """Retire, as of the cutoff, active products launched before it and not ordered since."""
    cutoff_ts = timestamp_ntz_literal(cutoff)
    recent_orders = deduplicate_orders(
        source.read(src.ORDER_HEADER).filter(F.col("order_date") >= cutoff_ts)
    )
    recently_sold = (
        order_lines(source.read(src.ORDER_LINE), orders=recent_orders)
        .select("product_id", F.lit(True).alias("sells"))
        .distinct()
    )
    products = store.read(src.PRODUCT).join(recently_sold, "product_id", "left")
    is_active = F.col("sell_end_date").isNull() & (F.col("sell_start_date") < cutoff_ts)
    assignments = {"sell_end_date": cutoff_ts, "modified_date": cutoff_ts}
    updated = update_where(products, is_active & F.col("sells").isNull(), assignments)
    return _overwrite_with_status(store, src.PRODUCT, updated)


def touch_customers_with_address_changes(
    source: Source, store: TableStore, watermark: datetime, changed_at: datetime
) -> DataFrame:
    """Set ``modified_date`` on customers whose office link or address changed after the watermark.

    Customers already modified after the watermark are left unchanged.
    """
    is_modified = is_modified_after(watermark).eqNullSafe(True)
    links = filter_main_office_links(source.read(src.CUSTOMER_ADDRESS))
    # The minimum struct selects the lowest address id, breaking ties in favor of a modified link.
    office = F.min(
        F.struct("address_id", (~is_modified).alias("link_unchanged"))
    ).alias("office")
    offices = links.groupBy("customer_id").agg(office).select("customer_id", "office.*")
    addresses = source.read(src.ADDRESS).select(
        "address_id", is_modified.alias("address_changed")
    )
    change_flags = lookup(
        offices, addresses, "address_id", spread_by="customer_id", sample_from=links
    )
    office_changed = ~F.col("link_unchanged") | F.col("address_changed")

    customers = store.read(src.CUSTOMER).join(change_flags, "customer_id", "left")
    assignments = {"modified_date": timestamp_ntz_literal(changed_at)}
    updated = update_where(
        customers, office_changed & ~is_modified, assignments, flag="touched"
    )
    return _overwrite_with_status(store, src.CUSTOMER, updated)


def insert_customers(store: TableStore, edits: DataFrame) -> DataFrame:
    """Insert the latest edit for each new customer, leaving existing rows unchanged."""
    latest_edits = newest_per_key(edits, ["customer_id"], src.EDIT_ORDER)
    with store.transaction() as txn:
        existing = txn.read(src.CUSTOMER)
        new_customers = find_new_rows(latest_edits, existing, "customer_id")
        inserted = txn.append(
            src.CUSTOMER, union_all([existing.limit(0), new_customers])
        )
        require_valid(
            inserted,
            existing,
            Constraints(key=["customer_id"], required=["customer_id"]),
        )
    return existing.withColumn("inserted", F.lit(False)).union(
        inserted.withColumn("inserted", F.lit(True))
    )


def _overwrite_with_status(store: TableStore, table: Table, df: DataFrame) -> DataFrame:
    """Overwrite the table with ``df``, also storing its last column as the row status."""
    status_field = df.schema[-1]
    with store.transaction() as txn:
        return txn.overwrite(
            table.with_columns(**{status_field.name: status_field.dataType}), df
        )

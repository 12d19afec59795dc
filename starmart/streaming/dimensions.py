"""Streaming jobs for customer and product edits, which may arrive late and out of order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.operators.changes import newest_per_key
from starmart.operators.history import versions_from_states
from starmart.operators.joins import lookup, prune_to_batch, null_safe_join_condition
from starmart.plans import staging
from starmart.plans.customers import flatten_changed_customers, merge_customers
from starmart.plans.product_history import deduplicate_product_states
from starmart.plans.products import DIMENSION_COLUMN_RENAMES
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import TableStore, Transaction
from starmart.streaming.batches import start_stream
from starmart.tables import AMOUNT, BIGINT, TIMESTAMP, Table, schema

# All price points received, including no-op updates: a late edit can turn one into a real change.
PRICE_POINTS = Table(
    "price_points",
    schema(
        product_id=BIGINT,
        modified_date=TIMESTAMP,
        edit_id=BIGINT,
        price=AMOUNT,
        cost=AMOUNT,
    ),
)
PRICE_HISTORY = Table(
    "price_history",
    schema(
        product_id=BIGINT,
        effective_start=TIMESTAMP,
        effective_end=TIMESTAMP,
        price=AMOUNT,
        cost=AMOUNT,
    ),
    key=("product_id", "effective_start"),
)


def upsert_customers(
    edits: DataFrame, source: Source, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each customer into the warehouse's customer dimension.

    The job bootstraps from the source customer table. It shares the dimension and its keys with the
    batch loads, so a streamed customer's orders can be loaded as facts immediately.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        latest_edits = materialize(
            newest_per_key(batch, ["customer_id"], src.EDIT_ORDER)
        )
        address_dfs = staging.extract(
            source, [staging.CUSTOMER_ADDRESS, staging.ADDRESS]
        )
        merge_customers(
            txn, flatten_changed_customers(latest_edits, *address_dfs), only_newer=True
        )

    customers = source.before_edits(src.CUSTOMER)
    return start_stream(edits, store, "upsert_customers", apply_batch, every, customers)


def version_prices(
    edits: DataFrame, source: Source, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain SCD Type 2 price and cost history, bootstrapped from the source product table.

    The history of every product in a batch is rebuilt from all its price points, so a late edit
    is applied in timestamp order even if that splits a version or makes one redundant. Only
    changed versions are written.
    """

    def apply_batch(txn: Transaction, batch: DataFrame) -> None:
        stored_points = prune_to_batch(txn.read(PRICE_POINTS), batch, "product_id")
        is_duplicate = null_safe_join_condition(
            batch, stored_points, ["product_id", "edit_id"]
        )
        new_points = txn.append(
            PRICE_POINTS,
            batch.distinct().join(stored_points, is_duplicate, "left_anti"),
        )
        affected_ids = new_points.select("product_id").distinct()

        def read_affected_rows(table: Table, salt_column: str) -> DataFrame:
            pruned = prune_to_batch(txn.read(table), new_points, "product_id")
            affected_rows = lookup(
                pruned, affected_ids, "product_id", "left_semi", spread_by=salt_column
            )
            return materialize(affected_rows)

        points = read_affected_rows(PRICE_POINTS, "edit_id")
        versions = versions_from_states(
            deduplicate_product_states(points),
            "product_id",
            "modified_date",
            ["price", "cost"],
            points,
        )
        before = read_affected_rows(PRICE_HISTORY, "effective_start")
        after = materialize(versions)
        obsolete_versions = before.join(after, list(PRICE_HISTORY.key), "left_anti")
        txn.upsert(PRICE_HISTORY, after.subtract(before), removed=obsolete_versions)

    initial_prices = _extract_price_points(source.before_edits(src.PRODUCT))
    return start_stream(
        _extract_price_points(edits),
        store,
        "version_prices",
        apply_batch,
        every,
        initial_prices,
    )


def _extract_price_points(product_states: DataFrame) -> DataFrame:
    timestamped = product_states.dropna(subset="modified_date")
    return timestamped.withColumnsRenamed(DIMENSION_COLUMN_RENAMES).select(
        PRICE_POINTS.columns
    )

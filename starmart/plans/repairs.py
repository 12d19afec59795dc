"""Fact table repair jobs. None of them updates the watermark or modifies a dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero
from starmart.operators.changes import newest_per_key
from starmart.operators.joins import lookup, prune_to_batch, find_new_rows, union_all
from starmart.plans.facts import (
    FactBatch,
    DimensionKeyLookups,
    append_facts,
    is_valid_fact,
    validate_facts,
    resolve_lines,
    get_processed_line_ids,
)
from starmart.plans.model import FACT_SALES, REJECTS
from starmart.plans.orders import deduplicate_lines
from starmart.plans.warehouse import get_loaded_window
from starmart.scratch import materialize, scratch_scope
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import Snapshot, TableStore


@scratch_scope()
def backfill(source: Source, store: TableStore) -> FactBatch:
    """Load source lines in the loaded window that are missing from both facts and rejects.

    An incremental load picks up a line only if its ``modified_date``, its header's and the order
    date all fall in one window, so it misses back-dated, future-dated and separately edited orders.
    """
    with store.transaction() as txn:
        # Compare only ids across the full history, then fetch full rows for the few missing lines.
        line_ids = source.read(src.ORDER_LINE).select("line_id")
        missing_ids = materialize(
            find_new_rows(line_ids, get_processed_line_ids(txn), "line_id")
        )
        return append_facts(
            txn, *_fetch_headers_and_lines(source, missing_ids), get_loaded_window(txn)
        )


def replay_rejects(source: Source, store: TableStore) -> DataFrame:
    """Retry rejected lines against the current dimensions, accepting dates with a time component.

    Recovered lines move to the fact table and the rest stay rejected. Returns one row per rejected
    line with its ``first_error``, its ``remaining_error`` and, if ``recovered``, its date keys.
    """
    with store.transaction() as txn:
        key_lookups = DimensionKeyLookups.of(txn)
        facts = txn.read(FACT_SALES)
        rejects = txn.read(REJECTS)
        headers, lines = _fetch_headers_and_lines(source, rejects)
        window = get_loaded_window(txn)
        retried = materialize(
            resolve_lines(headers, lines, key_lookups, window, any_time=True)
        )
        recovered = retried.filter(is_valid_fact())
        # Rejects persist across resets, so a reload may already have loaded some of these lines.
        inserted = txn.append(FACT_SALES, find_new_rows(recovered, facts, "line_id"))
        validate_facts(txn, inserted, facts)
        txn.overwrite(REJECTS, rejects.join(recovered, "line_id", "left_anti"))

    latest_rejects = newest_per_key(rejects, ["line_id"], ["error_timestamp"]).select(
        "line_id", "order_id", F.col("error_description").alias("first_error")
    )
    is_recovered = is_valid_fact().eqNullSafe(True)
    return latest_rejects.join(retried.drop("order_id"), "line_id", "left").select(
        *latest_rejects.columns,
        F.when(~is_recovered, F.coalesce("error_description", "first_error")).alias(
            "remaining_error"
        ),
        is_recovered.alias("recovered"),
        *(
            F.when(is_recovered, F.col(key)).alias(key)
            for key in ("order_date_key", "ship_date_key")
        ),
    )


def reload_year(source: Source, store: TableStore, batch_year: int) -> None:
    """Overwrite one ``batch_year`` partition of the fact table with current source data.

    This propagates updates and deletes of already loaded orders. Other partitions are not
    rewritten. Reloaded facts reference the current product versions. If an order was rebooked into
    this year, reload its old year first; until then its lines count as duplicates.
    """
    with store.transaction() as txn:
        key_lookups = DimensionKeyLookups.of(txn)
        other_years = txn.read(FACT_SALES).filter(
            ~F.col("batch_year").eqNullSafe(batch_year)
        )
        headers = source.read(src.ORDER_HEADER).filter(
            F.col("batch_year") == batch_year
        )
        lines = prune_to_batch(source.read(src.ORDER_LINE), headers, "order_id")
        resolved = resolve_lines(headers, lines, key_lookups, get_loaded_window(txn))
        facts = txn.replace_partitions(
            FACT_SALES, resolved.filter(is_valid_fact()), [(batch_year,)]
        )
        validate_facts(txn, facts, other_years)


def compare_years(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare fact row counts and amounts per ``batch_year`` between two warehouse snapshots."""
    snapshots = {"before": before, "after": after}
    facts = union_all(
        snapshot.read(FACT_SALES).withColumn("state", F.lit(name))
        for name, snapshot in snapshots.items()
    )
    state = F.col("state")
    amount = F.col("line_total")
    return facts.groupBy("batch_year").agg(
        *(F.count_if(state == name).alias(f"facts_{name}") for name in snapshots),
        *(
            sum_or_zero(F.when(state == name, amount)).alias(f"amount_{name}")
            for name in snapshots
        ),
    )


def get_lines_by_ids(source: Source, line_ids: DataFrame) -> DataFrame:
    """Filter source lines to the given ``line_id`` values, then deduplicate them."""
    candidates = prune_to_batch(source.read(src.ORDER_LINE), line_ids, "line_id")
    # Duplicates are identical in every column, so only the input partition id can salt the join.
    with_partition_id = candidates.withColumn("_origin", F.spark_partition_id())
    matched = lookup(
        with_partition_id,
        line_ids.select("line_id"),
        "line_id",
        "left_semi",
        spread_by="_origin",
    )
    return deduplicate_lines(matched.drop("_origin"))


def _fetch_headers_and_lines(
    source: Source, line_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the order headers and lines for the given line ids."""
    lines = materialize(get_lines_by_ids(source, line_ids))
    return prune_to_batch(source.read(src.ORDER_HEADER), lines, "order_id"), lines

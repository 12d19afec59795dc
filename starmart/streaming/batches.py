"""Transactional micro-batch processing with ``foreachBatch``."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmart.scratch import scratch_scope
from starmart.sources.store import TableStore, Transaction


def start_stream(
    stream_df: DataFrame,
    store: TableStore,
    name: str,
    apply_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    initial_df: DataFrame | None = None,
) -> StreamingQuery:
    """Apply each micro-batch in a transaction, checkpointing in the store under ``name``.

    With a ``trigger_interval``, such as ``"5 minutes"``, the query runs until stopped. Otherwise it
    terminates after processing all available input. ``initial_df`` is applied as a separate batch
    the first time the job runs on the store. A batch is retried if another job commits concurrently.
    """
    started_key = f"{name}_started"

    @scratch_scope()
    def apply_initial_batch(txn: Transaction) -> None:
        apply_batch(txn, initial_df)
        txn.properties[started_key] = "true"

    @scratch_scope()
    def commit_batch(batch_df: DataFrame, _: int) -> None:
        store.transact(lambda txn: apply_batch(txn, batch_df))

    if initial_df is not None and started_key not in store.snapshot().properties:
        store.transact(apply_initial_batch)
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{store.root.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )

"""Detect and apply order edits and deletions, and report their impact on closed periods.

Regular loads ignore these edits. The *current* row of a header or line is the latest across its
base table and change feed. It is *active* unless that row is a deletion.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero, whole_total
from starmart.functions.dates import date_key_if_midnight, timestamp_ntz_literal
from starmart.operators.changes import newest_per_key
from starmart.operators.joins import (
    aggregate_by,
    lookup,
    prune_to_batch,
    semi_join_batch,
    repartition_by_key,
    union_all,
    with_membership_flags,
    anti_join_ids,
)
from starmart.operators.skew import null_safe_isin, task_count
from starmart.operators.updates import first_matching_route
from starmart.plans.facts import (
    FACT_COLUMN_RENAMES,
    HEADER_COLUMNS,
    DimensionKeyLookups,
    is_valid_fact,
    validate_facts,
    resolve_lines,
)
from starmart.plans.model import FACT_SALES, REJECTS
from starmart.plans.orders import effective_ship_date, full_outer_join_lines
from starmart.plans.repairs import get_lines_by_ids
from starmart.plans.star import DATE_KEYS, HEADER_AMOUNTS, StarSchema
from starmart.plans.warehouse import get_loaded_window
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import TableStore, Transaction

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"
KEPT = "kept"

PERIOD = ("batch_year", "batch_month")
# Fact columns derived from the order line and from the order header, respectively.
LINE_VALUES = (
    "order_id",
    "product_id",
    "unit_price",
    "quantity",
    "discount",
    "line_total",
)
HEADER_VALUES = ("customer_id", *PERIOD, *DATE_KEYS, *HEADER_AMOUNTS)


def is_not_deleted() -> Column:
    """Return a null-safe predicate for header or line states that are not deletions."""
    return ~F.col("is_deleted").eqNullSafe(True)


def stale_facts(source: Source, star: StarSchema) -> DataFrame:
    """Return facts that differ from their current line or header, with the first ``reason``.

    Both the fact's ``batch_year`` and its ``current_batch_year`` need correcting. Edits that were
    reverted, or that affect no fact column, are ignored.

    Facts are joined to their order's header and unedited lines in one shuffle. Only unmatched
    facts, whose line was edited, moved or deleted, are then joined on ``line_id``.
    """
    line, header = F.col("line"), F.col("header")
    reasons = {
        "line_deleted": line.isNull(),
        "header_missing": header.isNull(),
        "line_changed": line != F.col("old_line"),
        "header_changed": header != F.col("old_header"),
    }
    facts = star.facts_with_ids().select(
        "order_id",
        "line_id",
        F.struct(*LINE_VALUES).alias("old_line"),
        F.struct(*HEADER_VALUES).alias("old_header"),
    )
    lines = source.read(src.ORDER_LINE)
    header_states = source.states(src.ORDER_HEADER)
    unedited_lines = anti_join_ids(lines, source.read(src.ORDER_LINE_EDITS), "line_id")
    order_ids = union_all(df.select("order_id") for df in (lines, star.facts))
    tasks = task_count(order_ids)
    headers = _get_header_structs(repartition_by_key(header_states, "order_id", tasks))
    joined = full_outer_join_lines(
        facts, _get_line_structs(unedited_lines), headers, tasks, sample_from=order_ids
    )
    is_candidate = (
        F.col("old_line").isNotNull() & first_matching_route(reasons).isNotNull()
    )
    candidates = materialize(joined.filter(is_candidate))

    unmatched = candidates.filter(line.isNull()).select(
        "line_id", "old_line", "old_header"
    )
    line_states = prune_to_batch(source.states(src.ORDER_LINE), unmatched, "line_id")
    latest_lines = newest_per_key(line_states, ["line_id"], src.EDIT_ORDER)
    active_lines = materialize(_get_line_structs(latest_lines.filter(is_not_deleted())))
    active_headers = _get_header_structs(
        prune_to_batch(header_states, active_lines, "order_id")
    )
    current = lookup(active_lines, active_headers, "order_id", spread_by="line_id")
    comparison = union_all(
        [
            candidates.filter(line.isNotNull()),
            unmatched.join(current, "line_id", "left"),
        ]
    )
    classified = comparison.select(
        "line_id",
        "old_line.order_id",
        first_matching_route(reasons).alias("reason"),
        "old_header.batch_year",
        header["batch_year"].alias("current_batch_year"),
        "old_line.line_total",
        F.when(header.isNotNull(), line["line_total"]).alias("current_line_total"),
    )
    return classified.dropna(subset="reason")


def apply_order_edits(source: Source, store: TableStore) -> DataFrame:
    """Insert, update and delete facts to match the current state of edited lines and orders.

    A line is affected if it, or its current order, has any edit. It is stored as a fact if a load
    up to the watermark would accept it, and its rejects are replaced by its current failure. A
    fact keeps its product version unless its product changed. Only booking years with deleted or
    updated facts are rewritten. Dimensions and the watermark are unchanged; reruns are idempotent.

    Returns the changed facts with their ``action``: old values for deletes, new values otherwise.
    """
    with store.transaction() as txn:
        star = StarSchema.stored(txn)
        load_window = get_loaded_window(txn)
        affected_lines = materialize(_get_affected_lines(source))
        header_states = prune_to_batch(
            source.states(src.ORDER_HEADER), affected_lines, "order_id"
        )
        headers = materialize(_get_active_headers(header_states))
        lines = affected_lines.filter(is_not_deleted())
        resolved = materialize(
            resolve_lines(headers, lines, DimensionKeyLookups.of(txn), load_window)
        )
        old_facts = star.with_product(
            semi_join_batch(star.facts, affected_lines, "line_id"), "product_id"
        )
        fact_changes = materialize(
            _diff_facts(old_facts, resolved.filter(is_valid_fact()))
        )
        _write_fact_changes(txn, star, fact_changes)

        invalid_lines = resolved.filter(F.col("in_window") & ~is_valid_fact())
        unaffected_rejects = txn.read(REJECTS).join(
            affected_lines, "line_id", "left_anti"
        )
        new_rejects = invalid_lines.withColumn(
            "error_timestamp", timestamp_ntz_literal(load_window.until)
        )
        txn.overwrite(REJECTS, union_all([unaffected_rejects, new_rejects]))
    return fact_changes.drop("old_year")


def with_actions(facts: DataFrame, fact_changes: DataFrame) -> DataFrame:
    """Return the stored and deleted facts after ``apply_order_edits``, with their ``action``."""
    flags = {action: F.col("action") == action for action in (INSERTED, UPDATED)}
    flagged_facts = with_membership_flags(
        facts, fact_changes, "line_id", flags, spread_by="line_id"
    )
    stored_facts = flagged_facts.withColumn(
        "action", first_matching_route({name: F.col(name) for name in flags}, KEPT)
    )
    return stored_facts.drop(*flags).unionByName(
        fact_changes.filter(F.col("action") == DELETED)
    )


def roll_forward(source: Source, closes: Sequence[datetime]) -> DataFrame:
    """Compute each booking period's sales as of each close, and movements since the prior close.

    ``closing = opening + added - removed + corrected``: lines new to the period are added, lines
    no longer in it are removed at their previous amount, and the remaining lines are corrected.
    All closes are computed together, in three shuffles of the lines.
    """
    closes = sorted(closes)
    bookings = _get_bookings_at_period_closes(source, closes)
    close_columns = bookings.columns[1:]
    prior_bookings = [
        F.lit(None).cast(bookings.schema[-1].dataType),
        *map(F.col, close_columns),
    ]
    transitions = (
        F.struct(
            timestamp_ntz_literal(close).alias("closed_at"),
            prior.alias("old"),
            F.col(name).alias("new"),
        )
        for close, prior, name in zip(
            closes, prior_bookings, close_columns, strict=False
        )
    )
    old = F.col("old")
    new = F.col("new")
    period = F.col("period")
    was_in_period = period.eqNullSafe(old["period"])
    is_in_period = period.eqNullSafe(new["period"])
    amounts = {
        "opening": F.when(was_in_period, old["amount"]),
        "added": F.when(~was_in_period, new["amount"]),
        "removed": F.when(~is_in_period, old["amount"]),
        "corrected": F.when(
            was_in_period & is_in_period, new["amount"] - old["amount"]
        ),
        "closing": F.when(is_in_period, new["amount"]),
    }
    return (
        bookings.select(F.inline(F.array(*transitions)))
        .withColumn("period", F.explode(_distinct_values(old["period"], new["period"])))
        .groupBy("closed_at", *(period[field].alias(field) for field in PERIOD))
        .agg(
            whole_total(is_in_period.cast("int")).alias("line_count"),
            *(sum_or_zero(amount).alias(name) for name, amount in amounts.items()),
        )
    )


def _get_active_headers(states: DataFrame) -> DataFrame:
    projected = states.select(
        "order_id", *HEADER_COLUMNS, *src.EDIT_ORDER, "is_deleted"
    )
    latest_headers = newest_per_key(projected, ["order_id"], src.EDIT_ORDER)
    return latest_headers.filter(is_not_deleted()).select("order_id", *HEADER_COLUMNS)


def _get_header_structs(states: DataFrame) -> DataFrame:
    """Return each active order's id and a ``header`` struct of its fact columns."""
    active_headers = _get_active_headers(states).withColumnsRenamed(FACT_COLUMN_RENAMES)
    dates = {
        "order_date_key": F.col("order_date"),
        "ship_date_key": effective_ship_date(),
    }
    with_date_keys = active_headers.withColumns(
        {key: date_key_if_midnight(ts) for key, ts in dates.items()}
    )
    return with_date_keys.select("order_id", F.struct(*HEADER_VALUES).alias("header"))


def _get_line_structs(lines: DataFrame) -> DataFrame:
    """Return each line's ids and a ``line`` struct of its fact columns."""
    with_quantity = lines.withColumn("quantity", F.col("order_qty").cast("bigint"))
    renamed = with_quantity.withColumnsRenamed(FACT_COLUMN_RENAMES)
    return renamed.select("order_id", "line_id", F.struct(*LINE_VALUES).alias("line"))


def _get_affected_lines(source: Source) -> DataFrame:
    """Return the current row, including deletions, of each line with a line or header edit."""
    line_edits = source.read(src.ORDER_LINE_EDITS)
    header_edits = source.read(src.ORDER_HEADER_EDITS)
    candidate_lines = prune_to_batch(
        source.read(src.ORDER_LINE), header_edits, "order_id"
    )
    edited_order_ids = header_edits.select("order_id").distinct()
    lines_in_edited_orders = lookup(
        candidate_lines, edited_order_ids, "order_id", "left_semi", spread_by="line_id"
    )
    original_lines = get_lines_by_ids(source, line_edits.select("line_id").distinct())
    states = union_all([line_edits, original_lines, lines_in_edited_orders])
    return newest_per_key(states, ["line_id"], src.EDIT_ORDER)


def _diff_facts(old_facts: DataFrame, new_facts: DataFrame) -> DataFrame:
    def pack_as_struct(facts: DataFrame, alias: str) -> DataFrame:
        return facts.select(
            "line_id", F.struct(*FACT_SALES.columns, "product_id").alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    is_same_product = old["product_id"] == new["product_id"]
    product_key = F.when(is_same_product, old["product_key"]).otherwise(
        new["product_key"]
    )
    loaded_at = F.coalesce(old["loaded_at"], new["loaded_at"])
    actions = {INSERTED: old.isNull(), DELETED: new.isNull(), UPDATED: old != new}
    return (
        pack_as_struct(old_facts, "old")
        .join(pack_as_struct(new_facts, "new"), "line_id", "full")
        .withColumn(
            "new",
            new.withField("product_key", product_key).withField("loaded_at", loaded_at),
        )
        .withColumns(
            {"fact": F.coalesce(new, old), "action": first_matching_route(actions)}
        )
        .dropna(subset="action")
        .select("fact.*", "action", old["batch_year"].alias("old_year"))
        .drop("product_id")
    )


def _write_fact_changes(
    change: Transaction, star: StarSchema, fact_changes: DataFrame
) -> None:
    updates_and_deletes = fact_changes.filter(F.col("action") != INSERTED)
    if years := updates_and_deletes.select("old_year").distinct().collect():
        partition_facts = star.facts.filter(
            null_safe_isin("batch_year", [year for (year,) in years])
        )
        change.replace_partitions(
            FACT_SALES,
            anti_join_ids(partition_facts, updates_and_deletes, "line_id"),
            years,
        )
    unchanged_facts = change.read(FACT_SALES)
    appended_facts = change.append(
        FACT_SALES, fact_changes.filter(F.col("action") != DELETED)
    )
    validate_facts(change, appended_facts, unchanged_facts)


def _get_bookings_at_period_closes(
    source: Source, closes: Sequence[datetime]
) -> DataFrame:
    """Return each line's ``period`` and ``amount`` in one column per close, null if not booked."""
    line_states = source.states(src.ORDER_LINE)
    tasks = task_count(line_states)

    def snapshot_at_closes(
        states: DataFrame, key: str, value_columns: Sequence[str], alias: str
    ) -> DataFrame:
        active_values = F.when(is_not_deleted(), F.struct(*value_columns))
        sort_key = F.struct(*src.EDIT_ORDER)
        as_of_keys = (
            F.when(F.col("modified_date") <= timestamp_ntz_literal(close), sort_key)
            for close in closes
        )
        latest_values = F.array(
            *(F.max_by(active_values, as_of_key) for as_of_key in as_of_keys)
        )
        return aggregate_by(states, key, tasks, latest_values.alias(alias))

    def build_booking(close_index: int) -> Column:
        line = F.col("lines")[close_index]
        period = F.col("periods")[close_index]
        amount = F.coalesce(line["line_total"], F.lit(0))
        is_booked = (line["order_id"] == F.col("order_id")) & period.isNotNull()
        return F.when(
            is_booked, F.struct(period.alias("period"), amount.alias("amount"))
        )

    lines = snapshot_at_closes(
        line_states, "line_id", ["order_id", "line_total"], "lines"
    )
    headers = snapshot_at_closes(
        source.states(src.ORDER_HEADER), "order_id", PERIOD, "periods"
    )
    order_ids = (F.col("lines")[i]["order_id"] for i in range(len(closes)))
    exploded_lines = lines.withColumn(
        "order_id", F.explode(_distinct_values(*order_ids))
    )
    joined = lookup(
        exploded_lines,
        headers,
        "order_id",
        "inner",
        spread_by="line_id",
        sample_from=line_states,
        tasks=tasks,
    )
    # At this point a line has at most one row per close, regardless of its number of edits.
    repartitioned = joined.repartition(tasks, "line_id") if tasks else joined
    bookings = (F.max(build_booking(i)).alias(f"close_{i}") for i in range(len(closes)))
    return repartitioned.groupBy("line_id").agg(*bookings)


def _distinct_values(*columns: Column) -> Column:
    return F.array_distinct(F.array_compact(F.array(*columns)))

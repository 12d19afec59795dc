"""Record history operators: versioning, field-level changes and as-of joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.changes import changed_fields, has_changes
from starmart.operators.joins import union_all
from starmart.operators.windows import with_neighbour


def versions_from_states(
    states: DataFrame,
    key: str,
    stamp: str,
    tracked: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Build SCD Type 2 versions of the tracked columns from states unique by key and timestamp.

    A version starts at a key's first state and at each state that differs from the previous one
    (see ``has_changes``). ``effective_end`` is the next version's start, or null for the latest.
    """
    sample_from = states if sample_from is None else sample_from
    states = states.select(key, F.col(stamp).alias("effective_start"), *tracked)
    order = ["effective_start"]
    lagged = with_neighbour(
        states, key, order, F.struct(*tracked), "before", sample_from=sample_from
    )
    changes = lagged.filter(
        F.col("before").isNull() | has_changes(states.schema, tracked, "before")
    )
    versions = with_neighbour(
        changes.drop("before"),
        key,
        order,
        F.col("effective_start"),
        "effective_end",
        following=True,
        sample_from=sample_from,
    )
    return versions.select(key, "effective_start", "effective_end", *tracked)


def field_changes(
    states: DataFrame, key: str, order: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return one row for each field that changed between consecutive states of a key.

    States are deduplicated first. Each row includes the later state's key and ``order`` columns.
    """
    deduped = states.select(key, *order, *fields).distinct()
    lagged = with_neighbour(
        deduped, key, order, F.struct(*fields), "before", sample_from=states
    )
    transitions = lagged.filter(F.col("before").isNotNull())
    return transitions.select(key, *order, changed_fields(fields, "before"))


def as_of_join(
    df: DataFrame,
    states: DataFrame,
    key: str,
    *,
    time: str,
    stamp: str,
    row_id: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join each row to the latest state for its key with ``stamp`` at or before ``time``.

    States must be unique by key and timestamp; rows that precede all states get nulls. The inputs
    are unioned and forward-filled, so cost scales with the sum of their sizes, not the product.
    ``row_id`` allows rows with the same key and time to be split across tasks.
    """
    state_cols = [column for column in states.columns if column != key]
    # States have a null row ID, so they sort before rows with the same timestamp.
    timeline = union_all(
        [
            df.withColumn("_time", F.col(time)),
            states.select(
                key, F.col(stamp).alias("_time"), F.struct(*state_cols).alias("_state")
            ),
        ]
    )
    filled = with_neighbour(
        timeline,
        key,
        ["_time", row_id],
        F.col("_state"),
        "_in_force",
        sample_from=sample_from,
    )
    return filled.filter(F.col("_state").isNull()).select(*df.columns, "_in_force.*")

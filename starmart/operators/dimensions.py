"""Join-based slowly changing dimension (SCD) merges that return only the rows to upsert."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.changes import has_changes
from starmart.operators.conform import apply_defaults
from starmart.operators.joins import prune_to_batch
from starmart.operators.windows import number_rows
from starmart.scratch import materialize

INSERT = "insert"
NEW_VERSION = "new_version"
OVERWRITE = "overwrite"
UNCHANGED = "unchanged"


@dataclass(frozen=True)
class Dimension:
    """Key columns and change tracking settings for a dimension.

    In a Type 2 dimension, a change to a ``tracked`` column creates a new version, while a change
    to only the ``overwritten`` columns is applied to every version.
    """

    business_key: str
    surrogate_key: str
    tracked: Sequence[str] = ()
    overwritten: Sequence[str] = ()


def max_or_zero(df: DataFrame, column: str) -> Column:
    """Return the column's maximum as a scalar subquery, defaulting to 0."""
    return F.coalesce(df.agg(F.max(column)).scalar(), F.lit(0))


def current_versions(versions: DataFrame) -> DataFrame:
    """Return the current version of each dimension member."""
    return versions.filter(F.col("effective_end").isNull())


def assign_surrogate_keys(
    df: DataFrame, members: DataFrame, dimension: Dimension
) -> DataFrame:
    """Fill in missing surrogate keys sequentially, starting after the maximum in ``members``.

    Keys are assigned in business key order, so they do not depend on partitioning. Only the
    business keys of rows that need a key are sorted. ``df`` is read more than once.
    """
    business_key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    df = apply_defaults(df, {surrogate_key: F.lit(None).cast("bigint")})
    new_ids = df.filter(F.col(surrogate_key).isNull()).select(business_key)
    numbered = df.join(
        number_rows(new_ids, [business_key], "_position"), business_key, "left"
    )
    key = F.coalesce(
        surrogate_key, max_or_zero(members, surrogate_key) + F.col("_position")
    )
    return numbered.withColumn(surrogate_key, key).drop("_position")


def assign_new_member_keys(
    members: DataFrame, incoming: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the new members in ``incoming`` (unique by business key) with surrogate keys."""
    new_members = materialize(
        incoming.join(members, dimension.business_key, "left_anti")
    )
    return assign_surrogate_keys(new_members, members, dimension)


def scd1_upserts(
    members: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    condition: Column | None = None,
) -> DataFrame:
    """Return the SCD Type 1 upserts for ``changes``, which must be unique by business key.

    Existing members are overwritten, even with nulls, and keep their surrogate keys. The optional
    ``condition`` restricts updates and can reference the change and the existing row (struct
    ``stored``).
    """
    business_key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    attributes = [column for column in members.columns if column != surrogate_key]
    existing = _prune_to_changes(members, changes, dimension).select(
        business_key, F.struct("*").alias("stored")
    )
    changed = has_changes(changes.schema, attributes, "stored", strict=True)
    upserts = (
        changes.join(existing, business_key, "left")
        .filter(
            F.col("stored").isNull()
            | (changed if condition is None else changed & condition)
        )
        .withColumn(surrogate_key, F.col("stored")[surrogate_key])
    )
    return assign_surrogate_keys(
        materialize(upserts.select(members.columns)), members, dimension
    )


def classify_changes(
    changes: DataFrame,
    current: DataFrame,
    dimension: Dimension,
) -> DataFrame:
    """Label each change with its SCD Type 2 action by comparing it to the member's ``current`` row.

    ``action`` is the first match among insert, new_version, overwrite and unchanged, treating
    null as equal to '', 0 or 1900-01-01. ``strict_action`` treats null as equal only to null.
    """
    old_values = F.struct(
        dimension.business_key, *dimension.tracked, *dimension.overwritten
    )
    existing = current.select(dimension.business_key, old_values.alias("_old"))

    def get_action(strict: bool) -> Column:
        return (
            F.when(F.col("_old").isNull(), INSERT)
            .when(
                has_changes(changes.schema, dimension.tracked, "_old", strict),
                NEW_VERSION,
            )
            .when(
                has_changes(changes.schema, dimension.overwritten, "_old", strict),
                OVERWRITE,
            )
            .otherwise(UNCHANGED)
        )

    joined = changes.join(existing, dimension.business_key, "left")
    return joined.withColumns(
        {"action": get_action(False), "strict_action": get_action(True)}
    ).drop("_old")


def scd2_upserts(
    versions: DataFrame,
    changes: DataFrame,
    dimension: Dimension,
    effective_time: datetime,
    strict_nulls: bool = False,
) -> DataFrame:
    """Return the SCD Type 2 upserts for ``changes`` (one row per member) at ``effective_time``.

    A new member gets an initial version. A tracked change closes the current version and opens the
    next at the same timestamp, leaving no gap or overlap. A change to only the overwritten columns
    is applied to all versions of the member. Any other change is ignored.
    """
    business_key = dimension.business_key
    action = F.col("strict_action" if strict_nulls else "action")
    pruned_versions = _prune_to_changes(versions, changes, dimension)
    classified = classify_changes(changes, current_versions(pruned_versions), dimension)
    changed_df = materialize(classified.filter(action != UNCHANGED))
    inserts = assign_surrogate_keys(
        changed_df.filter(action != OVERWRITE), versions, dimension
    ).withColumns(
        {
            "effective_start": timestamp_ntz_literal(effective_time),
            "effective_end": F.lit(None).cast("timestamp_ntz"),
        }
    )

    new_values = F.struct(business_key, *dimension.overwritten).alias("_new")
    matched_changes = changed_df.filter(action != INSERT).select(
        business_key, action, new_values
    )
    should_close = (action == NEW_VERSION) & F.col("effective_end").isNull()
    overwrites = {
        column: F.when(action == OVERWRITE, F.col("_new")[column]).otherwise(
            F.col(column)
        )
        for column in dimension.overwritten
    }
    effective_end = F.when(
        should_close, timestamp_ntz_literal(effective_time)
    ).otherwise(F.col("effective_end"))
    updates = (
        pruned_versions.join(matched_changes, business_key)
        .filter(should_close | (action == OVERWRITE))
        .withColumns({"effective_end": effective_end, **overwrites})
    )
    return inserts.select(versions.columns).unionByName(
        updates.select(versions.columns)
    )


def _prune_to_changes(
    existing: DataFrame, changes: DataFrame, dimension: Dimension
) -> DataFrame:
    # Selecting only distinct IDs lets Spark eliminate the lookup joins that enriched the changes.
    ids = changes.select(dimension.business_key).distinct()
    return prune_to_batch(existing, ids, dimension.business_key)

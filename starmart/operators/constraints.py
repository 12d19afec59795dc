"""Checks for primary key, not-null and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from starmart.functions.aggregates import whole_total
from starmart.operators.joins import (
    lookup,
    prune_to_batch,
    count_keys,
    union_all,
    bitmap_position,
)
from starmart.scratch import materialize
from starmart.session import run_concurrently


@dataclass(frozen=True)
class Constraints:
    """A unique key, not-null columns, and a one-column DataFrame of valid IDs per foreign key."""

    key: Sequence[str]
    required: Sequence[str] = ()
    references: Mapping[str, DataFrame] = field(default_factory=dict)


@dataclass(frozen=True)
class Violations:
    """Counts of a batch's invalid rows by constraint type. A row may count toward several types."""

    rows_offered: int
    null_rows: int
    duplicate_rows: int
    dangling_rows: int

    def __bool__(self) -> bool:
        return bool(self.null_rows or self.duplicate_rows or self.dangling_rows)


class ConstraintError(ValueError):
    """A batch failed validation. When raised inside a transaction, no tables are modified."""

    def __init__(self, violations: Violations):
        super().__init__(f"The batch breaks the table's constraints: {violations}")
        self.violations = violations


def find_key_violations(df: DataFrame, key: str, required: Sequence[str]) -> DataFrame:
    """Return a row per ID and violation: ``duplicate_key`` or ``null_value`` (required columns)."""
    null_flags = [
        F.bool_or(F.col(column).isNull()).alias(column) for column in required
    ]
    stats = df.groupBy(F.col(key).alias("row_id")).agg(
        F.count("*").alias("row_count"), *null_flags
    )
    rules = [(key, "duplicate_key", F.col("row_count") > 1)]
    rules += [(column, "null_value", F.col(column)) for column in required]
    checks = [
        F.when(
            violated,
            F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")),
        )
        for column, rule, violated in rules
    ]
    invalid_df = stats.filter(reduce(or_, (violated for _, _, violated in rules)))
    return invalid_df.select(
        "row_id", F.inline(F.array_compact(F.array(*checks))), "row_count"
    )


def find_dangling_references(
    df: DataFrame, references: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each non-null foreign key value missing from its referenced table, with its row count.

    All columns are checked in one scan and one shuffle. Partial aggregation means each task emits
    an ID only once, even for hot keys. The foreign key columns must have compatible types, such as
    all integers or all strings.
    """
    columns = list(references)
    return (
        union_all(_foreign_keys_and_targets(df, references))
        .dropna(subset="missing_id")
        .groupBy("place", "missing_id")
        .agg(F.count("*").alias("row_count"), F.bool_or("exists").alias("exists"))
        .filter(~F.col("exists"))
        .select(
            F.lit(columns)[F.col("place")].alias("column_name"),
            "missing_id",
            "row_count",
        )
    )


def count_violations(
    batch: DataFrame, existing: DataFrame, constraints: Constraints
) -> Violations:
    """Count a batch's constraint violations, including key conflicts with existing rows."""
    batch_counts, dangling_rows = run_concurrently(
        batch.sparkSession,
        lambda: _count_key_violations(batch, existing, constraints),
        lambda: _count_dangling_rows(batch, constraints),
    )
    return Violations(*batch_counts, dangling_rows)


def require_valid(
    batch: DataFrame, existing: DataFrame, constraints: Constraints
) -> None:
    """Raise ``ConstraintError`` if any row in the batch violates a constraint."""
    if violations := count_violations(batch, existing, constraints):
        raise ConstraintError(violations)


def _foreign_keys_and_targets(
    df: DataFrame, references: Mapping[str, DataFrame]
) -> list[DataFrame]:
    """Return foreign key values, then each column's valid IDs. ``place`` is the column index."""
    ids = F.array(*references)
    fk_df = df.select(
        F.posexplode(ids).alias("place", "missing_id"), F.lit(False).alias("exists")
    )
    ref_dfs = (
        ref_df.toDF("id").selectExpr(
            f"{index} AS place", "id AS missing_id", "true AS exists"
        )
        for index, ref_df in enumerate(references.values())
    )
    return [fk_df, *ref_dfs]


def _is_integer(df: DataFrame, column: str) -> bool:
    return isinstance(df.select(column).schema[0].dataType, IntegralType)


def _count_key_violations(
    batch: DataFrame, existing: DataFrame, constraints: Constraints
) -> tuple[int, int, int]:
    """Return the batch's total, null-violation and duplicate-key row counts.

    Integer keys are pre-aggregated first, so a valid batch avoids a row-level shuffle.
    """
    key = list(constraints.key)
    has_null = reduce(
        or_, (F.col(c).isNull() for c in constraints.required), F.lit(False)
    )
    batch_keys = batch.select(*key, has_null.alias("has_null"))
    existing_keys = prune_to_batch(existing.select(*key), batch, key[-1])
    all_keys = union_all([batch_keys, existing_keys])
    counts = F.count("has_null").alias("offered"), F.count_if("has_null").alias(
        "with_null"
    )
    if _is_integer(all_keys, key[-1]):
        sums = map(whole_total, ("offered", "with_null", "row_count", "distinct_keys"))
        *batch_counts, total, distinct = (
            count_keys(all_keys, key, None, *counts).agg(*sums).first()
        )
        if total == distinct:
            return *batch_counts, 0
    key_counts = all_keys.groupBy(*key).agg(*counts, F.count("*").alias("copies"))
    duplicates = F.when(F.col("copies") > 1, F.col("offered"))
    return tuple(
        key_counts.agg(*map(whole_total, ("offered", "with_null", duplicates))).first()
    )


def _has_dangling_references(
    df: DataFrame, references: Mapping[str, DataFrame]
) -> bool:
    """Return whether any non-null foreign key is unmatched. Integer IDs are compared as bitmaps."""
    fk_df, *ref_dfs = _foreign_keys_and_targets(df, references)
    sides = fk_df, union_all(ref_dfs)
    if not all(_is_integer(ids, "missing_id") for ids in sides):
        return bool(find_dangling_references(df, references).count())
    word, bit = bitmap_position(F.col("missing_id"))
    fk_bitmap, ref_bitmap = (
        ids.groupBy("place", word.alias("word")).agg(F.bit_or(bit).alias(name))
        for ids, name in zip(sides, ("used", "known"), strict=True)
    )
    unmatched = F.col("used").bitwiseAND(F.bitwise_not(F.coalesce("known", F.lit(0))))
    return bool(
        fk_bitmap.join(ref_bitmap, ["place", "word"], "left")
        .filter(unmatched != 0)
        .count()
    )


def _count_dangling_rows(batch: DataFrame, constraints: Constraints) -> int:
    """Count the rows that violate a foreign key constraint.

    Distinct IDs are checked first, so a valid batch avoids row-level joins.
    """
    if not constraints.references or not _has_dangling_references(
        batch, constraints.references
    ):
        return 0
    missing = materialize(find_dangling_references(batch, constraints.references))
    marked = batch.withColumn("_dangles", F.lit(False))
    for column in constraints.references:
        ids = missing.filter(F.col("column_name") == column).select(
            F.col("missing_id").alias(column), F.lit(True).alias("_missing")
        )
        marked = lookup(
            marked, ids, column, spread_by=constraints.key[-1], sample_from=batch
        )
        marked = marked.withColumn("_dangles", F.coalesce("_missing", "_dangles")).drop(
            "_missing"
        )
    return marked.filter("_dangles").count()

"""Latest-record deduplication and column-level change detection."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, StructType

from starmart.functions.dates import MIN_TIMESTAMP, timestamp_ntz_literal
from starmart.tables import DATE, TIMESTAMP


def newest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order``, treating nulls as oldest.

    All values in a result row come from the same input row. Map-side partial aggregation keeps
    hot keys from causing skew.
    """
    value_cols = [column for column in rows.columns if column not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("newest")
    return rows.groupBy(*key).agg(latest).select(*key, "newest.*").select(rows.columns)


def has_changes(
    schema: StructType, columns: Sequence[str], old_col: str, strict: bool = False
) -> Column:
    """Return a condition that is true if any column differs from its field in struct ``old_col``.

    Strings are compared exactly. Null equals '', 0 or 1900-01-01, depending on the type, because
    source systems use them interchangeably. With ``strict``, null equals only null.
    """

    def is_changed(column: str) -> Column:
        new_value = F.col(column)
        old_value = F.col(old_col)[column]
        if not strict:
            default = _null_substitute(schema[column].dataType)
            new_value = F.coalesce(new_value, default)
            old_value = F.coalesce(old_value, default)
        return ~new_value.eqNullSafe(old_value)

    return reduce(or_, map(is_changed, columns), F.lit(False))


def changed_fields(columns: Sequence[str], old_col: str) -> Column:
    """Generate a row of ``attribute``, ``old_value`` and ``new_value`` for each changed column.

    Columns are compared to struct ``old_col`` with null-safe equality and reported as strings.
    """
    diffs = [
        F.when(
            ~F.col(column).eqNullSafe(F.col(old_col)[column]),
            F.struct(
                F.lit(column).alias("attribute"),
                F.col(old_col)[column].cast("string").alias("old_value"),
                F.col(column).cast("string").alias("new_value"),
            ),
        )
        for column in columns
    ]
    return F.inline(F.array_compact(F.array(*diffs)))


def _null_substitute(dtype: DataType) -> Column:
    if isinstance(dtype, StringType):
        return F.lit("")
    if isinstance(dtype, NumericType):
        return F.lit(0).cast(dtype)
    return (
        timestamp_ntz_literal(MIN_TIMESTAMP)
        if dtype in (TIMESTAMP, DATE)
        else F.lit(None)
    ).cast(dtype)

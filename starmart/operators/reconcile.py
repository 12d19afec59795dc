"""Row-level reconciliation of two DataFrames and row counts across multiple tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from starmart.operators.joins import union_all

EQUAL, DIFFERENT = "equal", "different"


def reconcile(
    dfs: Mapping[str, DataFrame], keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Compare two named DataFrames using a null-safe full outer join on ``keys``.

    Returns the keys; each side's remaining columns as a struct named after that side; ``status``
    (``equal``, ``different`` or ``<name>_only``); and, for matched rows, a ``differing_measures``
    count. Floating-point measures must match within ``tolerance``; all others must match exactly.
    """
    (left_name, left_df), (right_name, right_df) = dfs.items()
    measures = [column for column in left_df.columns if column not in keys]
    left, right = F.col(left_name), F.col(right_name)

    def pack_structs(df: DataFrame, name: str) -> DataFrame:
        return df.select(F.struct(*keys).alias("_key"), F.struct(*measures).alias(name))

    def flag_mismatch(measure: str) -> Column:
        is_match = left[measure].eqNullSafe(right[measure])
        if isinstance(left_df.schema[measure].dataType, DoubleType | FloatType):
            is_match |= F.abs(left[measure] - right[measure]) <= tolerance
        return F.when(is_match, 0).otherwise(1)

    num_mismatches = F.when(
        left.isNotNull() & right.isNotNull(), sum(map(flag_mismatch, measures))
    )
    status = (
        F.when(right.isNull(), f"{left_name}_only")
        .when(left.isNull(), f"{right_name}_only")
        .when(F.col("differing_measures") == 0, EQUAL)
        .otherwise(DIFFERENT)
    )
    return (
        pack_structs(left_df, left_name)
        .join(pack_structs(right_df, right_name), "_key", "full")
        .withColumn("differing_measures", num_mismatches)
        .select(
            "_key.*",
            status.alias("status"),
            "differing_measures",
            left_name,
            right_name,
        )
    )


def count_rows(**tables: DataFrame) -> DataFrame:
    """Return one row with a row count column named after each table, computed in a single job."""
    tagged_df = union_all(
        df.select(F.lit(name).alias("table")) for name, df in tables.items()
    )
    return tagged_df.agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )

"""Schema enforcement and validation against table definitions."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.tables import Table

INT_RANGE = (-(2**31), 2**31 - 1)


def apply_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Fill nulls and add missing columns using defaults, which may be literals or expressions."""
    values = {
        c: timestamp_ntz_literal(v) if isinstance(v, datetime) else F.lit(v)
        for c, v in defaults.items()
    }
    filled = {c: F.coalesce(c, v) if c in df.columns else v for c, v in values.items()}
    return df.withColumns(filled) if filled else df


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Apply defaults, then select and cast the table's columns in order. Overflow fails the job."""
    df = apply_defaults(df, table.defaults)
    expected = [(field.name, field.dataType.simpleString()) for field in table.schema]
    if df.dtypes == expected:
        return df
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in expected)
    )


def find_schema_violations(
    df: DataFrame,
    row_id: str,
    max_lengths: Mapping[str, int],
    int_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per string over its length limit (in code points) or invalid int32 value."""

    def build_violation(column: str, rule: str, length: Column) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.lit(rule).alias("rule"),
            length.cast("int").alias("actual_length"),
        )

    checks = [
        F.when(
            F.length(column) > limit,
            build_violation(column, "too_long", F.length(column)),
        )
        for column, limit in max_lengths.items()
    ] + [
        F.when(
            (F.col(column) != F.floor(column)) | ~F.col(column).between(*INT_RANGE),
            build_violation(column, "not_int", F.lit(None)),
        )
        for column in int_cols
    ]
    invalid_df = df.filter(F.coalesce(*checks).isNotNull())
    violations_df = invalid_df.select(
        F.col(row_id).alias("row_id"), F.inline(F.array(*checks))
    )
    return violations_df.filter(F.col("rule").isNotNull())

"""Set-based row updates, routing and expansion."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def update_where(
    df: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    flag: str = "updated",
) -> DataFrame:
    """Emulate ``UPDATE ... SET ... WHERE``, returning all rows with ``flag`` true on the matches.

    The condition and all assignments are evaluated against the pre-update values.
    """
    is_match = condition.eqNullSafe(True)
    update_exprs = {
        column: F.when(is_match, value.cast(df.schema[column].dataType)).otherwise(
            F.col(column)
        )
        for column, value in assignments.items()
    }
    return df.withColumns({**update_exprs, flag: is_match})


def first_matching_route(
    routes: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return one route name per row: the first whose condition is true, or ``default``."""
    cases = (F.when(condition, name) for name, condition in routes.items())
    return F.coalesce(*cases, F.lit(default).cast("string"))


def expand_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Rows with a count below 1 are dropped.
    """
    indices = F.sequence(F.lit(1), F.greatest(count_col, F.lit(1)))
    return df.filter(F.col(count_col) >= 1).withColumn(index_col, F.explode(indices))

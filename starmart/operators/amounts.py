"""Lossless downcasting of amount columns to speed up large batches.

Spark and Parquet store decimals of up to 18 digits as longs. Wider decimals are serialized to and
from bytes in every shuffle, sort and write, a major cost for rows with several amount columns.
"""

from dataclasses import replace
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructType

from starmart.operators.conform import apply_defaults
from starmart.tables import AMOUNT, Table, schema

SHORT_AMOUNT = DecimalType(18, 4)
SHORT_RANGE = (Decimal("-99999999999999.9999"), Decimal("99999999999999.9999"))


def shorten_amounts(rows: DataFrame) -> DataFrame:
    """Cast amounts to ``SHORT_AMOUNT`` if all values fit; otherwise return ``rows`` unchanged.

    The range check costs an extra scan unless Parquet statistics can answer it.
    """
    amount_cols = _amount_columns(rows.schema)
    out_of_range = [~F.col(name).between(*SHORT_RANGE) for name in amount_cols]
    if not amount_cols or rows.filter(reduce(or_, out_of_range)).count():
        return rows
    return rows.withColumns(
        {name: F.col(name).cast(SHORT_AMOUNT) for name in amount_cols}
    )


def has_short_amounts(rows: DataFrame, table: Table) -> bool:
    """Return whether the table has amount columns and all are ``SHORT_AMOUNT`` in ``rows``."""
    types = {
        field.name: field.dataType
        for field in apply_defaults(rows, table.defaults).schema
    }
    return set(map(types.get, _amount_columns(table.schema))) == {SHORT_AMOUNT}


def with_short_amounts(table: Table) -> Table:
    """Return a copy of the table definition with amount columns typed as ``SHORT_AMOUNT``."""
    types = {field.name: field.dataType for field in table.schema}
    overrides = dict.fromkeys(_amount_columns(table.schema), SHORT_AMOUNT)
    return replace(table, schema=schema(**types | overrides))


def _amount_columns(struct_type: StructType) -> list[str]:
    return [field.name for field in struct_type if field.dataType == AMOUNT]

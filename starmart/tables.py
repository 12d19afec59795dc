"""Column types and table declarations."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any, Self

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(19, 4)
TOTAL = DecimalType(38, 4)
RATIO = DoubleType()


def schema(**columns: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's name, schema and storage layout.

    A table with a ``key`` is updated by upserts and is not partitioned.
    ``defaults`` fill missing and null values on every write. ``max_lengths`` are the column length
    limits that strict loads enforce.
    """

    name: str
    schema: StructType
    partition_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()
    defaults: Mapping[str, Any] = field(default_factory=dict)
    max_lengths: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def id_column(self) -> str:
        """The first column, used to identify rows in reports about the table."""
        return self.columns[0]

    def only(self, *columns: str) -> Self:
        """Return a copy of this table definition with only the given columns."""
        return replace(
            self, schema=StructType([f for f in self.schema if f.name in columns])
        )

    def with_columns(self, **columns: DataType) -> Self:
        """Return a copy with additional columns. Readers of the original do not see them."""
        return replace(self, schema=StructType([*self.schema, *schema(**columns)]))

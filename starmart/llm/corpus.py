"""Helpers for reading corpus tables and for keying and indexing their rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.windows import number_rows

# Hold out a quarter of the documents from all training to evaluate accuracy.
FOLDS, HELD_OUT_FOLD = 4, 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table stored at ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether the CRC-32 of ``doc_id``, cast to string, falls in the held-out fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(HELD_OUT_FOLD)


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, mapping null to empty bytes."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def document_join_key() -> Column:
    """Build a compact join key that distinguishes documents even with duplicate or null IDs."""
    # Keep the hash nullable to match its stored schema, or a join would cast it and reshuffle.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id").cast("bigint").alias("id"), text_hash.alias("hash"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number strictly between 0 and 1."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / 2**52


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_row_index(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add a consecutive, zero-based row index ``name`` in ascending ``order_by`` order.

    Tied rows can span range partitions, so this scales to any number of ties. The input is
    scanned twice, once to compute the range boundaries.
    """
    sort_keys = {
        f"key_{i}": key for i, key in enumerate([*order_by, F.spark_partition_id()])
    }
    nested_df = df.select(
        F.struct("*").alias("row"), *(key.alias(n) for n, key in sort_keys.items())
    )
    indexed_df = number_rows(nested_df, list(sort_keys), "position")
    other_columns = (
        F.col("row")[c].alias(c) for c in df.columns if c.lower() != name.lower()
    )
    return indexed_df.select(*other_columns, (F.col("position") - 1).alias(name))

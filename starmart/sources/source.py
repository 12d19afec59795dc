"""The interface for reading source tables, and its implementations."""

import os
from abc import ABC, abstractmethod
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.folders import Folder
from starmart.functions.dates import LoadWindow, timestamp_ntz_literal
from starmart.operators.changes import newest_per_key
from starmart.operators.conform import conform_to_schema
from starmart.sources.order_tables import EDIT_FEEDS, EDIT_ORDER, ORDER_EDIT_FEEDS
from starmart.tables import Table


def is_modified_after(time: datetime) -> Column:
    """Return the predicate ``modified_date > time``, which is null for a null ``modified_date``."""
    return F.col("modified_date") > timestamp_ntz_literal(time)


class Source(ABC):
    """A source system that provides tables with their declared schemas."""

    spark: SparkSession

    @abstractmethod
    def read(self, table: Table) -> DataFrame:
        """Read the full current table, including duplicates."""

    def changed_since(self, table: Table, watermark: datetime) -> DataFrame:
        """Read the rows modified strictly after the watermark, excluding null timestamps."""
        return self.read(table).filter(is_modified_after(watermark))

    def states(self, table: Table) -> DataFrame:
        """Return every known version of each record: the base rows plus all edits."""
        return self.read(_get_edit_feed(table)).unionByName(self.before_edits(table))

    def before_edits(self, table: Table) -> DataFrame:
        """Return the base rows conformed to the edit feed's schema, with a null ``edit_id``."""
        feed = _get_edit_feed(table)
        missing = {
            column: F.lit(None)
            for column in feed.columns
            if column not in table.columns
        }
        return conform_to_schema(self.read(table).withColumns(missing), feed)


class ParquetSource(Source):
    """Tables stored as ``<folder>/<name>.parquet``, each a single file or a folder of files.

    Spark cannot push TIMESTAMP_NTZ predicates down to Parquet. If a table is partitioned by
    modification date, as in ``<day_column>=2024-03-09``, incremental reads prune older partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, day_column: str = "modified_day"
    ):
        self.spark = spark
        self.folder = os.fspath(folder).rstrip("/")
        self.day_column = day_column

    def read(self, table: Table) -> DataFrame:
        return conform_to_schema(self._files(table), table)

    def changed_since(self, table: Table, watermark: datetime) -> DataFrame:
        df = self._files(table).filter(is_modified_after(watermark))
        if self.day_column in df.columns:
            df = df.filter(
                F.col(self.day_column) >= timestamp_ntz_literal(watermark).cast("date")
            )
        return conform_to_schema(df, table)

    def stream(self, table: Table, batch_bytes: int = 2**38) -> DataFrame:
        """Read the table as a file stream, consuming any backlog in batches of ``batch_bytes``."""
        # A file stream needs a glob to read a single file and does not fail if nothing matches.
        pattern = f"{{{table.name}.parquet}}"
        if not Folder(self.spark, self.folder).names(pattern):
            raise FileNotFoundError(f"{self.folder} has no table {table.name}")
        reader = self.spark.readStream.schema(table.schema)
        return reader.option("maxBytesPerTrigger", batch_bytes).parquet(
            f"{self.folder}/{pattern}"
        )

    def _files(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}.parquet"
        )


class EditedSource(Source):
    """A view of a source with all edits applied: the latest record per customer and product."""

    def __init__(self, source: Source):
        self.spark = source.spark
        self.source = source

    def read(self, table: Table) -> DataFrame:
        if table.name not in EDIT_FEEDS:
            return self.source.read(table)
        return _get_latest_records(self.source.states(table), table)


class SourceAsOf(Source):
    """A point-in-time view of a source for incremental reads.

    Rows modified after ``time`` are excluded, and edit feeds are applied up to that time. This
    supports backfills, for example to catch up on missed runs without losing product versions.
    """

    def __init__(self, source: Source, time: datetime):
        self.spark = source.spark
        self.source = source
        self.time = time

    def read(self, table: Table) -> DataFrame:
        return self.source.read(table)

    def changed_since(self, table: Table, watermark: datetime) -> DataFrame:
        in_window = LoadWindow(watermark, self.time).contains("modified_date")
        if table.name not in EDIT_FEEDS:
            return self.source.changed_since(table, watermark).filter(in_window)
        return _get_latest_records(self.source.states(table).filter(in_window), table)


def _get_edit_feed(table: Table) -> Table:
    return (EDIT_FEEDS | ORDER_EDIT_FEEDS)[table.name]


def _get_latest_records(versions_df: DataFrame, table: Table) -> DataFrame:
    return newest_per_key(versions_df, [table.id_column], EDIT_ORDER).drop("edit_id")

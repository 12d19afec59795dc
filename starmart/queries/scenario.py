"""Load schedules and warehouse setup helpers for the built-in queries."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from starmart.functions.dates import MIN_TIMESTAMP, LoadWindow
from starmart.plans.load import load_dimensions, run_schedule
from starmart.plans.star import StarSchema
from starmart.scratch import scratch_folder
from starmart.sources.source import ParquetSource, Source
from starmart.sources.store import TableStore


def get_year_end_job_times(*years: int) -> list[datetime]:
    """Return the year-end job time (noon on 30 December) for each year."""
    return [datetime(year, 12, 30, 12) for year in years]


FIRST_RUN, LAST_RUN = TWO_RUNS = get_year_end_job_times(2022, 2026)
THREE_RUNS = get_year_end_job_times(2022, 2024, 2026)
YEARLY_RUNS = get_year_end_job_times(*range(2022, 2027))
ALL_HISTORY = LoadWindow(MIN_TIMESTAMP, LAST_RUN)


def create_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, scratch_folder(spark, "warehouse"))


def create_loaded_store(
    source: Source, job_times: Sequence[datetime] = TWO_RUNS
) -> TableStore:
    """Create a warehouse and run the initial load and subsequent incremental loads."""
    store = create_store(source.spark)
    run_schedule(source, store, job_times)
    return store


def create_store_with_dimensions(source: Source) -> TableStore:
    """Create a warehouse with the date and source dimensions loaded, but no facts."""
    store = create_store(source.spark)
    load_dimensions(source, store, job_time=LAST_RUN)
    return store


def build_star_preview(
    spark: SparkSession, folder: str, *dimension_columns: str
) -> StarSchema:
    """Compute the star schema for one full-history load on the fly (see ``StarSchema.preview``)."""
    return StarSchema.preview(
        ParquetSource(spark, folder), ALL_HISTORY, dimension_columns
    )

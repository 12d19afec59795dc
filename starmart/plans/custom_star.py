"""Load a custom star schema with the same merges, validation and quarantine as the sales schema."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import LoadWindow, timestamp_ntz_literal
from starmart.operators.calendar import DIM_DATE, lookup_date_keys
from starmart.operators.constraints import Constraints, require_valid
from starmart.operators.dimensions import (
    Dimension,
    scd1_upserts,
    scd2_upserts,
    current_versions,
)
from starmart.operators.joins import lookup_members
from starmart.operators.updates import first_matching_route
from starmart.plans.warehouse import read_watermark, write_watermark, widen_calendar
from starmart.scratch import scratch_scope
from starmart.session import run_concurrently
from starmart.sources.store import TableStore, Transaction
from starmart.tables import BIGINT, INT, TEXT, TIMESTAMP, Table


@dataclass(frozen=True)
class DimensionFeed:
    """Source data for the dimension ``name``, with one row per business key.

    The dimension is SCD Type 2 if ``keys`` defines tracked columns, and SCD Type 1 otherwise.
    ``sample_from`` is an optional DataFrame that is cheaper to sample for hot keys than the
    candidate facts.
    """

    name: str
    keys: Dimension
    members: DataFrame
    sample_from: DataFrame | None = None

    @property
    def table(self) -> Table:
        business_key = self.keys.business_key
        surrogate_key = self.keys.surrogate_key
        scd2_cols = (
            {"effective_start": TIMESTAMP, "effective_end": TIMESTAMP}
            if self.keys.tracked
            else {}
        )
        key_cols = (business_key, surrogate_key) if scd2_cols else (business_key,)
        base_table = Table(self.name, self.members.schema, key=key_cols)
        return base_table.with_columns(**{surrogate_key: BIGINT}, **scd2_cols)


@dataclass(frozen=True)
class FactFeed:
    """Source data for the fact table. ``candidates`` must include each dimension's business key.

    ``key`` uniquely identifies a fact; its first column should have the highest cardinality.
    ``date_roles`` maps each date key name to its source date or timestamp. If ``window_column`` is
    set, a run loads only candidates dated after the watermark and up to the job time.
    """

    candidates: DataFrame
    key: Sequence[str]
    date_roles: Mapping[str, Column]
    window_column: str | None = None


@scratch_scope()
def load_star(
    store: TableStore,
    facts: FactFeed,
    dimensions: Sequence[DimensionFeed],
    calendar_range: tuple[date, date],
    job_time: datetime | None = None,
) -> dict[str, DataFrame]:
    """Merge dimensions, extend the calendar, append facts and advance the watermark in one commit.

    Candidates that fail a lookup are written to the rejects table, with the first failure in
    ``error_description``. A duplicate fact key fails the whole run. Reruns with the same
    ``job_time`` (default: now) are idempotent. Returns the stored tables by name: each dimension,
    ``dim_date``, ``facts`` and ``rejects``.
    """
    change = store.transaction()
    window = LoadWindow(read_watermark(change), job_time or datetime.now())
    if window.until < window.after:
        raise ValueError(
            f"The job time {window.until} is before the watermark {window.after}"
        )
    if window.until > window.after:
        merges = (
            partial(_merge_dimension, change, feed, window.until) for feed in dimensions
        )
        run_concurrently(
            store.spark, partial(widen_calendar, change, calendar_range), *merges
        )
        _append_facts(change, facts, dimensions, window)
        write_watermark(change, window.until)
        change.commit()
    tables = [
        *(feed.table for feed in dimensions),
        DIM_DATE,
        *_build_fact_table_definitions(facts, dimensions),
    ]
    return {table.name: change.read(table) for table in tables}


def _merge_dimension(
    change: Transaction, feed: DimensionFeed, job_time: datetime
) -> None:
    existing_df = change.read(feed.table)
    if feed.keys.tracked:
        change.upsert(
            feed.table, scd2_upserts(existing_df, feed.members, feed.keys, job_time)
        )
    else:
        change.upsert(feed.table, scd1_upserts(existing_df, feed.members, feed.keys))


def _append_facts(
    change: Transaction,
    facts: FactFeed,
    dimensions: Sequence[DimensionFeed],
    window: LoadWindow,
) -> None:
    df = facts.candidates
    calendar_df = change.read(DIM_DATE)
    if facts.window_column:
        df = df.filter(window.contains(facts.window_column))
    df = lookup_date_keys(df, calendar_df, facts.date_roles)
    for feed in dimensions:
        dimension_df = change.read(feed.table)
        business_key = feed.keys.business_key
        current_df = (
            current_versions(dimension_df) if feed.keys.tracked else dimension_df
        )
        lookup_df = current_df.select(business_key, feed.keys.surrogate_key)
        df = lookup_members(
            df,
            lookup_df,
            business_key,
            spread_by=facts.key[0],
            sample_from=feed.sample_from,
        )

    foreign_keys = {feed.name: feed.keys.surrogate_key for feed in dimensions}
    foreign_keys |= {key: key for key in facts.date_roles}
    error = first_matching_route(
        {name: F.col(key).isNull() for name, key in foreign_keys.items()}
    )
    df = df.withColumns(
        {"loaded_at": timestamp_ntz_literal(window.until), "error_description": error}
    )

    fact_table, reject_table = _build_fact_table_definitions(facts, dimensions)
    existing_df = change.read(fact_table)
    appended_df, rejected_df = change.append_where(
        fact_table, df, F.col("error_description").isNull()
    )
    require_valid(
        appended_df, existing_df, Constraints(key=facts.key, required=facts.key)
    )
    change.append(reject_table, rejected_df)


def _build_fact_table_definitions(
    facts: FactFeed, dimensions: Sequence[DimensionFeed]
) -> tuple[Table, Table]:
    measures_df = facts.candidates.drop(
        *(feed.keys.business_key for feed in dimensions)
    )
    foreign_key_types = {feed.keys.surrogate_key: BIGINT for feed in dimensions}
    foreign_key_types |= dict.fromkeys(facts.date_roles, INT)
    reject_table = Table("rejects", facts.candidates.schema)
    return (
        Table("facts", measures_df.schema).with_columns(
            **foreign_key_types, loaded_at=TIMESTAMP
        ),
        reject_table.with_columns(loaded_at=TIMESTAMP, error_description=TEXT),
    )

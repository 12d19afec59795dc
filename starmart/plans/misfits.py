"""Strict load validation: detect values that violate the limits of the warehouse schema."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import timestamp_ntz_literal
from starmart.functions.text import full_name
from starmart.operators.conform import INT_RANGE, find_schema_violations
from starmart.operators.joins import union_all
from starmart.plans import staging
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starmart.session import run_concurrently
from starmart.sources.store import Snapshot


@dataclass(frozen=True)
class LimitViolations:
    """Violation counts for a load. ``long_texts`` has one count per violated length limit."""

    long_texts: Mapping[str, int]
    missing_sell_starts: int
    oversized_quantities: int

    def totals(self) -> dict[str, int]:
        return vars(self) | {"long_texts": sum(self.long_texts.values())}

    def by_rule(self) -> dict[str, int]:
        counts = {
            **self.long_texts,
            f"{DIM_PRODUCT.name}.sell_start_date is required": self.missing_sell_starts,
            f"{FACT_SALES.name}.quantity exceeds 32 bits": self.oversized_quantities,
        }
        return {rule: count for rule, count in sorted(counts.items()) if count}


class LimitViolationError(ValueError):
    """Raised when a strict load fails validation. No changes are committed."""

    def __init__(self, violations: LimitViolations):
        super().__init__(f"Values do not fit the warehouse: {violations.by_rule()}")
        self.misfits = violations


def overflows_int32(column: str) -> Column:
    """Return a predicate for values whose integer part is outside the int32 range."""
    return ~F.col(column).cast("bigint").between(*INT_RANGE)


def validate_load_limits(
    snapshot: Snapshot, new_facts: DataFrame, job_time: datetime
) -> None:
    """Raise ``LimitViolationError`` with all counts if a load's tables or facts violate limits."""
    new_versions = snapshot.read(DIM_PRODUCT).filter(
        F.col("effective_start") == timestamp_ntz_literal(job_time)
    )
    counts = run_concurrently(
        snapshot.spark,
        lambda: dict(
            _find_length_violations(snapshot).groupBy("rule").count().collect()
        ),
        new_versions.filter(F.col("sell_start_date").isNull()).count,
        new_facts.filter(overflows_int32("quantity")).count,
    )
    if (violations := LimitViolations(*counts)).by_rule():
        raise LimitViolationError(violations)


def _find_length_violations(snapshot: Snapshot) -> DataFrame:
    def find_table_violations(
        table_name: str, df: DataFrame, limits: Mapping[str, int]
    ) -> DataFrame:
        rules = {
            column: f"{table_name}.{column} is longer than {n}"
            for column, n in limits.items()
        }
        violations = find_schema_violations(df, df.columns[0], limits)
        return violations.select(F.col("column_name").alias("rule")).replace(rules)

    def find_feed_violations(feed: staging.Feed) -> DataFrame:
        # A source column that is staged under two names is counted once.
        staged_names = {source_name: name for name, source_name in feed.columns.items()}
        limits = {
            staged_names[source_name]: limit
            for source_name, limit in feed.origin.max_lengths.items()
        }
        return find_table_violations(feed.table.name, snapshot.read(feed.table), limits)

    customers = snapshot.read(staging.CUSTOMER.table)
    customers_with_name = customers.withColumn(
        "name", full_name("first_name", "last_name")
    )
    feed_violations = (
        find_feed_violations(feed)
        for feed in staging.ALL_FEEDS
        if feed.origin.max_lengths
    )
    return union_all(
        [
            find_table_violations(
                DIM_CUSTOMER.name, customers_with_name, DIM_CUSTOMER.max_lengths
            ),
            *feed_violations,
        ]
    )

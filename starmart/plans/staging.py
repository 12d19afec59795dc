"""Extraction of the ten source tables into staging.

Staging gives downstream steps a stable copy of the source across repeated reads. Only the columns
that the warehouse needs are extracted, so passwords and comments never leave the source.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from starmart.functions.dates import MIN_TIMESTAMP
from starmart.operators.amounts import shorten_amounts
from starmart.operators.skew import exceeds_one_task
from starmart.session import run_concurrently
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import Transaction
from starmart.tables import Table, schema


@dataclass(frozen=True, eq=False)
class Feed:
    """Staging definition for one source table. ``columns`` maps staged names to source names."""

    origin: Table
    columns: Mapping[str, str]

    @property
    def incremental(self) -> bool:
        """Whether the feed is extracted incrementally by ``modified_date`` rather than in full."""
        return "modified_date" in self.columns

    @property
    def table(self) -> Table:
        types = {
            name: self.origin.schema[c].dataType for name, c in self.columns.items()
        }
        return Table(self.origin.name.replace("src_", "stg_"), schema(**types))

    def extract(self, source: Source, watermark: datetime = MIN_TIMESTAMP) -> DataFrame:
        """Return the rows to stage, without deduplicating them or changing their values."""
        projection = self.origin.only(*self.columns.values())
        df = (
            source.changed_since(projection, watermark)
            if self.incremental
            else source.read(projection)
        )
        return df.selectExpr(*(f"{c} AS {name}" for name, c in self.columns.items()))


def _build_feed(source_table: Table, *columns: str, **aliases: str) -> Feed:
    return Feed(source_table, {column: column for column in columns} | aliases)


CUSTOMER = _build_feed(
    src.CUSTOMER, "customer_id", *src.CUSTOMER_TEXTS, "modified_date"
)
CUSTOMER_ADDRESS = _build_feed(
    src.CUSTOMER_ADDRESS, "customer_id", "address_id", "address_type"
)
ADDRESS = _build_feed(
    src.ADDRESS,
    "address_id",
    address="address_line1",
    city="city",
    state="state_province",
    region="country_region",
    country="country_region",
)
PRODUCT = _build_feed(src.PRODUCT, *src.PRODUCT.columns)
CATEGORY = _build_feed(src.CATEGORY, *src.CATEGORY.columns)
MODEL = _build_feed(src.MODEL, *src.MODEL.columns)
MODEL_DESCRIPTION = _build_feed(src.MODEL_DESCRIPTION, *src.MODEL_DESCRIPTION.columns)
DESCRIPTION = _build_feed(src.DESCRIPTION, *src.DESCRIPTION.columns)
ORDER_HEADER = _build_feed(
    src.ORDER_HEADER,
    "order_id",
    "customer_id",
    "order_date",
    "ship_date",
    "batch_year",
    "batch_month",
    "sub_total",
    "tax_amt",
    "freight",
    "total_due",
    "modified_date",
)
ORDER_LINE = _build_feed(src.ORDER_LINE, *src.ORDER_LINE.columns)

CUSTOMER_FEEDS = (CUSTOMER, CUSTOMER_ADDRESS, ADDRESS)
PRODUCT_FEEDS = (PRODUCT, CATEGORY, MODEL, MODEL_DESCRIPTION, DESCRIPTION)
ORDER_FEEDS = (ORDER_HEADER, ORDER_LINE)
ALL_FEEDS = CUSTOMER_FEEDS + PRODUCT_FEEDS + ORDER_FEEDS


def extract(
    source: Source, feeds: Sequence[Feed], watermark: datetime = MIN_TIMESTAMP
) -> list[DataFrame]:
    """Return one DataFrame per feed, read directly from the source."""
    return [feed.extract(source, watermark) for feed in feeds]


def stage_feeds(
    txn: Transaction, source: Source, feeds: Sequence[Feed], watermark: datetime
) -> list[DataFrame]:
    """Overwrite the feeds' staging tables concurrently and return the staged rows."""

    def stage_feed(feed: Feed) -> DataFrame:
        df = feed.extract(source, watermark)
        if feed in ORDER_FEEDS and exceeds_one_task(df):
            df = shorten_amounts(df)
        return txn.overwrite(feed.table, df)

    return run_concurrently(
        source.spark, *(partial(stage_feed, feed) for feed in feeds)
    )

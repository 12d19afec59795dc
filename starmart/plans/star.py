"""The reporting star schema: a fact table and the customer, product and date dimensions."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import LoadWindow, timestamp_ntz_literal
from starmart.operators.calendar import DIM_DATE, calendar_role, build_date_dimension
from starmart.operators.dimensions import Dimension, current_versions
from starmart.operators.joins import lookup_members
from starmart.plans import staging
from starmart.plans.customers import flatten_customers
from starmart.plans.facts import DimensionKeyLookups, is_valid_fact, resolve_lines
from starmart.plans.model import (
    CALENDAR_RANGE,
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCTS,
)
from starmart.plans.products import with_categories
from starmart.sources.source import Source
from starmart.sources.store import Snapshot
from starmart.tables import TOTAL

HEADER_AMOUNTS = ("sub_total", "tax", "freight", "total_amount")
DATE_KEYS = ("order_date_key", "ship_date_key")


def build_additive_measures() -> list[Column]:
    """Return aggregates for the additive fact measures. ``discount`` is weighted by quantity."""
    quantity = F.col("quantity")
    return [
        F.count("*").alias("line_count"),
        F.sum(quantity).alias("quantity"),
        F.sum(F.col("unit_price") * quantity).alias("gross"),
        F.sum(F.col("discount") * quantity).alias("discount"),
        F.sum("line_total").cast(TOTAL).alias("net"),
    ]


def aggregate_by_order(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate facts by order and any ``extra_keys``, keeping header values once per group."""
    header_columns = (
        "customer_key",
        *DATE_KEYS,
        "batch_year",
        "batch_month",
        *HEADER_AMOUNTS,
        "loaded_at",
    )
    customer_columns = [
        column for column in ("customer_id", "country") if column in facts.columns
    ]
    orders = facts.groupBy("order_id", *customer_columns, *extra_keys)
    return orders.agg(
        *(F.max(column).alias(column) for column in header_columns),
        *build_additive_measures()
    )


@dataclass(frozen=True)
class StarSchema:
    """The fact and dimension tables, with joins from facts or their aggregates to the dimensions.

    ``key_samples`` optionally maps a surrogate key to a DataFrame that is cheaper to sample for
    hot keys than the fact table.
    """

    facts: DataFrame
    customers: DataFrame
    products: DataFrame
    calendar: DataFrame
    key_samples: dict[str, DataFrame] = field(default_factory=dict)

    @classmethod
    def stored(cls, snapshot: Snapshot) -> Self:
        """Read the star schema from a warehouse snapshot."""
        return cls(
            *map(snapshot.read, (FACT_SALES, DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE))
        )

    @classmethod
    def preview(
        cls, source: Source, window: LoadWindow, extra_columns: Collection[str] = ()
    ) -> Self:
        """Build the star schema that an initial load would produce, without writing anything.

        With one version per member and no existing keys, source ids serve as surrogate keys.
        Products omit their model and description, which no report reads. ``extra_columns`` may
        include ``country`` and ``category``: these are added to the facts during the key lookup,
        which saves reports a second join to that dimension.
        """
        customers, address_links, addresses = staging.extract(
            source, staging.CUSTOMER_FEEDS, window.after
        )
        customers = customers.withColumn("customer_key", F.col("customer_id"))
        dim_customer = flatten_customers(customers, address_links, addresses)
        products = staging.PRODUCT.extract(source, window.after).withColumns(
            {
                "product_key": F.col("product_id"),
                "effective_start": timestamp_ntz_literal(window.until),
                "effective_end": F.lit(None).cast("timestamp_ntz"),
            }
        )
        dim_product = with_categories(products, staging.CATEGORY.extract(source))

        def build_key_lookup(
            dimension: Dimension, base: DataFrame, enriched: DataFrame, attribute: str
        ) -> DataFrame:
            key_columns = (dimension.business_key, dimension.surrogate_key)
            return (
                enriched.select(*key_columns, attribute)
                if attribute in extra_columns
                else base.select(*key_columns)
            )

        calendar = build_date_dimension(source.spark, *CALENDAR_RANGE)
        key_lookups = DimensionKeyLookups(
            build_key_lookup(CUSTOMERS, customers, dim_customer, "country"),
            build_key_lookup(PRODUCTS, products, dim_product, "category"),
            calendar,
        )
        headers, lines = staging.extract(source, staging.ORDER_FEEDS, window.after)
        facts = resolve_lines(headers, lines, key_lookups, window).filter(
            is_valid_fact()
        )
        return cls(
            facts.select(
                *FACT_SALES.columns, "customer_id", "product_id", *extra_columns
            ),
            dim_customer,
            dim_product,
            calendar,
            key_samples={
                "customer_key": headers.selectExpr("customer_id AS customer_key"),
                "product_key": lines.selectExpr("product_id AS product_key"),
            },
        )

    @property
    def current_products(self) -> DataFrame:
        return current_versions(self.products)

    def narrowed_to(self, facts: DataFrame) -> Self:
        """Return a copy with the same dimensions and the given subset of facts."""
        return replace(self, facts=facts)

    def with_customer(self, df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
        """Add customer columns, optionally aliased, by joining on ``customer_key``."""
        return self._joined(df, self.customers, "customer_key", columns, aliases)

    def with_product(self, df: DataFrame, *columns: str, **aliases: str) -> DataFrame:
        """Add columns of the product version, current or expired, referenced by ``product_key``."""
        return self._joined(df, self.products, "product_key", columns, aliases)

    def with_day(self, df: DataFrame, key: str, **columns: Column | str) -> DataFrame:
        """Add date dimension columns under the given aliases by joining on the date key ``key``."""
        return df.join(calendar_role(self.calendar, key, **columns), key)

    def entries(self) -> DataFrame:
        """Return one row per order and category, with the customer country and order period."""
        order_categories = aggregate_by_order(
            self.with_product(self.facts, "category"), "category"
        )
        period_columns = {column: column for column in ("year", "quarter", "month")}
        return self.with_day(
            self.with_customer(order_categories, "country"),
            "order_date_key",
            **period_columns
        )

    def facts_with_ids(self, *extra_columns: str, **product_columns: str) -> DataFrame:
        """Return the facts with customer and product surrogate keys replaced by business keys."""
        business_keys = {"customer_key": "customer_id", "product_key": "product_id"}
        columns = [
            business_keys.get(c, c) for c in FACT_SALES.columns if c != "loaded_at"
        ]
        df = self.with_customer(self.facts, "customer_id")
        df = self.with_product(df, "product_id", **product_columns)
        return df.select(*columns, *product_columns, *extra_columns)

    def line_details(self) -> DataFrame:
        """Return the facts with order and ship dates and main customer and product attributes."""
        df = self.with_customer(
            self.facts, "customer_id", "company_name", "country", customer_name="name"
        )
        product_columns = (
            "product_id",
            "product_name",
            "category",
            "sub_category",
            "price",
        )
        df = self.with_product(df, *product_columns, version_start="effective_start")
        df = self.with_day(df, "order_date_key", order_date="full_date")
        return self.with_day(df, "ship_date_key", ship_date="full_date")

    def _joined(
        self,
        df: DataFrame,
        dimension: DataFrame,
        key: str,
        columns: Collection[str],
        aliases: Mapping[str, str],
    ) -> DataFrame:
        existing_columns = df.columns
        columns_to_add = {
            name: name for name in columns if name not in existing_columns
        } | dict(aliases)
        if not columns_to_add:
            return df
        return lookup_members(
            df,
            dimension.select(
                key,
                *(F.col(column).alias(name) for name, column in columns_to_add.items())
            ),
            key,
            "inner",
            spread_by="line_id" if "line_id" in existing_columns else "order_id",
            sample_from=self.key_samples.get(key, self.facts),
        )

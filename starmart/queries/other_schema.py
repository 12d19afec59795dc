"""A star schema built from TPC-H-style tables: orders, lineitem, customer, nation and part."""

from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from starmart.functions.aggregates import ratio_of_sums
from starmart.functions.dates import timestamp_ntz_literal
from starmart.operators.changes import newest_per_key
from starmart.operators.dimensions import Dimension
from starmart.operators.joins import lookup
from starmart.plans.custom_star import DimensionFeed, FactFeed, load_star
from starmart.plans.star import StarSchema
from starmart.queries.scenario import create_store
from starmart.sources.source import ParquetSource, Source
from starmart.sources.store import TableStore
from starmart.tables import BIGINT, INT, TEXT, TIMESTAMP, Table, schema

CALENDAR_RANGE = (date(1995, 1, 1), date(2002, 12, 31))
LATER_YEARS = (date(2000, 1, 1), date(2002, 12, 31))
FIRST_RUN = datetime(1999, 12, 31, 12)
LAST_RUN = datetime(2002, 12, 31, 12)

DOUBLE = DoubleType()
ORDERS = Table(
    "orders",
    schema(
        o_orderkey=BIGINT,
        o_custkey=BIGINT,
        o_totalprice=DOUBLE,
        o_orderdate=TIMESTAMP,
        o_orderpriority=TEXT,
    ),
)
LINEITEM = Table(
    "lineitem",
    schema(
        l_orderkey=BIGINT,
        l_partkey=BIGINT,
        l_quantity=DOUBLE,
        l_extendedprice=DOUBLE,
        l_discount=DOUBLE,
        l_shipdate=TIMESTAMP,
        l_linenumber=INT,
    ),
)
CUSTOMER = Table("customer", schema(c_custkey=BIGINT, c_name=TEXT, c_nationkey=INT))
NATION = Table("nation", schema(n_nationkey=INT, n_name=TEXT))
PART = Table("part", schema(p_partkey=BIGINT, p_name=TEXT, p_type=TEXT))

CUSTOMERS = Dimension(business_key="customer_id", surrogate_key="customer_key")
PRODUCTS = Dimension(business_key="product_id", surrogate_key="product_key")


def load_star_from_other_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Load the TPC-H-style tables into a separate star schema and report monthly sales."""
    source = ParquetSource(spark, folder)
    star = _load_star_schema(
        create_store(spark),
        _build_fact_feed(source),
        _build_dimension_feeds(source),
        CALENDAR_RANGE,
        LAST_RUN,
    )
    order_category_totals = (
        star.with_product(star.facts, "category")
        .groupBy("order_id", "category", "customer_key", "order_date_key")
        .agg(
            F.count("*").alias("lines"),
            F.max("order_total").alias("order_total"),
            F.sum("amount").alias("amount"),
            F.sum("quantity").alias("quantity"),
            F.sum(F.col("discount") * F.col("quantity")).alias("discount"),
        )
    )
    totals_with_month = star.with_day(
        order_category_totals, "order_date_key", year="year", month="month"
    )
    return (
        star.with_customer(totals_with_month, "country")
        .groupBy("year", "month", "country", "category")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            F.sum("order_total").alias("total_sales"),
            F.sum("amount").alias("gross_sales"),
            ratio_of_sums("discount", "quantity").alias("avg_discount_per_unit"),
        )
    )


_FACTS = """
WITH calendar AS (
    FROM generate_series(TIMESTAMP '1995-01-01', TIMESTAMP '2002-12-31', INTERVAL 1 DAY)),
facts AS (
    SELECT *, row_number() OVER (PARTITION BY o_orderkey, p_type) = 1 AS opens_entry
    FROM lineitem
    JOIN orders ON o_orderkey = l_orderkey
    JOIN customer ON c_custkey = o_custkey
    JOIN part ON p_partkey = l_partkey
    LEFT JOIN nation ON n_nationkey = c_nationkey
    WHERE o_orderdate IN (FROM calendar) AND coalesce(l_shipdate, o_orderdate) IN (FROM calendar))
"""
LOAD_STAR_FROM_OTHER_SCHEMA_SQL = f"""{_FACTS}
SELECT year(o_orderdate)::INT AS year, month(o_orderdate)::INT AS month, n_name AS country,
       p_type AS category, count(DISTINCT o_orderkey) AS order_count, count(*) AS line_count,
       sum(o_totalprice) FILTER (opens_entry) AS total_sales, sum(l_extendedprice) AS gross_sales,
       sum(l_discount * l_quantity) / nullif(sum(l_quantity), 0) AS avg_discount_per_unit
FROM facts GROUP BY ALL"""


def incremental_load_other_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Run two loads, rerun the second, and return each fact with its customer version.

    The customer dimension is SCD Type 2, tracking the priority of each customer's latest order.
    """
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    fact_feed = replace(_build_fact_feed(source), window_column="order_date")
    customer_feed, product_feed = _build_dimension_feeds(source)
    for job_time, date_range in [
        (FIRST_RUN, CALENDAR_RANGE),
        *[(LAST_RUN, LATER_YEARS)] * 2,
    ]:
        orders_to_date = _read_orders(source).filter(
            F.col("order_date") <= timestamp_ntz_literal(job_time)
        )
        latest_orders = newest_per_key(
            orders_to_date, ["customer_id"], ["order_date", "order_id"]
        )
        priorities = latest_orders.select("customer_id", "priority")
        versioned_customer_feed = replace(
            customer_feed,
            keys=replace(CUSTOMERS, tracked=["priority"]),
            members=customer_feed.members.join(priorities, "customer_id", "left"),
        )
        star = _load_star_schema(
            store,
            fact_feed,
            [versioned_customer_feed, product_feed],
            date_range,
            job_time,
        )

    version_columns = {
        "version_start": "effective_start",
        "version_end": "effective_end",
    }
    facts_with_customer = star.with_customer(
        star.facts, "customer_id", "priority", **version_columns
    )
    return star.with_product(facts_with_customer, "product_id").select(
        *(
            "order_id",
            "line_number",
            "customer_id",
            "product_id",
            *fact_feed.date_roles,
        ),
        *("amount", "loaded_at", "priority", *version_columns),
    )


INCREMENTAL_LOAD_OTHER_SCHEMA_SQL = f"""{_FACTS},
priorities AS (
    SELECT o_custkey, coalesce(early, '') <> coalesce(late, '') AS changed, early, late
    FROM (SELECT o_custkey,
                 last(o_orderpriority ORDER BY o_orderdate, o_orderkey)
                     FILTER (o_orderdate <= '{FIRST_RUN}') AS early,
                 last(o_orderpriority ORDER BY o_orderdate, o_orderkey)
                     FILTER (o_orderdate <= '{LAST_RUN}') AS late
          FROM orders GROUP BY ALL))
SELECT l_orderkey AS order_id, l_linenumber AS line_number, o_custkey AS customer_id,
       l_partkey AS product_id, strftime(o_orderdate, '%Y%m%d')::INT AS order_date_key,
       strftime(coalesce(l_shipdate, o_orderdate), '%Y%m%d')::INT AS ship_date_key,
       l_extendedprice AS amount,
       if(o_orderdate > '{FIRST_RUN}', '{LAST_RUN}', '{FIRST_RUN}')::TIMESTAMP AS loaded_at,
       if(changed AND loaded_at = '{LAST_RUN}', late, early) AS priority,
       if(changed, loaded_at, '{FIRST_RUN}') AS version_start,
       if(changed AND loaded_at = '{FIRST_RUN}', TIMESTAMP '{LAST_RUN}', NULL) AS version_end
FROM facts JOIN priorities USING (o_custkey)"""


def _read_orders(source: Source) -> DataFrame:
    column_names = ("order_id", "customer_id", "order_total", "order_date", "priority")
    return source.read(ORDERS).toDF(*column_names)


def _read_lines(source: Source) -> DataFrame:
    lines = source.read(LINEITEM).toDF(
        "order_id",
        "product_id",
        "quantity",
        "amount",
        "discount",
        "ship_date",
        "line_number",
    )
    # Lines have no id and may be duplicated, so hash the file path and row index for a stable id.
    return lines.withColumn(
        "line_id", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def _build_dimension_feeds(source: Source) -> list[DimensionFeed]:
    nations = source.read(NATION).toDF("nation_id", "country")
    customers = source.read(CUSTOMER).toDF("customer_id", "name", "nation_id")
    customers = lookup(customers, nations, "nation_id", spread_by="customer_id").drop(
        "nation_id"
    )
    products = source.read(PART).toDF("product_id", "product_name", "category")
    return [
        DimensionFeed(
            "dim_customer", CUSTOMERS, customers, sample_from=_read_orders(source)
        ),
        DimensionFeed(
            "dim_product", PRODUCTS, products, sample_from=_read_lines(source)
        ),
    ]


def _build_fact_feed(source: Source) -> FactFeed:
    orders = _read_orders(source).drop("priority")
    return FactFeed(
        lookup(_read_lines(source), orders, "order_id", "inner", spread_by="line_id"),
        key=("line_id", "order_id"),
        date_roles={
            "order_date_key": F.col("order_date"),
            "ship_date_key": F.coalesce("ship_date", "order_date"),
        },
    )


def _load_star_schema(
    store: TableStore,
    facts: FactFeed,
    dimensions: list[DimensionFeed],
    days: tuple[date, date],
    job_time: datetime,
) -> StarSchema:
    tables = load_star(store, facts, dimensions, days, job_time)
    return StarSchema(
        *(tables[name] for name in ("facts", "dim_customer", "dim_product", "dim_date"))
    )

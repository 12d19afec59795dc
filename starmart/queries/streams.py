"""Queries that run each streaming job until it has processed all available input files."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import staging
from starmart.plans.model import DIM_CUSTOMER
from starmart.plans.star import StarSchema
from starmart.queries.dimensions import DATED_PRODUCT_STATES
from starmart.queries.loads import LOAD_FACT_SALES_SQL
from starmart.queries.scenario import (
    FIRST_RUN,
    LAST_RUN,
    create_store,
    create_store_with_dimensions,
)
from starmart.queries.shared_sql import ORDER_STATES, SOURCE_VIEWS
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource
from starmart.streaming import corrections, dimensions, orders


def stream_stage_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate and stage the order lines modified since the first load."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    orders.stage_lines(
        source.stream(src.ORDER_LINE), store, FIRST_RUN
    ).awaitTermination()
    return store.read(staging.ORDER_LINE.table)


STREAM_STAGE_ORDER_LINES_SQL = (
    f"{SOURCE_VIEWS} FROM lines WHERE modified_date > '{FIRST_RUN}'"
)


def stream_fact_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the fact table from a stream of order lines. The result matches the batch load."""
    source = ParquetSource(spark, folder)
    store = create_store_with_dimensions(source)
    orders.load_facts(
        source.stream(src.ORDER_LINE), source, store, LAST_RUN
    ).awaitTermination()
    return StarSchema.stored(store.snapshot()).facts_with_ids()


STREAM_FACT_LOAD_SQL = LOAD_FACT_SALES_SQL


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of late and out-of-order edits into the customer dimension."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    dimensions.upsert_customers(
        source.stream(src.CUSTOMER_EDITS), source, store
    ).awaitTermination()
    return store.read(DIM_CUSTOMER).drop("edit_id")


# Excludes customer_key, which depends on the micro-batch in which a new customer first arrives.
NEWEST_CUSTOMER_VALUES = f"""{SOURCE_VIEWS}
SELECT customer_id, company_name, name, title, phone, email_address AS email, office_address, city,
       state, country, modified_date
FROM customer_states LEFT JOIN offices USING (customer_id)
QUALIFY age_rank = max(age_rank) OVER (PARTITION BY customer_id)"""


def stream_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build SCD Type 2 price and cost history from product edits, including late-arriving ones."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    dimensions.version_prices(
        source.stream(src.PRODUCT_EDITS), source, store
    ).awaitTermination()
    return store.read(dimensions.PRICE_HISTORY)


STREAM_PRICE_HISTORY_SQL = f"""{DATED_PRODUCT_STATES}
SELECT product_id, modified_date AS effective_start,
       lead(modified_date) OVER (PARTITION BY product_id ORDER BY age_rank) AS effective_end,
       price, cost
FROM (SELECT *, [coalesce(price, 0), coalesce(cost, 0)] AS amounts FROM dated_states
      QUALIFY amounts IS DISTINCT FROM
              lag(amounts) OVER (PARTITION BY product_id ORDER BY age_rank))"""


def stream_match_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Match the header and line streams and return each order's completeness status."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    headers = source.stream(src.ORDER_HEADER)
    lines = source.stream(src.ORDER_LINE)
    orders.match_orders(headers, lines, store).awaitTermination()
    return store.read(orders.ORDER_STATES)


STREAM_MATCH_ORDERS_SQL = f"""{SOURCE_VIEWS}
SELECT order_id, customer_id, sub_total, count(line_id) AS line_count,
       coalesce(sum(line_total), 0) AS lines_total,
       CASE WHEN count(h.order_id) = 0 THEN 'no_header' WHEN line_count = 0 THEN 'no_lines'
            WHEN lines_total = sub_total THEN 'complete' ELSE 'unbalanced' END AS status
FROM headers h FULL JOIN lines USING (order_id)
WHERE order_id IS NOT NULL GROUP BY order_id, customer_id, sub_total"""


def stream_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate monthly sales per category from a stream of order lines."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    orders.sum_monthly_sales(
        source.stream(src.ORDER_LINE), source, store
    ).awaitTermination()
    return store.read(orders.CATEGORY_MONTHS)


STREAM_MONTHLY_SALES_SQL = f"""{SOURCE_VIEWS}
SELECT year, month, category, sum(size)::BIGINT AS line_count, count(*) AS order_count,
       coalesce(sum(total_amount), 0) AS total_sales, coalesce(sum(net), 0) AS net_sales
FROM (SELECT order_id, year, month, category, total_amount, count(*) AS size,
             sum(line_total) AS net
      FROM sales JOIN products USING (product_id) WHERE order_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""


def stream_order_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Apply streams of order edits and deletions to each customer's yearly sales totals."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    edits = source.stream(src.ORDER_HEADER_EDITS), source.stream(src.ORDER_LINE_EDITS)
    corrections.correct_customer_sales(*edits, source, store).awaitTermination()
    return store.read(corrections.CUSTOMER_YEARLY_TOTALS)


STREAM_ORDER_CORRECTIONS_SQL = f"""WITH {ORDER_STATES}
SELECT customer_id, batch_year, sum(size)::BIGINT AS line_count, count(*) AS order_count,
       coalesce(sum(total_due), 0) AS total_sales, coalesce(sum(net), 0) AS net_sales
FROM (SELECT order_id, count(*) AS size, sum(line_total) AS net
      FROM current_lines WHERE live GROUP BY ALL)
JOIN current_headers USING (order_id) WHERE live GROUP BY ALL"""

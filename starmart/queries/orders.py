"""Queries for pricing, numbering and enriching orders and order lines."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import order_entry, pricing, product_history
from starmart.queries.dimensions import DATED_PRODUCT_STATES
from starmart.queries.scenario import FIRST_RUN
from starmart.queries.shared_sql import BATCH_MONTH_END, SOURCE_VIEWS, week_of_year_sql
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource

# Sales tax rate applied to the order subtotal.
TAX_RATE = Decimal("0.075")

_PRICED_LINES = f"""{SOURCE_VIEWS},
priced AS (
    SELECT line_id, order_id, product_id, list_price,
           round(list_price * (1 - unit_price_discount) * order_qty, 4) AS list_total,
           list_total - line_total AS shortfall
    FROM lines LEFT JOIN src_product USING (product_id))
"""


def price_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Price each order line at the catalog price and compute the booked amount's shortfall."""
    return pricing.apply_catalog_prices(ParquetSource(spark, folder))


PRICE_ORDER_LINES_SQL = f"{_PRICED_LINES} SELECT * FROM priced"


def compute_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each order's subtotal, 7.5% tax and total from its lines at catalog prices."""
    return pricing.order_totals(ParquetSource(spark, folder), TAX_RATE)


COMPUTE_ORDER_TOTALS_SQL = f"""{_PRICED_LINES}
SELECT order_id, priced_lines, amount AS sub_total, round(amount * 0.075, 4) AS tax_amt, freight,
       amount + tax_amt + freight AS total_due
FROM (SELECT order_id, count(list_total) AS priced_lines, coalesce(sum(list_total), 0) AS amount,
             coalesce(max(freight), 0) AS freight
      FROM headers LEFT JOIN priced USING (order_id) GROUP BY order_id)"""


def allocate_header_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each order's tax and freight to its lines so they can be summed by product."""
    return pricing.allocated_amounts(ParquetSource(spark, folder))


ALLOCATE_HEADER_AMOUNTS_SQL = f"""{SOURCE_VIEWS},
weighed AS (
    SELECT *, (tax * 10000)::HUGEINT AS all_tax, (freight * 10000)::HUGEINT AS all_freight,
           if(max(line_total) OVER (PARTITION BY order_id) > 0,
              (greatest(line_total, 0) * 10000)::HUGEINT, 1) AS weight
    FROM sales WHERE has_header),
split AS (
    SELECT *, all_tax * weight // sum(weight) OVER own AS tax_part,
           all_freight * weight // sum(weight) OVER own AS freight_part,
           row_number() OVER (own ORDER BY weight DESC, line_id) = 1 AS heaviest
    FROM weighed WINDOW own AS (PARTITION BY order_id))
SELECT line_id, order_id, product_id,
       ((tax_part + if(heaviest, all_tax - sum(tax_part) OVER own, 0))::DECIMAL(30, 0)
           * 0.0001)::DECIMAL(19, 4) AS tax_share,
       ((freight_part + if(heaviest, all_freight - sum(freight_part) OVER own, 0))::DECIMAL(30, 0)
           * 0.0001)::DECIMAL(19, 4) AS freight_share
FROM split WINDOW own AS (PARTITION BY order_id)"""


def margin_at_historic_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's margin with the cost and catalog price effective on its order date."""
    return product_history.compute_margins_at_order_date(ParquetSource(spark, folder))


MARGIN_AT_HISTORIC_COST_SQL = f"""{DATED_PRODUCT_STATES}
SELECT line_id, s.product_id, order_date, line_total, p.modified_date AS state_date, standard_cost,
       list_price, round(line_total - standard_cost * order_qty, 4) AS margin
FROM (FROM sales WHERE order_date IS NOT NULL) s
ASOF LEFT JOIN dated_states p ON p.product_id = s.product_id AND order_date >= p.modified_date"""


def stamp_order_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Add insert defaults to each order, including a random row id and the current load time."""
    return order_entry.with_identifiers(
        ParquetSource(spark, folder).read(src.ORDER_HEADER)
    )


def order_date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each order's calendar attributes and shipping intervals with a five-day lead time."""
    return order_entry.extract_date_parts(
        ParquetSource(spark, folder).read(src.ORDER_HEADER), lead_days=5
    )


ORDER_DATE_PARTS_SQL = f"""{SOURCE_VIEWS}
SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS date_key,
       quarter(order_date)::INT AS quarter, dayofweek(order_date)::INT + 1 AS day_of_week,
       dayname(order_date) AS day_name, monthname(order_date) AS month_name,
       {week_of_year_sql("order_date")} AS week_of_year, order_date + INTERVAL 5 DAY AS earliest_ship,
       {BATCH_MONTH_END} AS batch_month_end,
       (ship_date::DATE - order_date::DATE)::INT AS days_to_ship,
       (ship_date::DATE - batch_month_end)::INT AS days_after_batch,
       strftime(modified_date, '%Y-%m-%d %H:%M:%S') AS modified_text
FROM headers"""


def number_new_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Assign sequential ids after the highest in use to lines modified since the first load."""
    lines = ParquetSource(spark, folder).read(src.ORDER_LINE)
    return order_entry.renumber_new_lines(lines, FIRST_RUN)


NUMBER_NEW_ORDER_LINES_SQL = f"""{SOURCE_VIEWS}
SELECT line_id, order_id,
       row_number() OVER (ORDER BY order_id NULLS FIRST, line_id)
       + (SELECT coalesce(max(line_id), 0) FROM lines
          WHERE modified_date IS NULL OR modified_date <= '{FIRST_RUN}') AS new_line_id
FROM lines WHERE modified_date > '{FIRST_RUN}'"""


def expand_line_units(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each order line into one numbered row per unit, capped at 16 per line."""
    return order_entry.explode_line_units(
        ParquetSource(spark, folder).read(src.ORDER_LINE), most_units=16
    )


EXPAND_LINE_UNITS_SQL = f"""{SOURCE_VIEWS}
SELECT line_id, unnest(generate_series(1, units))::INT AS unit_number, units, order_id, product_id,
       unit_price, order_qty >= 17 AS capped
FROM (SELECT *, least(trunc(order_qty), 16)::INT AS units FROM lines WHERE order_qty >= 1)"""


def assign_orders_round_robin(spark: SparkSession, folder: str) -> DataFrame:
    """Assign all orders to customers with a main office in deterministic round-robin order."""
    return order_entry.distribute_orders_round_robin(ParquetSource(spark, folder))


ASSIGN_ORDERS_ROUND_ROBIN_SQL = f"""{SOURCE_VIEWS},
pool AS (
    SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS pool_position
    FROM src_customer
    WHERE customer_id IN (SELECT customer_id FROM office_links JOIN src_address USING (address_id)))
SELECT order_id, ordinal, pool_position, customer_id AS assigned_customer_id
FROM (SELECT order_id, row_number() OVER (ORDER BY order_id) AS ordinal FROM headers)
JOIN pool ON pool_position = (ordinal - 1) % (SELECT nullif(count(*), 0) FROM pool) + 1"""


def top_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 largest orders by total due."""
    return order_entry.get_top_orders(ParquetSource(spark, folder), count=100)


TOP_ORDERS_SQL = f"""{SOURCE_VIEWS}
SELECT (row_number() OVER (ORDER BY total_due DESC, order_id))::INT AS position, order_id,
       customer_id, company_name, order_date, total_due,
       (SELECT count(*) FROM lines WHERE order_id = h.order_id) AS line_count
FROM headers h LEFT JOIN src_customer USING (customer_id)
WHERE total_due IS NOT NULL ORDER BY position LIMIT 100"""

"""The monthly sales report, its source reconciliation, and other star schema reports."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analysis, monthly_sales, verification
from starmart.plans.load import run_schedule
from starmart.plans.model import MONTHLY_SUMMARY
from starmart.plans.star import StarSchema
from starmart.queries.scenario import (
    TWO_RUNS,
    create_loaded_store,
    create_store,
    build_star_preview,
)
from starmart.queries.shared_sql import (
    AFTER_ONE_LOAD,
    AFTER_TWO_LOADS,
    SOURCE_VIEWS,
    monthly_report_sql,
    week_of_year_sql,
)
from starmart.sources.source import EditedSource, ParquetSource


def _source_lines_sql(customers: str, products: str) -> str:
    return f"""
source_lines AS (
    SELECT s.* REPLACE (order_qty AS quantity, ship_date::DATE AS ship_day), country, category
    FROM sales s
    JOIN (SELECT DISTINCT customer_id, address_id, country_region AS country
          FROM office_links JOIN src_address USING (address_id)) USING (customer_id)
    JOIN {products} USING (product_id)
    WHERE customer_id IN (SELECT customer_id FROM {customers}))"""


_TODAYS_LINES = f"""
todays_products AS (
    FROM product_states QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id)),
{_source_lines_sql("customer_states", "todays_products")}"""

_DISAGREEMENTS = " + ".join(
    [
        f"(a.{name} IS DISTINCT FROM b.{name})::INT"
        for name in ("order_count", "total_sales", "gross_sales", "avg_days_to_ship")
    ]
    + [
        f"coalesce(abs(a.{name} - b.{name}) > 1e-9, a.{name} IS DISTINCT FROM b.{name})::INT"
        for name in ("avg_discount_per_unit", "tax_ratio", "freight_ratio")
    ]
)

_COMPARISON = f"""
comparison AS (
    SELECT coalesce(a.year, b.year) AS year, coalesce(a.month, b.month) AS month,
           coalesce(a.country, b.country) AS country, coalesce(a.category, b.category) AS category,
           CASE WHEN b.order_count IS NULL THEN 'source_only'
                WHEN a.order_count IS NULL THEN 'star_only'
                WHEN {_DISAGREEMENTS} = 0 THEN 'equal' ELSE 'different' END AS status,
           CASE WHEN a.order_count + b.order_count > 0 THEN {_DISAGREEMENTS} END
               AS differing_measures,
           a.order_count AS source_order_count, b.order_count AS star_order_count,
           a.gross_sales AS source_gross_sales, b.gross_sales AS star_gross_sales
    FROM ({monthly_report_sql("source_lines")}) a
    FULL JOIN ({monthly_report_sql("facts")}) b
        ON a.year IS NOT DISTINCT FROM b.year AND a.month IS NOT DISTINCT FROM b.month
        AND a.country IS NOT DISTINCT FROM b.country AND a.category IS NOT DISTINCT FROM b.category)
"""


def monthly_sales_star(spark: SparkSession, folder: str) -> DataFrame:
    """Compute seven sales measures per month, country and category from the star schema."""
    return monthly_sales.from_star(
        build_star_preview(spark, folder, "country", "category")
    )


MONTHLY_SALES_STAR_SQL = AFTER_ONE_LOAD + monthly_report_sql("facts")


def monthly_sales_source(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly sales report directly from the normalized source tables."""
    return monthly_sales.build_source_report(ParquetSource(spark, folder))


MONTHLY_SALES_SOURCE_SQL = f"""{SOURCE_VIEWS}, {_source_lines_sql("src_customer", "products")}
{monthly_report_sql("source_lines")}"""


def reconcile_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the source and star schema monthly sales reports row by row."""
    star = build_star_preview(spark, folder, "country", "category")
    return monthly_sales.compare_reports(
        monthly_sales_source(spark, folder), monthly_sales.from_star(star)
    )


RECONCILE_MONTHLY_SALES_SQL = f"""{AFTER_ONE_LOAD}, {_source_lines_sql("src_customer", "products")},
{_COMPARISON} SELECT * FROM comparison"""


def verify_incremental_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run the acceptance check: load twice, then count current-source mismatches per year."""
    source = ParquetSource(spark, folder)
    star = StarSchema.stored(create_loaded_store(source).snapshot())
    reports = monthly_sales.build_source_report(
        EditedSource(source)
    ), monthly_sales.from_star(star)
    return monthly_sales.count_statuses_by_year(monthly_sales.compare_reports(*reports))


VERIFY_INCREMENTAL_WAREHOUSE_SQL = f"""{AFTER_TWO_LOADS}, {_TODAYS_LINES}, {_COMPARISON}
SELECT year, count(*) FILTER (status <> 'star_only') AS source_rows,
       count(*) FILTER (status <> 'source_only') AS star_rows,
       count(*) FILTER (status = 'equal') AS equal_rows,
       count(*) FILTER (status = 'different') AS different_rows,
       count(*) FILTER (status = 'source_only') AS source_only_rows,
       count(*) FILTER (status = 'star_only') AS star_only_rows,
       bool_and(status = 'equal') AS identical
FROM comparison GROUP BY year"""


def explain_report_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the order lines responsible for acceptance check mismatches, each with its cause."""
    source = ParquetSource(spark, folder)
    star = StarSchema.stored(create_loaded_store(source).snapshot())
    return verification.classify_report_differences(EditedSource(source), star)


EXPLAIN_REPORT_DIFFERENCES_SQL = f"""{AFTER_TWO_LOADS}, {_TODAYS_LINES},
counted AS (
    SELECT line_id, order_id, category, quantity, ship_date, count(*) AS times,
           min(country) AS country
    FROM source_lines GROUP BY ALL)
SELECT line_id, order_id,
       CASE WHEN f.line_id IS NULL THEN 'not_loaded' WHEN s.line_id IS NULL THEN 'no_office'
            WHEN times > 1 THEN 'several_offices'
            WHEN s.country IS DISTINCT FROM f.country THEN 'other_country'
            WHEN s.category IS DISTINCT FROM f.category THEN 'other_category'
            WHEN s.ship_date IS NULL THEN 'missing_ship_date'
            WHEN s.quantity <> f.quantity THEN 'fractional_quantity' END AS cause
FROM counted s FULL JOIN facts f USING (line_id, order_id)
WHERE cause IS NOT NULL"""


def refresh_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Run two loads, refresh the affected months after each, and return the stored summary."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    for job_time in TWO_RUNS:
        run_schedule(source, store, [job_time])
        monthly_sales.refresh_summary(store)
    return store.read(MONTHLY_SUMMARY)


REFRESH_MONTHLY_SUMMARY_SQL = f"""{AFTER_TWO_LOADS}
SELECT * FROM ({monthly_report_sql("facts")})
JOIN (SELECT year, month, max(job_time) AS refreshed_at FROM facts GROUP BY ALL)
    USING (year, month)"""


def recover_order_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate facts to order grain so header amounts can be summed without double counting."""
    return analysis.order_headers(build_star_preview(spark, folder))


RECOVER_ORDER_HEADERS_SQL = f"""{AFTER_ONE_LOAD}
SELECT order_id, customer_id, order_date_key, ship_date_key, sub_total, tax, freight, total_amount,
       count(*) AS line_count, sum(quantity)::BIGINT AS quantity,
       sum(unit_price * quantity) AS gross_amount, sum(line_total) AS loaded_total,
       sum(line_total)::DOUBLE / nullif(max(sub_total), 0)::DOUBLE AS loaded_share
FROM facts GROUP BY ALL"""


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up additive sales per country and category by month, quarter, year and all time."""
    return analysis.rollup(build_star_preview(spark, folder, "country", "category"))


SALES_ROLLUP_SQL = f"""{AFTER_ONE_LOAD}
SELECT CASE grouping(year, quarter, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, country, category, count(*) AS line_count,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(unit_price * quantity), 0) AS gross_sales,
       coalesce(sum(line_total), 0) AS net_sales
FROM (SELECT *, quarter(order_day)::INT AS quarter FROM facts)
GROUP BY country, category, ROLLUP (year, quarter, month)"""


def daily_sales_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return date attributes and sales for every calendar day, including days with no sales."""
    return analysis.daily_sales(build_star_preview(spark, folder))


DAILY_SALES_CALENDAR_SQL = f"""{AFTER_ONE_LOAD}
SELECT strftime(midnight, '%Y%m%d')::INT AS date_key, midnight::DATE AS full_date,
       dayofweek(midnight)::INT + 1 AS day_of_week, dayname(midnight) AS day_name,
       day(midnight)::INT AS day_of_month, dayofyear(midnight)::INT AS day_of_year,
       {week_of_year_sql("midnight")} AS week_of_year, monthname(midnight) AS month_name,
       month(midnight)::INT AS month, quarter(midnight)::INT AS quarter,
       year(midnight)::INT AS year, (month(midnight)::INT + 5) // 6 AS semester,
       count(DISTINCT order_id) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(line_total), 0) AS net_sales
FROM calendar LEFT JOIN facts ON order_date = midnight GROUP BY midnight"""


def year_over_year_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly sales with year-to-date totals and year-over-year growth."""
    return analysis.year_over_year(
        build_star_preview(spark, folder, "country", "category")
    )


YEAR_OVER_YEAR_SALES_SQL = f"""{AFTER_ONE_LOAD},
months AS (
    SELECT year, month, country, category, coalesce(sum(line_total), 0) AS net_sales
    FROM facts GROUP BY ALL)
SELECT m.*,
       sum(m.net_sales) OVER (PARTITION BY m.year, m.country, m.category ORDER BY m.month)
           AS year_to_date,
       p.net_sales AS prior_year_sales,
       (m.net_sales - p.net_sales)::DOUBLE / nullif(p.net_sales, 0)::DOUBLE AS growth
FROM months m
LEFT JOIN months p ON p.year = m.year - 1 AND p.month = m.month
    AND p.country IS NOT DISTINCT FROM m.country AND p.category IS NOT DISTINCT FROM m.category"""


def top_products_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by net sales per country and year, with their sales share."""
    return analysis.top_products(build_star_preview(spark, folder, "country"), count=10)


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""{AFTER_ONE_LOAD}
SELECT year, country,
       (row_number() OVER (market ORDER BY net_sales DESC, product_id))::INT AS position,
       product_id, product_name, net_sales, quantity,
       net_sales::DOUBLE / nullif(sum(net_sales) OVER market, 0)::DOUBLE AS share
FROM (SELECT year, country, product_id, product_name, coalesce(sum(line_total), 0) AS net_sales,
             coalesce(sum(quantity), 0)::BIGINT AS quantity
      FROM facts GROUP BY ALL)
WINDOW market AS (PARTITION BY year, country)
QUALIFY position <= 10"""


def customer_sales_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize lifetime orders and spending per customer, counting each order's total once."""
    return analysis.customer_summary(build_star_preview(spark, folder))


CUSTOMER_SALES_SUMMARY_SQL = f"""{AFTER_ONE_LOAD}
SELECT customer_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT product_id) AS product_count,
       min(order_day) AS first_order_date, max(order_day) AS last_order_date,
       coalesce(sum(total_amount) FILTER (place = 1), 0) AS total_sales,
       coalesce(sum(unit_price * quantity), 0) AS gross_sales,
       sum(discount * quantity)::DOUBLE / nullif(sum(quantity), 0)::DOUBLE AS avg_discount_per_unit
FROM src_customer
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY order_id) AS place FROM facts)
    USING (customer_id)
WHERE modified_date > '1900-01-01' GROUP BY customer_id"""


def weekly_orders_and_shipments(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the count and value of orders placed and orders shipped per calendar week."""
    return analysis.weekly_flow(build_star_preview(spark, folder))


WEEKLY_ORDERS_AND_SHIPMENTS_SQL = f"""{AFTER_ONE_LOAD}
SELECT year, week, coalesce(o.orders, 0) AS orders_placed, coalesce(o.amount, 0) AS amount_ordered,
       coalesce(s.orders, 0) AS orders_shipped, coalesce(s.amount, 0) AS amount_shipped
FROM (SELECT year, {week_of_year_sql("order_day")} AS week, count(DISTINCT order_id) AS orders,
             sum(line_total) AS amount FROM facts GROUP BY 1, 2) o
FULL JOIN (SELECT year(ship_day)::INT AS year, {week_of_year_sql("ship_day")} AS week,
                  count(DISTINCT order_id) AS orders, sum(line_total) AS amount
           FROM facts GROUP BY 1, 2) s USING (year, week)"""


def daily_open_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return a daily snapshot of orders placed but not yet shipped, per country."""
    return analysis.open_orders(build_star_preview(spark, folder, "country"))


DAILY_OPEN_ORDERS_SQL = f"""{AFTER_ONE_LOAD}
SELECT open_day::DATE AS snapshot_date, country, count(*) AS open_orders,
       coalesce(sum(total_amount), 0) AS open_amount
FROM (SELECT *, unnest(range(order_day, ship_day, INTERVAL 1 DAY)) AS open_day
      FROM (SELECT DISTINCT order_id, country, total_amount, order_day, ship_day FROM facts))
GROUP BY ALL"""


def restate_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Restate sales using current product versions, showing the original and current category."""
    store = create_loaded_store(ParquetSource(spark, folder))
    return analysis.restated_categories(StarSchema.stored(store.snapshot()))


RESTATE_CATEGORY_SALES_SQL = f"""{AFTER_TWO_LOADS}
SELECT year, f.category AS loaded_category, p.category AS current_category,
       f.category IS DISTINCT FROM p.category AS moved, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, coalesce(sum(line_total), 0) AS net_sales
FROM facts f JOIN open_products p USING (product_id) GROUP BY ALL"""

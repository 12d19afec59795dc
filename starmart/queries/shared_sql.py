"""Common table expressions (CTEs) shared by the SQL statements of several queries.

Each constant is an unterminated ``WITH`` clause: append a ``SELECT``, or a comma and more CTEs.
"""

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from starmart.functions.dates import MIN_TIMESTAMP
from starmart.queries.scenario import LAST_RUN, TWO_RUNS


def source_views_sql(any_time: bool = False, strict_nulls: bool = False) -> str:
    """Build the CTEs that prepare the source tables according to the given load rules."""

    def date_lookup_sql(timestamp: str) -> str:
        return f"({timestamp})::DATE" if any_time else timestamp

    def comparison_value_sql(column: str, default: str = "''") -> str:
        value = column if strict_nulls else f"coalesce({column}, {default})"
        return f"{value}::VARCHAR"

    return f"""
WITH headers AS (SELECT DISTINCT * FROM src_order_header),
lines AS (SELECT DISTINCT * FROM src_order_line),
office_links AS (
    SELECT * FROM src_customer_address WHERE lower(rtrim(address_type, ' ')) = 'main office'),
english_links AS (SELECT * FROM src_model_description WHERE lower(rtrim(culture, ' ')) = 'en'),
offices AS (
    SELECT customer_id, address_id, address_line1 AS office_address, city,
           state_province AS state, country_region AS country
    FROM (SELECT customer_id, min(address_id) AS address_id FROM office_links GROUP BY ALL)
    LEFT JOIN src_address USING (address_id)),
levels AS (
    SELECT c.category_id, c.name AS sub_category, p.name AS category
    FROM src_category c LEFT JOIN src_category p ON p.category_id = c.parent_category_id),
customer_states AS (
    SELECT *, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS name,
           row_number() OVER (PARTITION BY customer_id
                              ORDER BY modified_date NULLS FIRST, edit_id NULLS FIRST) AS age_rank
    FROM (FROM (SELECT DISTINCT * FROM customer_edits) UNION ALL BY NAME FROM src_customer)),
product_states AS (
    SELECT p.*, p.name AS product_name, m.name AS product_model, category, sub_category,
           description, standard_cost AS cost, list_price AS price,
           row_number() OVER (PARTITION BY product_id
                              ORDER BY modified_date NULLS FIRST, edit_id NULLS FIRST) AS age_rank,
           [{comparison_value_sql("p.name")}, {comparison_value_sql("list_price", "0")}, {comparison_value_sql("standard_cost", "0")},
            {comparison_value_sql("color")}, {comparison_value_sql("size")}, {comparison_value_sql("category")},
            {comparison_value_sql("sub_category")}] AS tracked,
           {comparison_value_sql("sell_end_date", "TIMESTAMP '1900-01-01'")} AS sale_end
    FROM (FROM (SELECT DISTINCT * FROM product_edits) UNION ALL BY NAME FROM src_product) p
    LEFT JOIN levels USING (category_id)
    LEFT JOIN src_model m USING (model_id)
    LEFT JOIN (SELECT model_id, min(description_id) AS description_id
               FROM english_links GROUP BY ALL) USING (model_id)
    LEFT JOIN src_description USING (description_id)),
products AS (SELECT * FROM product_states WHERE edit_id IS NULL),
calendar AS (
    SELECT unnest(generate_series(TIMESTAMP '2000-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY))
           AS midnight),
sales AS (
    SELECT l.order_id, line_id, batch_year, batch_month, order_date, ship_date,
           strftime(ordered.midnight, '%Y%m%d')::INT AS order_date_key,
           strftime(shipped.midnight, '%Y%m%d')::INT AS ship_date_key,
           ordered.midnight::DATE AS order_day, shipped.midnight::DATE AS ship_day,
           year(order_date)::INT AS year, month(order_date)::INT AS month,
           sub_total, freight, tax_amt AS tax, total_due AS total_amount, customer_id, product_id,
           unit_price, order_qty, trunc(order_qty)::BIGINT AS quantity,
           unit_price_discount AS discount, line_total, h.order_id IS NOT NULL AS has_header,
           l.modified_date AS line_stamp, h.modified_date AS header_stamp
    FROM lines l
    LEFT JOIN headers h ON h.order_id = l.order_id
    LEFT JOIN calendar ordered ON ordered.midnight = {date_lookup_sql("order_date")}
    LEFT JOIN calendar shipped ON shipped.midnight = {date_lookup_sql("coalesce(ship_date, order_date)")})
"""


SOURCE_VIEWS = source_views_sql()

# CTEs without the leading ``WITH``: all versions of each header and line, and the latest of each.
ORDER_STATES = ", ".join(f"""
{entity}_states AS (
    SELECT *, is_deleted IS NOT true AS live,
           row_number() OVER (PARTITION BY {key}
                              ORDER BY modified_date NULLS FIRST, edit_id NULLS FIRST) AS age_rank
    FROM (FROM order_{entity}_edits UNION BY NAME FROM src_order_{entity})),
current_{entity}s AS (FROM {entity}_states QUALIFY age_rank = max(age_rank) OVER (PARTITION BY {key}))
""" for entity, key in (("header", "order_id"), ("line", "line_id")))

FACT_COLUMNS = """order_id, line_id, batch_year, batch_month, order_date_key, ship_date_key,
    sub_total, freight, tax, total_amount, customer_id, product_id, unit_price, quantity, discount,
    line_total"""

_FIRST_FAILED_LOOKUP = """CASE WHEN c.customer_id IS NULL THEN 'customer'
                WHEN p.product_id IS NULL THEN 'product'
                WHEN order_date_key IS NULL THEN 'order_date'
                WHEN ship_date_key IS NULL THEN 'ship_date' END AS error_description"""

_FACTS_AND_REJECTS = """
facts AS (
    SELECT candidates.*, country FROM candidates LEFT JOIN offices USING (customer_id)
    WHERE error_description IS NULL),
rejects AS (SELECT * FROM candidates WHERE error_description IS NOT NULL)
"""

AFTER_ONE_LOAD = f"""{SOURCE_VIEWS},
candidates AS (
    SELECT s.*, c.name AS customer_name, product_name, category, sub_category, {_FIRST_FAILED_LOOKUP}
    FROM sales s
    LEFT JOIN (FROM customer_states WHERE edit_id IS NULL AND modified_date > '{MIN_TIMESTAMP}') c
        ON c.customer_id = s.customer_id
    LEFT JOIN (FROM products WHERE modified_date > '{MIN_TIMESTAMP}') p ON p.product_id = s.product_id
    WHERE line_stamp > '{MIN_TIMESTAMP}' AND header_stamp > '{MIN_TIMESTAMP}'
      AND order_date > '{MIN_TIMESTAMP}' AND order_date <= '{LAST_RUN}'),
{_FACTS_AND_REJECTS}"""


def warehouse_after_loads_sql(
    job_times: Sequence[datetime], views: str = SOURCE_VIEWS
) -> str:
    """Build CTEs for the warehouse after loads that each read the source as of their job time."""
    windows = enumerate(pairwise([MIN_TIMESTAMP, *job_times]), start=1)
    runs = ", ".join(
        f"({n}, TIMESTAMP '{start}', TIMESTAMP '{end}')" for n, (start, end) in windows
    )
    return f"""{views},
runs(run, last_job_time, job_time) AS (VALUES {runs}),
staged_customers AS (
    SELECT * FROM customer_states
    JOIN runs ON modified_date > last_job_time AND modified_date <= job_time),
dim_customer AS (
    SELECT *, row_number() OVER (ORDER BY first_run, customer_id) AS customer_key
    FROM (SELECT *, min(run) OVER (PARTITION BY customer_id) AS first_run FROM staged_customers
          QUALIFY age_rank = max(age_rank) OVER (PARTITION BY customer_id))),
staged_products AS (
    SELECT *, tracked IS DISTINCT FROM lag(tracked) OVER earlier AS starts,
           sale_end IS DISTINCT FROM lag(sale_end) OVER earlier AS sale_end_moves
    FROM (SELECT * FROM product_states
          JOIN runs ON modified_date > last_job_time AND modified_date <= job_time
          QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id, run))
    WINDOW earlier AS (PARTITION BY product_id ORDER BY run)),
last_overwrites AS (
    SELECT * FROM staged_products WHERE sale_end_moves AND NOT starts
    QUALIFY run = max(run) OVER (PARTITION BY product_id)),
dim_product AS (
    SELECT v.* REPLACE (if(o.run > v.run, o.sell_end_date, v.sell_end_date) AS sell_end_date),
           row_number() OVER (ORDER BY v.run, v.product_id) AS product_key,
           v.job_time AS effective_start,
           lead(v.job_time) OVER (PARTITION BY v.product_id ORDER BY v.run) AS effective_end
    FROM staged_products v LEFT JOIN last_overwrites o ON o.product_id = v.product_id
    WHERE v.starts),
open_products AS (SELECT * FROM dim_product WHERE effective_end IS NULL),
staged_lines AS (
    SELECT *, coalesce(header_stamp > last_job_time AND header_stamp <= job_time, false) AS paired,
           coalesce(order_date > last_job_time AND order_date <= job_time, false) AS due
    FROM sales JOIN runs ON line_stamp > last_job_time AND line_stamp <= job_time),
candidates AS (
    SELECT s.*, company_name, effective_start AS version_start, price, category, {_FIRST_FAILED_LOOKUP}
    FROM staged_lines s
    LEFT JOIN dim_customer c ON c.customer_id = s.customer_id AND first_run <= s.run
    LEFT JOIN dim_product p ON p.product_id = s.product_id AND effective_start <= s.job_time
        AND s.job_time < coalesce(effective_end, TIMESTAMP '9999-01-01')
    WHERE paired AND due),
{_FACTS_AND_REJECTS}"""


AFTER_TWO_LOADS = warehouse_after_loads_sql(TWO_RUNS)

BATCH_MONTH_END = """CASE WHEN batch_month BETWEEN 1 AND 12 AND batch_year BETWEEN 1 AND 9999
    THEN last_day(make_date(batch_year, batch_month, 1)) END"""


def week_of_year_sql(date_expr: str) -> str:
    """Build SQL for the week number: 1 plus the count of Sundays after 1 January, up to the date."""
    return f"(strftime({date_expr}, '%U')::INT + (dayofweek(date_trunc('year', {date_expr})) <> 0)::INT)"


def monthly_report_sql(relation: str) -> str:
    """Build the monthly sales report query over a relation with the columns of ``facts``."""
    return f"""
SELECT year, month, country, category, count(*) AS order_count, sum(total) AS total_sales,
       round(sum(gross), 4)::DECIMAL(38, 4) AS gross_sales,
       sum(discounts)::DOUBLE / nullif(sum(units), 0)::DOUBLE AS avg_discount_per_unit,
       (sum(days) // count(days))::INT AS avg_days_to_ship,
       sum(order_tax)::DOUBLE / nullif(sum(total), 0)::DOUBLE AS tax_ratio,
       sum(order_freight)::DOUBLE / nullif(sum(total), 0)::DOUBLE AS freight_ratio
FROM (SELECT order_id, year, month, country, category, max(total_amount) AS total,
             sum(unit_price * quantity) AS gross, sum(discount * quantity) AS discounts,
             sum(quantity) AS units, max(date_diff('day', {BATCH_MONTH_END}, ship_day)) AS days
      FROM {relation} GROUP BY order_id, year, month, country, category)
JOIN (SELECT order_id, max(tax) AS order_tax, max(freight) AS order_freight
      FROM {relation} GROUP BY order_id) USING (order_id)
GROUP BY year, month, country, category
ORDER BY year NULLS FIRST, month NULLS FIRST, country NULLS FIRST, category NULLS FIRST"""

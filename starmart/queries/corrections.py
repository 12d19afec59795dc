"""Order edits and deletions, reconciled against a loaded warehouse and past period closes."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import order_changes
from starmart.plans.star import StarSchema
from starmart.queries.scenario import LAST_RUN, YEARLY_RUNS, create_loaded_store
from starmart.queries.shared_sql import AFTER_TWO_LOADS, FACT_COLUMNS, ORDER_STATES
from starmart.sources.source import ParquetSource

_CURRENT_SALES = f"""{AFTER_TWO_LOADS}, {ORDER_STATES},
current_sales AS (
    SELECT l.order_id, line_id, batch_year, batch_month, order_date,
           strftime(ordered.midnight, '%Y%m%d')::INT AS order_date_key,
           strftime(shipped.midnight, '%Y%m%d')::INT AS ship_date_key,
           sub_total, freight, tax_amt AS tax, total_due AS total_amount, customer_id, product_id,
           unit_price, trunc(order_qty)::BIGINT AS quantity, unit_price_discount AS discount,
           line_total, l.live AS line_live, h.live AS header_live
    FROM current_lines l
    LEFT JOIN current_headers h ON h.order_id = l.order_id
    LEFT JOIN calendar ordered ON ordered.midnight = order_date
    LEFT JOIN calendar shipped ON shipped.midnight = coalesce(ship_date, order_date))
"""


def _columns_differ_sql(columns: str) -> str:
    """Build a SQL predicate: fact ``f`` and current row ``c`` differ in any of ``columns``."""
    names = columns.replace(",", " ").split()
    return " OR ".join(f"f.{name} IS DISTINCT FROM c.{name}" for name in names)


def find_stale_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Return loaded facts whose line or header was edited or deleted, with the years to correct."""
    source = ParquetSource(spark, folder)
    return order_changes.stale_facts(
        source, StarSchema.stored(create_loaded_store(source).snapshot())
    )


FIND_STALE_FACTS_SQL = f"""{_CURRENT_SALES}
SELECT f.line_id, f.order_id,
    CASE WHEN line_live IS NOT true THEN 'line_deleted'
         WHEN header_live IS NOT true THEN 'header_missing'
         WHEN {_columns_differ_sql("order_id, product_id, unit_price, quantity, discount, line_total")}
              THEN 'line_changed'
         WHEN {_columns_differ_sql(FACT_COLUMNS)} THEN 'header_changed' END AS reason,
    f.batch_year, if(line_live AND header_live, c.batch_year, NULL) AS current_batch_year,
    f.line_total, if(line_live AND header_live, c.line_total, NULL) AS current_line_total
FROM facts f LEFT JOIN current_sales c ON c.line_id = f.line_id WHERE reason IS NOT NULL"""


def apply_order_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Apply order edits to the stored facts and return each fact with the action taken."""
    source = ParquetSource(spark, folder)
    store = create_loaded_store(source)
    changes = order_changes.apply_order_edits(source, store)
    star = StarSchema.stored(store.snapshot())
    facts_with_actions = order_changes.with_actions(star.facts, changes)
    return star.narrowed_to(facts_with_actions).facts_with_ids(
        "action", version_start="effective_start"
    )


APPLY_ORDER_CHANGES_SQL = f"""{_CURRENT_SALES},
affected AS (
    FROM current_sales WHERE line_id IN (SELECT line_id FROM order_line_edits)
                          OR order_id IN (SELECT order_id FROM order_header_edits)),
corrected AS (
    SELECT affected.*, effective_start AS open_start
    FROM affected JOIN open_products USING (product_id) JOIN dim_customer USING (customer_id)
    WHERE line_live AND header_live AND order_date <= '{LAST_RUN}'
      AND order_date_key IS NOT NULL AND ship_date_key IS NOT NULL)
SELECT {FACT_COLUMNS}, version_start, action FROM (
    SELECT c.*, if(f.product_id = c.product_id, f.version_start, open_start) AS version_start,
           CASE WHEN f.line_id IS NULL THEN 'inserted' WHEN {_columns_differ_sql(FACT_COLUMNS)} THEN 'updated'
                ELSE 'kept' END AS action
    FROM corrected c LEFT JOIN facts f ON f.line_id = c.line_id)
UNION ALL
SELECT {FACT_COLUMNS}, version_start,
       if(line_id IN (SELECT line_id FROM affected), 'deleted', 'kept')
FROM facts ANTI JOIN corrected USING (line_id)"""


def roll_forward_booked_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return added, removed and corrected sales per booking month at five year-end closes."""
    return order_changes.roll_forward(ParquetSource(spark, folder), YEARLY_RUNS)


ROLL_FORWARD_BOOKED_SALES_SQL = f"""WITH {ORDER_STATES},
closes(closed_at) AS (VALUES {", ".join(f"(TIMESTAMP '{close_time}')" for close_time in YEARLY_RUNS)}),
booked AS (
    SELECT closed_at, line_id, batch_year, batch_month, coalesce(line_total, 0) AS amount
    FROM (FROM line_states JOIN closes ON modified_date <= closed_at
          QUALIFY age_rank = max(age_rank) OVER (PARTITION BY line_id, closed_at)) l
    JOIN (FROM header_states JOIN closes ON modified_date <= closed_at
          QUALIFY age_rank = max(age_rank) OVER (PARTITION BY order_id, closed_at)) h
        USING (order_id, closed_at)
    WHERE l.live AND h.live),
movements AS (
    SELECT closed_at, line_id, batch_year, batch_month, max(was) AS was, max(amount) AS amount
    FROM (FROM booked UNION ALL BY NAME
          SELECT closed_at + INTERVAL 1 YEAR AS closed_at, line_id, batch_year, batch_month,
                 amount AS was
          FROM booked WHERE booked.closed_at < '{LAST_RUN}')
    GROUP BY ALL)
SELECT closed_at, batch_year, batch_month, count(amount) AS line_count,
       coalesce(sum(was), 0) AS opening, coalesce(sum(amount) FILTER (was IS NULL), 0) AS added,
       coalesce(sum(was) FILTER (amount IS NULL), 0) AS removed,
       coalesce(sum(amount - was), 0) AS corrected, coalesce(sum(amount), 0) AS closing
FROM movements GROUP BY ALL"""

"""Backfill, replay and reload queries, run after an initial and an incremental load."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import repairs
from starmart.plans.star import StarSchema
from starmart.queries.scenario import FIRST_RUN, LAST_RUN, create_loaded_store
from starmart.queries.shared_sql import AFTER_TWO_LOADS, FACT_COLUMNS
from starmart.sources.source import ParquetSource

_LOADABLE_NOW = f"""{AFTER_TWO_LOADS},
loadable AS (
    SELECT sales.*, effective_start AS version_start
    FROM sales JOIN open_products USING (product_id) JOIN dim_customer USING (customer_id)
    WHERE order_date <= '{LAST_RUN}' AND order_date_key IS NOT NULL AND ship_date_key IS NOT NULL)
"""


def backfill_late_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the lines skipped by incremental loads and return the inserted facts."""
    source = ParquetSource(spark, folder)
    store = create_loaded_store(source)
    backfilled_facts = repairs.backfill(source, store).facts
    star = StarSchema.stored(store.snapshot()).narrowed_to(backfilled_facts)
    return star.facts_with_ids(version_start="effective_start")


BACKFILL_LATE_ORDERS_SQL = f"""{_LOADABLE_NOW}
SELECT {FACT_COLUMNS}, version_start FROM loadable ANTI JOIN candidates USING (line_id)"""


def replay_rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Retry rejected rows against late-arriving dimension members and return each outcome."""
    source = ParquetSource(spark, folder)
    return repairs.replay_rejects(source, create_loaded_store(source))


REPLAY_REJECTED_ROWS_SQL = f"""{AFTER_TWO_LOADS}
SELECT line_id, order_id, error_description AS first_error,
       CASE WHEN c.customer_id IS NULL THEN 'customer' WHEN p.product_id IS NULL THEN 'product'
            WHEN year NOT BETWEEN 2000 AND 2030 THEN 'order_date'
            WHEN year(ship_date) NOT BETWEEN 2000 AND 2030 THEN 'ship_date' END AS remaining_error,
       remaining_error IS NULL AS recovered,
       if(recovered, strftime(order_date, '%Y%m%d')::INT, NULL) AS order_date_key,
       if(recovered, strftime(coalesce(ship_date, order_date), '%Y%m%d')::INT, NULL)
           AS ship_date_key
FROM rejects r
LEFT JOIN dim_customer c ON c.customer_id = r.customer_id
LEFT JOIN open_products p ON p.product_id = r.product_id"""


def reload_batch_year(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the batch year in which the first load ran; compare every year before and after."""
    source = ParquetSource(spark, folder)
    store = create_loaded_store(source)
    snapshot_before = store.snapshot()
    repairs.reload_year(source, store, FIRST_RUN.year)
    return repairs.compare_years(snapshot_before, store.snapshot())


RELOAD_BATCH_YEAR_SQL = f"""{_LOADABLE_NOW}
SELECT batch_year, count(*) FILTER (was_stored) AS facts_before,
       count(*) FILTER (is_stored) AS facts_after,
       coalesce(sum(line_total) FILTER (was_stored), 0) AS amount_before,
       coalesce(sum(line_total) FILTER (is_stored), 0) AS amount_after
FROM (SELECT batch_year, line_total, true AS was_stored,
             batch_year IS DISTINCT FROM 2022 AS is_stored FROM facts
      UNION ALL SELECT batch_year, line_total, false, true FROM loadable WHERE batch_year = 2022)
GROUP BY batch_year"""

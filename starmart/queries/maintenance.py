"""Bulk updates and inserts, each applied to a stored copy of a source table."""

from dataclasses import asdict
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.joins import union_all
from starmart.plans import maintenance
from starmart.plans.orders import deduplicate_orders, order_lines
from starmart.queries.scenario import FIRST_RUN, create_store
from starmart.queries.shared_sql import SOURCE_VIEWS
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource, Source
from starmart.sources.store import TableStore
from starmart.tables import Table

# The price multiplier, and the modified_date that each bulk update sets on the rows it changes.
PRICE_RISE = Decimal("1.10")
REPRICED_AT = datetime(2023, 3, 1)
TOUCHED_AT = datetime(2023, 4, 10)
RETIRED_AT = datetime(2024, 6, 30)


def apply_product_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all product edits and return the resulting product table."""
    source = ParquetSource(spark, folder)
    store = _copy_to_new_store(source, src.PRODUCT)
    return maintenance.merge_product_edits(store, source.read(src.PRODUCT_EDITS))


APPLY_PRODUCT_EDITS_SQL = f"""{SOURCE_VIEWS}
SELECT {", ".join(src.PRODUCT.columns)},
       CASE WHEN product_id NOT IN (SELECT product_id FROM src_product) THEN 'inserted'
            WHEN edit_id IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM product_states QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id)"""


def reprice_products(spark: SparkSession, folder: str) -> DataFrame:
    """Raise the cost and price of all active products by 10% and return the product table."""
    store = _copy_to_new_store(ParquetSource(spark, folder), src.PRODUCT)
    return maintenance.reprice(store, PRICE_RISE, REPRICED_AT)


REPRICE_PRODUCTS_SQL = f"""
SELECT * REPLACE (round(standard_cost * 1.10, 4)::DECIMAL(19, 4) AS standard_cost,
                  round(list_price * 1.10, 4)::DECIMAL(19, 4) AS list_price,
                  TIMESTAMP '{REPRICED_AT}' AS modified_date), true AS updated
FROM src_product WHERE sell_end_date IS NULL
UNION ALL SELECT *, false FROM src_product WHERE sell_end_date IS NOT NULL"""


def end_product_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Retire products not ordered since mid-2024 and return every product's sell end date."""
    source = ParquetSource(spark, folder)
    products = maintenance.retire_unsold_products(
        source, _copy_to_new_store(source, src.PRODUCT), RETIRED_AT
    )
    return products.select("product_id", "sell_end_date", "modified_date", "updated")


END_PRODUCT_SALES_SQL = f"""{SOURCE_VIEWS}
SELECT product_id, if(updated, TIMESTAMP '{RETIRED_AT}', sell_end_date) AS sell_end_date,
       if(updated, TIMESTAMP '{RETIRED_AT}', modified_date) AS modified_date, updated
FROM (SELECT *, sell_end_date IS NULL AND coalesce(sell_start_date < '{RETIRED_AT}', false)
                AND NOT EXISTS (FROM sales WHERE product_id = p.product_id
                                AND order_date >= '{RETIRED_AT}') AS updated
      FROM src_product p)"""


def touch_customers_with_changed_office(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's modified date after bumping it where only their office changed."""
    source = ParquetSource(spark, folder)
    store = _copy_to_new_store(source, src.CUSTOMER)
    customers = maintenance.touch_customers_with_address_changes(
        source, store, FIRST_RUN, TOUCHED_AT
    )
    return customers.select("customer_id", "modified_date", "touched")


TOUCH_CUSTOMERS_WITH_CHANGED_OFFICE_SQL = f"""{SOURCE_VIEWS},
moved AS (
    SELECT customer_id FROM offices JOIN office_links l USING (customer_id, address_id)
    LEFT JOIN src_address a USING (address_id)
    WHERE l.modified_date > '{FIRST_RUN}' OR a.modified_date > '{FIRST_RUN}')
SELECT customer_id, if(touched, TIMESTAMP '{TOUCHED_AT}', modified_date) AS modified_date, touched
FROM (SELECT *, customer_id IN (FROM moved) AND coalesce(modified_date <= '{FIRST_RUN}', true)
                AS touched FROM src_customer)"""


def insert_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Insert customers found only in the edits and return the table without password columns."""
    source = ParquetSource(spark, folder)
    store = _copy_to_new_store(source, src.CUSTOMER)
    customers = maintenance.insert_customers(store, source.read(src.CUSTOMER_EDITS))
    return customers.drop("password_hash", "password_salt")


INSERT_NEW_CUSTOMERS_SQL = f"""{SOURCE_VIEWS}
SELECT customer_id, {", ".join(src.CUSTOMER_TEXTS)}, modified_date, edit_id IS NOT NULL AS inserted
FROM customer_states
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY inserted, age_rank DESC) = 1"""


def append_checked_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Attempt three constraint-checked appends: raw lines, valid lines, then valid lines again."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    raw_lines = source.read(src.ORDER_LINE)
    products = source.read(src.PRODUCT).select("product_id")
    orders = deduplicate_orders(source.read(src.ORDER_HEADER))
    valid_lines = materialize(order_lines(raw_lines, products=products, orders=orders))
    constraints = maintenance.build_order_line_constraints(source)

    def try_append(attempt: int, batch: DataFrame) -> DataFrame:
        violations = maintenance.append_if_valid(
            store, src.ORDER_LINE, batch, constraints
        )
        return store.read(src.ORDER_LINE).select(
            F.lit(attempt).alias("attempt"),
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in asdict(violations).items()
            ),
            F.lit(not violations).alias("accepted"),
            F.count("*").alias("rows_stored"),
        )

    return union_all(
        [
            try_append(1, raw_lines),
            try_append(2, valid_lines),
            try_append(3, valid_lines),
        ]
    )


APPEND_CHECKED_BATCHES_SQL = """
WITH judged AS (
    SELECT line_id, order_id IS NULL OR product_id IS NULL AS has_null,
           count(*) OVER (PARTITION BY line_id) > 1 AS repeats,
           order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM src_order_header)
           OR product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_product)
               AS dangles
    FROM src_order_line),
counts AS (
    SELECT count(*) AS offered, count(*) FILTER (has_null) AS incomplete,
           count(*) FILTER (repeats) AS repeated, count(*) FILTER (dangles) AS dangling,
           count(DISTINCT line_id) FILTER (NOT has_null AND NOT dangles) AS valid,
           incomplete + repeated + dangling = 0 AS clean
    FROM judged)
SELECT 1 AS attempt, offered AS rows_offered, incomplete AS null_rows, repeated AS duplicate_rows,
       dangling AS dangling_rows, clean AS accepted, if(clean, offered, 0) AS rows_stored
FROM counts
UNION ALL SELECT 2, valid, 0, if(clean, valid, 0), 0, NOT clean OR valid = 0, valid FROM counts
UNION ALL SELECT 3, valid, 0, valid, 0, valid = 0, valid FROM counts"""


def _copy_to_new_store(source: Source, table: Table) -> TableStore:
    store = create_store(source.spark)
    maintenance.copy_table(source, store, table)
    return store

"""Queries that maintain the customer and product dimensions and inspect their change history."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import MIN_TIMESTAMP, timestamp_ntz_literal
from starmart.operators.dimensions import assign_new_member_keys
from starmart.plans import customers, product_history, products, staging
from starmart.plans.model import (
    CUSTOMERS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    PRODUCT_ATTRIBUTES,
)
from starmart.queries.scenario import (
    FIRST_RUN,
    LAST_RUN,
    THREE_RUNS,
    TWO_RUNS,
    create_store,
)
from starmart.queries.shared_sql import (
    AFTER_TWO_LOADS,
    SOURCE_VIEWS,
    warehouse_after_loads_sql,
)
from starmart.scratch import scratch_scope
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource, SourceAsOf

_CATALOG_COLUMNS = """product_id, product_number, product_name, product_model, category,
    sub_category, description, sell_start_date, sell_end_date, size, color,
    weight::DECIMAL(18, 4) AS weight, cost, price"""


def load_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 1 customer dimension after two runs, with stable surrogate keys."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    for watermark, job_time in pairwise([MIN_TIMESTAMP, *TWO_RUNS]):
        extracts = staging.extract(
            SourceAsOf(source, job_time), staging.CUSTOMER_FEEDS, watermark
        )
        with scratch_scope(), store.transaction() as txn:
            customers.merge_customers(
                txn, customers.flatten_changed_customers(*extracts)
            )
    return store.read(DIM_CUSTOMER).drop(*src.EDIT_ORDER)


LOAD_DIM_CUSTOMER_SQL = f"""{AFTER_TWO_LOADS}
SELECT customer_key, customer_id, company_name, name, title, phone, email_address AS email,
       office_address, city, state, country
FROM dim_customer LEFT JOIN offices USING (customer_id)"""


def load_dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 product dimension after three runs, with one row per version."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    for watermark, job_time in pairwise([MIN_TIMESTAMP, *THREE_RUNS]):
        extracts = staging.extract(
            SourceAsOf(source, job_time), staging.PRODUCT_FEEDS, watermark
        )
        with scratch_scope(), store.transaction() as txn:
            products.merge_products(
                txn, products.flatten_changed_products(*extracts), job_time
            )
    return store.read(DIM_PRODUCT)


LOAD_DIM_PRODUCT_SQL = f"""{warehouse_after_loads_sql(THREE_RUNS)}
SELECT product_key, {_CATALOG_COLUMNS}, effective_start, effective_end FROM dim_product"""


def flatten_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product with its model, category, parent category and English description."""
    source = ParquetSource(spark, folder)
    tables = [source.read(feed.origin) for feed in staging.PRODUCT_FEEDS]
    return products.flatten_products(*tables).drop("modified_date")


FLATTEN_PRODUCT_CATALOG_SQL = f"{SOURCE_VIEWS} SELECT {_CATALOG_COLUMNS} FROM products"


def localize_product_descriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Return product descriptions in every language, to check coverage before choosing one."""
    return products.get_descriptions_by_language(ParquetSource(spark, folder))


LOCALIZE_PRODUCT_DESCRIPTIONS_SQL = """
WITH texts AS (
    SELECT model_id, lower(rtrim(culture, ' ')) AS language,
           count(DISTINCT description_id) AS links, min(description_id) AS description_id
    FROM src_model_description WHERE culture IS NOT NULL GROUP BY ALL)
SELECT product_id, language, coalesce(links, 0) AS candidates, description_id, description
FROM (SELECT *, unnest((SELECT list(DISTINCT language) FROM texts)) AS language FROM src_product)
LEFT JOIN texts USING (model_id, language)
LEFT JOIN src_description USING (description_id)"""


def classify_product_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the merge action for each product's latest edit under both null-handling modes."""
    return product_history.classify_pending_changes(ParquetSource(spark, folder))


CLASSIFY_PRODUCT_CHANGES_SQL = f"""{SOURCE_VIEWS}
SELECT e.product_id, e.edit_id,
    CASE WHEN p.product_id IS NULL THEN 'insert' WHEN e.tracked <> p.tracked THEN 'new_version'
         WHEN e.sale_end <> p.sale_end THEN 'overwrite' ELSE 'unchanged' END AS action,
    CASE WHEN p.product_id IS NULL THEN 'insert'
         WHEN (e.name, e.price, e.cost, e.color, e.size, e.category, e.sub_category)
              IS DISTINCT FROM
              (p.name, p.price, p.cost, p.color, p.size, p.category, p.sub_category)
              THEN 'new_version'
         WHEN e.sell_end_date IS DISTINCT FROM p.sell_end_date THEN 'overwrite'
         ELSE 'unchanged' END AS strict_action
FROM (FROM product_states WHERE edit_id IS NOT NULL
      QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id)) e
LEFT JOIN products p ON p.product_id = e.product_id"""


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gapless keys in two batches: customers present at the first load, then the rest."""
    states = ParquetSource(spark, folder).states(src.CUSTOMER)
    batches = [
        states.filter(F.col("modified_date") <= timestamp_ntz_literal(FIRST_RUN)),
        states,
    ]
    keys = states.selectExpr("customer_id", "0L AS customer_key", "0 AS batch").limit(0)
    for batch_number, batch in enumerate(batches, start=1):
        incoming_ids = (
            batch.select("customer_id")
            .distinct()
            .withColumn("batch", F.lit(batch_number))
        )
        keys = keys.unionByName(assign_new_member_keys(keys, incoming_ids, CUSTOMERS))
    return keys


ASSIGN_SURROGATE_KEYS_SQL = f"""{SOURCE_VIEWS}
SELECT customer_id, row_number() OVER (ORDER BY batch, customer_id) AS customer_key, batch
FROM (SELECT customer_id, if(min(modified_date) <= '{FIRST_RUN}', 1, 2) AS batch
      FROM customer_states GROUP BY customer_id)"""


def rebuild_product_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all product versions from the edit history, each effective from its modified date."""
    return product_history.build_version_history(ParquetSource(spark, folder))


DATED_PRODUCT_STATES = f"""{SOURCE_VIEWS},
dated_states AS (
    FROM product_states WHERE modified_date IS NOT NULL
    QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id, modified_date))
"""

REBUILD_PRODUCT_HISTORY_SQL = f"""{DATED_PRODUCT_STATES}
SELECT product_id, (row_number() OVER timeline)::INT AS version, modified_date AS effective_start,
       lead(modified_date) OVER timeline AS effective_end,
       product_name, price, cost, color, size, sub_category, category
FROM (FROM dated_states
      QUALIFY tracked IS DISTINCT FROM
              lag(tracked) OVER (PARTITION BY product_id ORDER BY age_rank))
WINDOW timeline AS (PARTITION BY product_id ORDER BY modified_date)"""


def find_product_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attributes in the loaded product dimension that are out of sync with the source."""
    versions = load_dim_product(spark, folder)
    return product_history.find_attribute_drift(
        ParquetSource(spark, folder), versions, LAST_RUN
    )


FIND_PRODUCT_DRIFT_SQL = f"""{warehouse_after_loads_sql(THREE_RUNS)},
latest AS (
    FROM product_states WHERE modified_date <= '{LAST_RUN}'
    QUALIFY age_rank = max(age_rank) OVER (PARTITION BY product_id))
""" + " UNION ALL ".join(
    f"""SELECT product_id, '{name}' AS attribute, effective_start AS version_start,
               l.modified_date AS source_modified
        FROM open_products o JOIN latest l USING (product_id)
        WHERE o.{name} IS DISTINCT FROM l.{name}""" for name in PRODUCT_ATTRIBUTES
)


def customer_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level log of the customer values that the SCD Type 1 dimension overwrites."""
    return customers.build_change_log(ParquetSource(spark, folder))


CUSTOMER_CHANGE_LOG_SQL = SOURCE_VIEWS + " UNION ALL ".join(
    f"""SELECT b.customer_id, b.edit_id, '{name}' AS attribute, b.modified_date AS changed_at,
               a.{name} AS old_value, b.{name} AS new_value
        FROM customer_states a
        JOIN customer_states b ON b.customer_id = a.customer_id AND b.age_rank = a.age_rank + 1
        WHERE a.{name} IS DISTINCT FROM b.{name}"""
    for name in src.CUSTOMER_TEXTS
)


def format_customer_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's full name, display name and short code."""
    return customers.name_texts(ParquetSource(spark, folder).read(src.CUSTOMER))


FORMAT_CUSTOMER_NAMES_SQL = """
SELECT customer_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
       concat_ws(' ', nullif(trim(title, ' '), ''), nullif(trim(first_name, ' '), ''),
                 nullif(trim(middle_name, ' '), ''), nullif(trim(last_name, ' '), ''),
                 nullif(trim(suffix, ' '), '')) AS display_name,
       right('0000' || customer_id, 4) AS short_code
FROM src_customer"""


def customers_with_office(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customers that have a main office at a known address."""
    return customers.get_customers_with_main_office(ParquetSource(spark, folder))


CUSTOMERS_WITH_OFFICE_SQL = f"""{SOURCE_VIEWS}
SELECT customer_id, company_name, email_address, phone FROM src_customer
WHERE customer_id IN (SELECT customer_id FROM office_links JOIN src_address USING (address_id))"""


def number_products_in_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the active products, numbered within each subcategory."""
    return products.number_active_products(ParquetSource(spark, folder))


NUMBER_PRODUCTS_IN_CATEGORY_SQL = """
SELECT product_id, category_id,
       row_number() OVER (PARTITION BY category_id ORDER BY product_id) AS position,
       count(*) OVER (PARTITION BY category_id) AS category_size, list_price
FROM src_product JOIN src_category USING (category_id)
WHERE sell_end_date IS NULL AND parent_category_id IS NOT NULL"""

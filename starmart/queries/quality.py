"""Data quality checks on the source tables."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import quality
from starmart.queries.scenario import FIRST_RUN, TWO_RUNS
from starmart.queries.shared_sql import AFTER_TWO_LOADS, SOURCE_VIEWS
from starmart.sources.source import ParquetSource


def check_schema_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Find source values that cannot be cast to the staging or warehouse types without loss."""
    return quality.misfit_values(ParquetSource(spark, folder))


def _length_violations_sql(table: str, relation: str = "", **max_lengths: int) -> str:
    return " UNION ".join(
        f"""SELECT '{table}', #1, '{column}', 'too_long', length({column})::INT
            FROM {relation or table} WHERE length({column}) > {max_length}"""
        for column, max_length in max_lengths.items()
    )


CHECK_SCHEMA_FIT_SQL = f"""
WITH names AS (
    SELECT customer_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name
    FROM src_customer)
SELECT 'src_order_line' AS source_table, line_id AS row_id, 'order_qty' AS column_name,
       'not_int' AS rule, NULL::INT AS actual_length
FROM src_order_line WHERE order_qty IS DISTINCT FROM try_cast(order_qty AS INT)
UNION {_length_violations_sql("src_customer", title=8, suffix=10, phone=25, company_name=128)}
UNION {_length_violations_sql("src_customer", first_name=50, middle_name=50, last_name=50, email_address=50)}
UNION {_length_violations_sql("src_customer", "names", full_name=50)}
UNION {_length_violations_sql("src_address", address_line1=60, city=30, state_province=50, country_region=50)}
UNION {_length_violations_sql("src_product", name=50, product_number=25, color=15, size=5)}
UNION {_length_violations_sql("src_description", description=400)}"""


def check_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys and nulls in required columns."""
    return quality.broken_keys(ParquetSource(spark, folder))


CHECK_KEYS_SQL = """
SELECT 'src_order_header' AS source_table, order_id AS row_id, 'order_id' AS column_name,
       'duplicate_key' AS rule, count(*) AS row_count
FROM src_order_header GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'src_order_line', line_id, 'line_id', 'duplicate_key', count(*)
FROM src_order_line GROUP BY line_id HAVING count(*) > 1
UNION ALL SELECT 'src_order_header', order_id, 'customer_id', 'null_value', count(*)
FROM src_order_header WHERE customer_id IS NULL GROUP BY order_id
UNION ALL SELECT 'src_order_line', line_id, 'order_id', 'null_value', count(*)
FROM src_order_line WHERE order_id IS NULL GROUP BY line_id
UNION ALL SELECT 'src_order_line', line_id, 'product_id', 'null_value', count(*)
FROM src_order_line WHERE product_id IS NULL GROUP BY line_id
UNION ALL SELECT 'src_product', product_id, 'sell_start_date', 'null_value', count(*)
FROM src_product WHERE sell_start_date IS NULL GROUP BY product_id"""


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the source tables that have no matching parent row."""
    return quality.broken_references(ParquetSource(spark, folder))


def _foreign_key_violations_sql(table: str, **parent_tables: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS source_table, '{column}' AS column_name, {column} AS missing_id,
                   count(*) AS row_count
            FROM {table} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT #1 FROM {parent_table})
            GROUP BY {column}"""
        for column, parent_table in parent_tables.items()
    )


CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    [
        _foreign_key_violations_sql(
            "src_order_line", order_id="src_order_header", product_id="src_product"
        ),
        _foreign_key_violations_sql("src_order_header", customer_id="src_customer"),
        _foreign_key_violations_sql(
            "src_customer_address", customer_id="src_customer", address_id="src_address"
        ),
        _foreign_key_violations_sql(
            "src_product", category_id="src_category", model_id="src_model"
        ),
        _foreign_key_violations_sql("src_category", parent_category_id="src_category"),
        _foreign_key_violations_sql(
            "src_model_description",
            model_id="src_model",
            description_id="src_description",
        ),
    ]
)


def find_ambiguous_lookups(spark: SparkSession, folder: str) -> DataFrame:
    """Find customers and products with zero or multiple office or description lookup matches."""
    return quality.ambiguous_lookups(ParquetSource(spark, folder))


FIND_AMBIGUOUS_LOOKUPS_SQL = f"""{SOURCE_VIEWS}
SELECT 'office' AS lookup, c.customer_id AS member_id,
       count(DISTINCT address_id) AS candidate_count, min(address_id) AS chosen_id,
       (SELECT count(*) FROM sales WHERE customer_id = c.customer_id) AS lines_affected
FROM src_customer c LEFT JOIN office_links USING (customer_id)
GROUP BY c.customer_id HAVING candidate_count <> 1
UNION ALL
SELECT 'description', product_id, count(DISTINCT description_id) AS texts, min(description_id),
       (SELECT count(*) FROM lines WHERE product_id = p.product_id)
FROM src_product p LEFT JOIN english_links USING (model_id)
GROUP BY product_id HAVING texts <> 1"""


def audit_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose booked line totals, subtotal or total do not reconcile."""
    return quality.unbalanced_orders(ParquetSource(spark, folder))


AUDIT_ORDER_TOTALS_SQL = f"""{SOURCE_VIEWS}
SELECT order_id, count(line_id) AS line_count,
       count(line_id) - count(*) FILTER (
           line_total = round(unit_price * (1 - unit_price_discount) * order_qty, 4)) AS bad_lines,
       sub_total - coalesce(sum(line_total), 0) AS sub_total_gap,
       total_due::DECIMAL(38, 4) - sub_total - tax_amt - freight AS total_gap
FROM headers LEFT JOIN lines USING (order_id)
GROUP BY order_id, sub_total, tax_amt, freight, total_due
HAVING bad_lines > 0 OR sub_total_gap IS DISTINCT FROM 0 OR total_gap IS DISTINCT FROM 0"""


def batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize changes since the first load, splitting row counts at that load's highest id."""
    return quality.compute_batch_sizes(ParquetSource(spark, folder), FIRST_RUN)


BATCH_SUMMARY_SQL = " UNION ALL ".join(
    f"""(WITH cutoff AS (
             SELECT coalesce(max(#1), 0) FROM {table} WHERE modified_date <= '{FIRST_RUN}')
         SELECT '{table}' AS source_table, (FROM cutoff) AS cutoff_id,
                count(*) FILTER (known) AS rows_up_to_cutoff,
                count(*) FILTER (NOT known) AS rows_above_cutoff,
                count(*) FILTER (known AND modified_date > '{FIRST_RUN}') AS changed_up_to_cutoff,
                coalesce(max(modified_date), TIMESTAMP '1900-01-01') AS latest_modified
         FROM (SELECT #1 <= (FROM cutoff) AS known, modified_date FROM {table}))"""
    for table in ("src_customer", "src_product", "src_order_header", "src_order_line")
)


def account_for_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each source line is loaded, rejected or skipped by the two loads, and why."""
    return quality.classify_line_load_outcomes(ParquetSource(spark, folder), TWO_RUNS)


ACCOUNT_FOR_ORDER_LINES_SQL = f"""{AFTER_TWO_LOADS}
SELECT line_id, l.order_id, s.run,
       CASE WHEN s.run IS NULL THEN 'not_staged' WHEN NOT s.has_header THEN 'no_header'
            WHEN NOT s.paired THEN 'header_not_staged'
            WHEN s.order_date IS NULL THEN 'no_order_date'
            WHEN s.order_date <= s.last_job_time THEN 'back_dated'
            WHEN s.order_date > s.job_time THEN 'future_dated'
            WHEN error_description IS NULL THEN 'loaded' ELSE 'rejected' END AS fate
FROM lines l LEFT JOIN staged_lines s USING (line_id) LEFT JOIN candidates USING (line_id)"""

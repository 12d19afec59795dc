"""End-to-end warehouse loads and their individual stages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import MIN_TIMESTAMP, timestamp_ntz_literal
from starmart.operators.joins import union_all
from starmart.plans import staging, verification, warehouse
from starmart.plans.facts import append_facts
from starmart.plans.load import LOAD_CONFIG_WITH_EDITS, LoadConfig, run_load, write_load
from starmart.plans.misfits import LimitViolationError, LimitViolations
from starmart.plans.model import REJECTS, RUN_LOG
from starmart.plans.star import StarSchema
from starmart.queries.scenario import (
    ALL_HISTORY,
    FIRST_RUN,
    LAST_RUN,
    TWO_RUNS,
    YEARLY_RUNS,
    create_loaded_store,
    create_store,
    create_store_with_dimensions,
)
from starmart.queries.shared_sql import (
    AFTER_ONE_LOAD,
    AFTER_TWO_LOADS,
    FACT_COLUMNS,
    warehouse_after_loads_sql,
    source_views_sql,
)
from starmart.sources.source import ParquetSource
from starmart.sources.store import Snapshot


def initial_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the star schema in one run and return each stored fact joined to its dimensions."""
    store = create_store(spark)
    run_load(ParquetSource(spark, folder), store, initial=True, job_time=LAST_RUN)
    details = StarSchema.stored(store.snapshot()).line_details()
    return details.select(
        "line_id",
        "order_id",
        "order_date",
        "ship_date",
        "customer_id",
        "customer_name",
        "country",
        "product_id",
        "product_name",
        "category",
        "sub_category",
        "version_start",
        "quantity",
        "line_total",
        "total_amount",
    )


INITIAL_LOAD_SQL = f"""{AFTER_ONE_LOAD}
SELECT line_id, order_id, order_day AS order_date, ship_day AS ship_date, customer_id,
       customer_name, country, product_id, product_name, category, sub_category,
       TIMESTAMP '{LAST_RUN}' AS version_start, quantity, line_total, total_amount
FROM facts"""


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial and an incremental load. Each fact keeps its load-time product version."""
    store = create_loaded_store(ParquetSource(spark, folder))
    details = StarSchema.stored(store.snapshot()).line_details()
    return details.select(
        "line_id",
        "order_id",
        "loaded_at",
        "order_date_key",
        "ship_date_key",
        "customer_id",
        "company_name",
        "country",
        "product_id",
        "version_start",
        "price",
        "category",
        "quantity",
        "line_total",
        "total_amount",
    )


INCREMENTAL_LOAD_SQL = f"""{AFTER_TWO_LOADS}
SELECT line_id, order_id, job_time AS loaded_at, order_date_key, ship_date_key, customer_id,
       company_name, country, product_id, version_start, price, category, quantity, line_total,
       total_amount
FROM facts"""


def restart_interrupted_load(spark: SparkSession, folder: str) -> DataFrame:
    """Interrupt a load before its watermark commit, rerun it twice and return the control totals.

    The totals match those of an uninterrupted load: no rows are lost or duplicated.
    """
    source = ParquetSource(spark, folder)
    store = create_loaded_store(source, [FIRST_RUN])
    # Dimensions, facts and rejects are written, but the run ends before its watermark is stored.
    write_load(store.transaction(), source, LAST_RUN, LOAD_CONFIG_WITH_EDITS)
    watermark_at_stop = warehouse.read_watermark(store.snapshot())
    run_load(source, store, LOAD_CONFIG_WITH_EDITS, job_time=LAST_RUN)
    run_load(source, store, LOAD_CONFIG_WITH_EDITS, job_time=LAST_RUN)
    snapshot = store.snapshot()
    return warehouse.compute_control_totals(snapshot).withColumns(
        {
            "watermark_at_stop": timestamp_ntz_literal(watermark_at_stop),
            "watermark": timestamp_ntz_literal(warehouse.read_watermark(snapshot)),
        }
    )


RESTART_INTERRUPTED_LOAD_SQL = f"""{AFTER_TWO_LOADS},
totals(table_name, row_count, distinct_ids, amount) AS (
    SELECT 'dim_customer', count(*), count(DISTINCT customer_id), NULL FROM dim_customer
    UNION ALL
    SELECT 'dim_product', count(*), count(DISTINCT product_id), sum(price) FROM dim_product
    UNION ALL SELECT 'fact_sales', count(*), count(DISTINCT line_id), sum(line_total) FROM facts
    UNION ALL SELECT 'rejects', count(*), count(DISTINCT line_id), NULL FROM rejects)
SELECT *, TIMESTAMP '{FIRST_RUN}' AS watermark_at_stop, TIMESTAMP '{LAST_RUN}' AS watermark
FROM totals"""


def scheduled_loads_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the run log of five yearly loads, with staged, skipped, loaded and rejected counts."""
    return create_loaded_store(ParquetSource(spark, folder), YEARLY_RUNS).read(RUN_LOG)


SCHEDULED_LOADS_RUN_LOG_SQL = f"""{warehouse_after_loads_sql(YEARLY_RUNS)}
SELECT job_time, run = 1 AS is_initial, last_job_time,
    (SELECT count(*) FROM staged_lines WHERE run = r.run) AS lines_staged,
    (SELECT count(*) FROM staged_lines WHERE run = r.run AND NOT paired) AS lines_without_header,
    (SELECT count(*) FROM staged_lines WHERE run = r.run AND paired AND NOT due)
        AS lines_outside_window,
    (SELECT count(*) FROM facts WHERE run = r.run) AS facts_added,
    (SELECT count(*) FROM rejects WHERE run = r.run) AS rejects_added,
    (SELECT count(*) FROM dim_customer WHERE first_run = r.run) AS customers_added,
    (SELECT count(*) FROM dim_product WHERE run = r.run) AS versions_added
FROM runs r"""


def guarded_load(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the warehouse after an initial load, a strict second load and a non-strict retry.

    All three accept dates with any time of day and distinguish null from blank product values.
    """
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    lenient_config = LoadConfig(edits=True, any_time=True, strict_nulls=True)
    runs = [
        (FIRST_RUN, lenient_config),
        (LAST_RUN, replace(lenient_config, strict=True)),
        (LAST_RUN, lenient_config),
    ]
    summaries = []
    for attempt, (job_time, config) in enumerate(runs, start=1):
        try:
            run_load(source, store, config, initial=attempt == 1, job_time=job_time)
            violations = LimitViolations({}, 0, 0)
        except LimitViolationError as error:
            violations = error.misfits
        counts = (
            violations.totals() if config.strict else dict.fromkeys(violations.totals())
        )
        summary = warehouse.get_table_sizes(store.snapshot()).select(
            F.lit(attempt).alias("attempt"),
            F.lit(not violations.by_rule()).alias("accepted"),
            *(
                F.lit(count).cast("bigint").alias(name)
                for name, count in counts.items()
            ),
            *("facts", "rejects", "customers", "product_versions", "watermark"),
        )
        summaries.append(summary)
    return union_all(summaries)


def _length_violation_count_sql(relation: str, **limits: int) -> str:
    counts = (
        f"count(*) FILTER (length({column}) > {limit})"
        for column, limit in limits.items()
    )
    return f"(SELECT {' + '.join(counts)} FROM {relation})"


_LONG_TEXTS = [
    _length_violation_count_sql(
        "src_address", address_line1=60, city=30, state_province=50, country_region=50
    ),
    _length_violation_count_sql("src_description", description=400),
    _length_violation_count_sql(
        "taken_customers",
        title=8,
        suffix=10,
        phone=25,
        company_name=128,
        email_address=50,
    ),
    _length_violation_count_sql(
        "taken_customers", first_name=50, middle_name=50, last_name=50, name=50
    ),
    _length_violation_count_sql(
        "staged_products WHERE run = 2", name=50, product_number=25, color=15, size=5
    ),
]
GUARDED_LOAD_SQL = f"""{warehouse_after_loads_sql(TWO_RUNS, source_views_sql(any_time=True, strict_nulls=True))},
taken_customers AS (
    FROM staged_customers WHERE run = 2
    QUALIFY age_rank = max(age_rank) OVER (PARTITION BY customer_id)),
misfits AS (
    SELECT 2 AS attempt, {" + ".join(_LONG_TEXTS)} AS long_texts,
        (SELECT count(*) FROM dim_product WHERE run = 2 AND sell_start_date IS NULL)
            AS missing_sell_starts,
        (SELECT count(*) FROM facts WHERE run = 2 AND quantity NOT BETWEEN -(2 ^ 31) AND 2 ^ 31 - 1)
            AS oversized_quantities),
attempts AS (
    SELECT *, coalesce(long_texts + missing_sell_starts + oversized_quantities, 0) = 0 AS accepted,
           if(attempt > 1 AND accepted, 2, 1) AS runs_done
    FROM (VALUES (1), (2), (3)) AS numbers(attempt) LEFT JOIN misfits USING (attempt))
SELECT attempt, accepted, long_texts, missing_sell_starts, oversized_quantities,
       (SELECT count(*) FROM facts WHERE run <= runs_done) AS facts,
       (SELECT count(*) FROM rejects WHERE run <= runs_done) AS rejects,
       (SELECT count(*) FROM dim_customer WHERE first_run <= runs_done) AS customers,
       (SELECT count(*) FROM dim_product WHERE run <= runs_done) AS product_versions,
       (SELECT job_time FROM runs WHERE run = runs_done) AS watermark
FROM attempts"""


def compact_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Run five loads and report the main tables' row and file counts before and after compaction."""
    store = create_loaded_store(ParquetSource(spark, folder), YEARLY_RUNS)
    snapshot_before = store.snapshot()
    warehouse.compact_tables(store)
    return warehouse.build_compaction_report(snapshot_before, store.snapshot())


def stage_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stage all feeds, restage them from a later watermark and summarize the staging tables."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    for watermark in (MIN_TIMESTAMP, FIRST_RUN):
        with store.transaction() as txn:
            staging.stage_feeds(txn, source, staging.ALL_FEEDS, watermark)
    return warehouse.summarize_staging_tables(store.snapshot())


STAGE_SOURCE_TABLES_SQL = " UNION ALL ".join(
    [
        f"""SELECT '{table}' AS source_table, 'incremental' AS extract_mode, count(*) AS row_count,
                   count(DISTINCT #1) AS distinct_ids, min(modified_date) AS min_modified,
                   max(modified_date) AS max_modified
            FROM {table} WHERE modified_date > '{FIRST_RUN}'"""
        for table in (
            "src_customer",
            "src_product",
            "src_order_header",
            "src_order_line",
        )
    ]
    + [
        f"SELECT '{table}', 'full', count(*), count(DISTINCT #1), NULL, NULL FROM {table}"
        for table in (
            "src_address",
            "src_customer_address",
            "src_category",
            "src_model",
            "src_model_description",
            "src_description",
        )
    ]
)


def load_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts and return them with their surrogate keys resolved to source IDs."""
    return StarSchema.stored(_build_fact_load_snapshot(spark, folder)).facts_with_ids()


LOAD_FACT_SALES_SQL = f"{AFTER_ONE_LOAD} SELECT {FACT_COLUMNS} FROM facts"


def quarantine_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Load the facts and return the rejected lines, each with its first failed lookup."""
    return _build_fact_load_snapshot(spark, folder).read(REJECTS)


QUARANTINE_FACT_ROWS_SQL = f"""{AFTER_ONE_LOAD}
SELECT order_id, line_id, customer_id, product_id, order_date, ship_date, error_description,
       TIMESTAMP '{LAST_RUN}' AS error_timestamp
FROM rejects"""


def reset_and_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Return table sizes after a load, after each of the three resets and after a reload."""
    source = ParquetSource(spark, folder)
    store = create_store(spark)
    run_load(source, store, initial=True, job_time=LAST_RUN)
    snapshots = [store.snapshot()]
    for scope in warehouse.ResetScope:
        warehouse.reset(store, scope)
        snapshots.append(store.snapshot())
    run_load(source, store, job_time=LAST_RUN)
    snapshots.append(store.snapshot())
    return union_all(
        warehouse.get_table_sizes(snapshot).select(F.lit(step).alias("step"), "*")
        for step, snapshot in enumerate(snapshots, start=1)
    )


RESET_AND_RELOAD_SQL = f"""{AFTER_ONE_LOAD}
SELECT step,
    staged * (SELECT count(*) FROM src_order_line WHERE modified_date > '{MIN_TIMESTAMP}')
        AS staged_lines,
    loaded * (SELECT count(*) FROM facts) AS facts,
    loaded * (SELECT count(*) FROM src_customer WHERE modified_date > '{MIN_TIMESTAMP}') AS customers,
    loaded * (SELECT count(*) FROM src_product WHERE modified_date > '{MIN_TIMESTAMP}')
        AS product_versions,
    loads * (SELECT count(*) FROM rejects) AS rejects,
    (SELECT count(*) FROM calendar) AS calendar_days,
    if(step = 4, TIMESTAMP '{MIN_TIMESTAMP}', TIMESTAMP '{LAST_RUN}') AS watermark
FROM (VALUES (1, 1, 1, 1), (2, 0, 1, 1), (3, 0, 0, 1), (4, 0, 0, 1), (5, 1, 1, 2))
    AS steps(step, staged, loaded, loads)"""


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the warehouse audit metrics after an initial and an incremental load."""
    store = create_loaded_store(ParquetSource(spark, folder))
    return warehouse.compute_audit_metrics(
        store.snapshot(), since_year=FIRST_RUN.year + 1
    )


LOAD_AUDIT_SQL = f"""{AFTER_TWO_LOADS}
SELECT (SELECT count(*) FROM facts) AS facts,
       (SELECT count(*) FROM facts WHERE year >= 2023) AS facts_since_2023,
       (SELECT count(*) FROM rejects) AS rejects,
       (SELECT count(*) FROM dim_customer) AS customers,
       count(*) AS product_versions, count(DISTINCT product_id) AS open_versions,
       count(effective_end) AS expired_versions, TIMESTAMP '{LAST_RUN}' AS watermark
FROM dim_product"""


def check_warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Check every key and versioning constraint of the star schema on all rows after two loads."""
    store = create_loaded_store(ParquetSource(spark, folder))
    return verification.integrity(StarSchema.stored(store.snapshot()))


CHECK_WAREHOUSE_INTEGRITY_SQL = f"""{AFTER_TWO_LOADS}
SELECT table_name, unnest(rules) AS rule, rows_checked, 0::BIGINT AS violations
FROM (SELECT 'dim_customer', ['unique_key', 'unique_id', 'required_customer_key',
                              'required_customer_id'], count(*) FROM dim_customer
      UNION ALL
      SELECT 'dim_product', ['unique_key', 'unbroken_versions', 'required_product_key',
                             'required_product_id'], count(*) FROM dim_product
      UNION ALL SELECT 'dim_date', ['unique_key', 'required_date_key'], count(*) FROM calendar
      UNION ALL
      SELECT 'fact_sales', ['unique_key', 'required_order_id', 'required_line_id',
                            'required_customer_key', 'required_product_key', 'known_customer_key',
                            'known_product_key', 'known_order_date_key', 'known_ship_date_key'],
             count(*) FROM facts)
    AS checks(table_name, rules, rows_checked)"""


def _build_fact_load_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    source = ParquetSource(spark, folder)
    store = create_store_with_dimensions(source)
    with store.transaction() as txn:
        append_facts(txn, *staging.extract(source, staging.ORDER_FEEDS), ALL_HISTORY)
    return store.snapshot()

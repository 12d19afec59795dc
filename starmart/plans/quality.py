"""Source data quality checks that explain, before or after a load, rejected or missing rows."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import zero_if_null
from starmart.functions.dates import MIN_TIMESTAMP, timestamp_ntz_literal
from starmart.functions.money import line_amount
from starmart.functions.text import full_name, matches_code
from starmart.operators.calendar import build_date_dimension, lookup_date_keys
from starmart.operators.conform import find_schema_violations
from starmart.operators.constraints import find_dangling_references, find_key_violations
from starmart.operators.dimensions import max_or_zero
from starmart.operators.joins import summarize_bridge, lookup, union_all
from starmart.operators.updates import first_matching_route
from starmart.plans import staging
from starmart.plans.customers import filter_main_office_links
from starmart.plans.model import CALENDAR_RANGE, DIM_CUSTOMER
from starmart.plans.orders import (
    deduplicate_lines,
    deduplicate_orders,
    effective_ship_date,
    order_lines,
)
from starmart.plans.products import DEFAULT_LANGUAGE
from starmart.sources import order_tables as src
from starmart.sources.source import Source, is_modified_after
from starmart.tables import TOTAL, Table

REQUIRED_COLUMNS = (
    (src.ORDER_HEADER, ("customer_id",)),
    (src.ORDER_LINE, ("order_id", "product_id")),
    (src.PRODUCT, ("sell_start_date",)),
)
# For each child table, its foreign key columns and the parent tables they reference.
FOREIGN_KEYS = (
    (src.ORDER_LINE, {"order_id": src.ORDER_HEADER, "product_id": src.PRODUCT}),
    (src.ORDER_HEADER, {"customer_id": src.CUSTOMER}),
    (src.CUSTOMER_ADDRESS, {"customer_id": src.CUSTOMER, "address_id": src.ADDRESS}),
    (src.PRODUCT, {"category_id": src.CATEGORY, "model_id": src.MODEL}),
    (src.CATEGORY, {"parent_category_id": src.CATEGORY}),
    (src.MODEL_DESCRIPTION, {"model_id": src.MODEL, "description_id": src.DESCRIPTION}),
)


def misfit_values(source: Source) -> DataFrame:
    """Find strings too long for staging or the warehouse, and non-integer quantities."""

    def find_violations(
        table: Table,
        df: DataFrame,
        integer_columns: Sequence[str] = (),
        **max_lengths: int
    ):
        table_violations = find_schema_violations(
            df, table.id_column, {**table.max_lengths, **max_lengths}, integer_columns
        )
        return _with_source_table(table, table_violations)

    customers = source.read(src.CUSTOMER)
    with_full_name = customers.withColumn(
        "full_name", full_name("first_name", "last_name")
    )
    violations = [
        find_violations(
            src.CUSTOMER, with_full_name, full_name=DIM_CUSTOMER.max_lengths["name"]
        ),
        *(
            find_violations(t, source.read(t))
            for t in (src.ADDRESS, src.PRODUCT, src.DESCRIPTION)
        ),
        find_violations(
            src.ORDER_LINE, source.read(src.ORDER_LINE), integer_columns=["order_qty"]
        ),
    ]
    return union_all(violations).distinct()


def broken_keys(source: Source) -> DataFrame:
    """Find duplicate ids and missing required values in orders, lines and products."""
    return union_all(
        _with_source_table(
            table, find_key_violations(source.read(table), table.id_column, required)
        )
        for table, required in REQUIRED_COLUMNS
    )


def broken_references(source: Source) -> DataFrame:
    """Find source foreign key values that have no match in the parent table."""

    def find_orphans(table: Table, parents: dict[str, Table]) -> DataFrame:
        parent_ids = {
            column: source.read(parent).select(parent.id_column)
            for column, parent in parents.items()
        }
        return _with_source_table(
            table, find_dangling_references(source.read(table), parent_ids)
        )

    return union_all(find_orphans(table, parents) for table, parents in FOREIGN_KEYS)


def ambiguous_lookups(source: Source, language: str = DEFAULT_LANGUAGE) -> DataFrame:
    """Find customers without exactly one office and products without exactly one description."""
    lines = source.read(src.ORDER_LINE)
    order_customers = deduplicate_orders(source.read(src.ORDER_HEADER), "customer_id")
    lines_by_customer = (
        order_lines(lines, orders=order_customers).groupBy("customer_id").count()
    )
    lines_by_product = deduplicate_lines(lines).groupBy("product_id").count()

    offices = filter_main_office_links(source.read(src.CUSTOMER_ADDRESS))
    customers = source.read(src.CUSTOMER).join(
        summarize_bridge(offices, ["customer_id"], "address_id"), "customer_id", "left"
    )
    descriptions = source.read(src.MODEL_DESCRIPTION).filter(
        matches_code("culture", language)
    )
    descriptions = summarize_bridge(descriptions, ["model_id"], "description_id")
    products = lookup(
        source.read(src.PRODUCT), descriptions, "model_id", spread_by="product_id"
    )

    def find_ambiguous(
        lookup_name: str,
        members: DataFrame,
        key: str,
        chosen_column: str,
        line_counts: DataFrame,
    ):
        ambiguous = members.filter(~F.col("candidates").eqNullSafe(1))
        return ambiguous.join(line_counts, key, "left").select(
            F.lit(lookup_name).alias("lookup"),
            F.col(key).alias("member_id"),
            F.coalesce("candidates", F.lit(0)).alias("candidate_count"),
            F.col(chosen_column).alias("chosen_id"),
            F.coalesce("count", F.lit(0)).alias("lines_affected"),
        )

    return find_ambiguous(
        "office", customers, "customer_id", "address_id", lines_by_customer
    ).union(
        find_ambiguous(
            "description", products, "product_id", "description_id", lines_by_product
        )
    )


def unbalanced_orders(source: Source) -> DataFrame:
    """Find orders with a mispriced line, or whose subtotal or total does not reconcile."""
    expected_amount = line_amount(
        F.col("unit_price"), F.col("unit_price_discount"), F.col("order_qty")
    )
    line_totals = (
        order_lines(source.read(src.ORDER_LINE))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(
                ~(F.col("line_total") == expected_amount).eqNullSafe(True)
            ).alias("bad_lines"),
            F.sum("line_total").alias("lines_total"),
        )
    )
    amount_columns = ("sub_total", "tax_amt", "freight")
    orders = deduplicate_orders(
        source.read(src.ORDER_HEADER), *amount_columns, "total_due"
    )
    differences = orders.join(line_totals, "order_id", "left").select(
        "order_id",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("bad_lines", F.lit(0)).alias("bad_lines"),
        (F.col("sub_total") - zero_if_null("lines_total"))
        .cast(TOTAL)
        .alias("sub_total_gap"),
        (F.col("total_due") - sum(map(F.col, amount_columns)))
        .cast(TOTAL)
        .alias("total_gap"),
    )
    is_balanced = F.col("sub_total_gap").eqNullSafe(0) & F.col("total_gap").eqNullSafe(
        0
    )
    return differences.filter((F.col("bad_lines") > 0) | ~is_balanced)


def compute_batch_sizes(source: Source, watermark: datetime) -> DataFrame:
    """Count each incremental table's rows up to and above its maximum id as of the watermark."""
    modified_date = F.col("modified_date")

    def count_by_cutoff(table: Table) -> DataFrame:
        df = source.read(table)
        cutoff = max_or_zero(
            df.filter(modified_date <= timestamp_ntz_literal(watermark)),
            table.id_column,
        )
        within_cutoff = F.col(table.id_column) <= F.col("cutoff")
        counts = df.withColumn("cutoff", cutoff).agg(
            F.coalesce(F.max("cutoff"), F.lit(0)).alias("cutoff_id"),
            F.count_if(within_cutoff).alias("rows_up_to_cutoff"),
            F.count_if(~within_cutoff).alias("rows_above_cutoff"),
            F.count_if(
                within_cutoff & (modified_date > timestamp_ntz_literal(watermark))
            ).alias("changed_up_to_cutoff"),
            F.coalesce(
                F.max(modified_date), timestamp_ntz_literal(MIN_TIMESTAMP)
            ).alias("latest_modified"),
        )
        return _with_source_table(table, counts)

    return union_all(
        count_by_cutoff(feed.origin) for feed in staging.ALL_FEEDS if feed.incremental
    )


def classify_line_load_outcomes(
    source: Source, job_times: Sequence[datetime]
) -> DataFrame:
    """Return the run that stages each source line and whether the line loads, or why not."""

    def run_number(time_column: str) -> Column:
        """Return the run whose window contains the time: 0 before the first, n + 1 after run n."""
        return sum(
            (F.col(time_column) > timestamp_ntz_literal(bound)).cast("int")
            for bound in (MIN_TIMESTAMP, *job_times)
        )

    def get_first_runs(table: Table, alias: str) -> DataFrame:
        versions = source.states(table).filter(is_modified_after(MIN_TIMESTAMP))
        return versions.groupBy(table.id_column).agg(
            F.min(run_number("modified_date")).alias(alias)
        )

    headers = source.read(src.ORDER_HEADER).withColumn(
        "header_run", run_number("modified_date")
    )
    orders = lookup(
        deduplicate_orders(
            headers, "customer_id", "order_date", "ship_date", "header_run"
        ),
        get_first_runs(src.CUSTOMER, "customer_run"),
        "customer_id",
        spread_by="order_id",
        sample_from=headers,
    )
    dates = {
        "order_date_key": F.col("order_date"),
        "ship_date_key": effective_ship_date(),
    }
    orders = lookup_date_keys(
        orders, build_date_dimension(source.spark, *CALENDAR_RANGE), dates
    )
    lines = order_lines(
        source.read(src.ORDER_LINE),
        products=get_first_runs(src.PRODUCT, "product_run"),
        orders=orders.withColumn("has_header", F.lit(True)),
        how="left",
    )
    staging_run = run_number("modified_date")
    lines = lines.withColumn(
        "run", F.when(staging_run.between(1, len(job_times)), staging_run)
    )

    run = F.col("run")
    keys_resolved = (F.col("customer_run") <= run) & (F.col("product_run") <= run)
    keys_resolved &= (
        F.col("order_date_key").isNotNull() & F.col("ship_date_key").isNotNull()
    )
    outcomes = {
        "not_staged": run.isNull(),
        "no_header": F.col("has_header").isNull(),
        "header_not_staged": ~F.col("header_run").eqNullSafe(run),
        "no_order_date": F.col("order_date").isNull(),
        "back_dated": run_number("order_date") < run,
        "future_dated": run_number("order_date") > run,
        "loaded": keys_resolved,
    }
    return lines.select(
        "line_id",
        "order_id",
        run,
        first_matching_route(outcomes, "rejected").alias("fate"),
    )


def _with_source_table(table: Table, df: DataFrame) -> DataFrame:
    return df.select(F.lit(table.name).alias("source_table"), "*")

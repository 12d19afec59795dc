"""Order batch preparation: identifiers, date attributes, numbering and assignment."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import (
    MIN_TIMESTAMP,
    days_between,
    month_end,
    format_timestamp,
)
from starmart.operators.calendar import date_attributes
from starmart.operators.conform import apply_defaults
from starmart.operators.dimensions import max_or_zero
from starmart.operators.updates import expand_rows
from starmart.operators.windows import assign_round_robin, number_rows, top_rows
from starmart.plans.customers import get_customers_with_main_office
from starmart.plans.orders import deduplicate_lines, deduplicate_orders
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source, is_modified_after

ORDER_NUMBER_PREFIX = "SO"
OUTPUT_DATE_PARTS = (
    "date_key",
    "quarter",
    "day_of_week",
    "day_name",
    "month_name",
    "week_of_year",
)


def with_identifiers(headers: DataFrame) -> DataFrame:
    """Generate each order's number, row UUID and load timestamp, and fill in missing dates."""
    orders = deduplicate_orders(
        headers, "order_date", "ship_date", "modified_date", "online_order_flag"
    )
    with_defaults = apply_defaults(
        orders, {"ship_date": F.col("order_date"), "modified_date": MIN_TIMESTAMP}
    )
    return with_defaults.select(
        "order_id",
        F.concat(F.lit(ORDER_NUMBER_PREFIX), "order_id").alias("order_number"),
        F.uuid().alias("row_guid"),
        F.localtimestamp().alias("loaded_at"),
        F.col("ship_date").alias("effective_ship_date"),
        F.col("modified_date").alias("effective_modified"),
        F.col("online_order_flag").cast("int").alias("online_flag"),
    )


def extract_date_parts(headers: DataFrame, lead_days: int) -> DataFrame:
    """Derive each order's date parts and shipping intervals, even outside the date dimension."""
    orders = deduplicate_orders(
        headers, "order_date", "ship_date", "batch_year", "batch_month", "modified_date"
    )
    order_date = F.col("order_date")
    ship_date = F.col("ship_date")
    attributes = date_attributes(order_date.cast("date"))
    batch_end = month_end("batch_year", "batch_month")
    return orders.select(
        "order_id",
        *(attributes[name].alias(name) for name in OUTPUT_DATE_PARTS),
        (order_date + F.make_dt_interval(F.lit(lead_days))).alias("earliest_ship"),
        batch_end.alias("batch_month_end"),
        days_between(order_date, ship_date).alias("days_to_ship"),
        days_between(batch_end, ship_date).alias("days_after_batch"),
        format_timestamp(F.col("modified_date")).alias("modified_text"),
    )


def renumber_new_lines(lines: DataFrame, watermark: datetime) -> DataFrame:
    """Renumber lines modified after the watermark, continuing from the other lines' maximum id."""
    is_new = is_modified_after(watermark)
    max_existing_id = max_or_zero(
        lines.filter(~is_new | F.col("modified_date").isNull()), "line_id"
    )
    new_lines = lines.filter(is_new).select("line_id", "order_id").distinct()
    numbered = number_rows(new_lines, ["order_id", "line_id"], "new_line_id")
    return numbered.withColumn("new_line_id", max_existing_id + F.col("new_line_id"))


def explode_line_units(lines: DataFrame, most_units: int) -> DataFrame:
    """Explode each line into numbered whole units, up to ``most_units``; ``capped`` flags excess."""
    whole_units = F.col("order_qty").cast("bigint")
    lines_with_units = deduplicate_lines(
        lines.filter(F.col("order_qty") >= 1)
    ).withColumns(
        {
            "units": F.least(whole_units, F.lit(most_units)).cast("int"),
            "capped": whole_units > most_units,
        }
    )
    return expand_rows(lines_with_units, "units", "unit_number").select(
        "line_id",
        "unit_number",
        "units",
        "order_id",
        "product_id",
        "unit_price",
        "capped",
    )


def distribute_orders_round_robin(source: Source) -> DataFrame:
    """Assign all orders round-robin, in id order, to customers that have a main office."""
    customer_pool = get_customers_with_main_office(source).selectExpr(
        "customer_id AS assigned_customer_id"
    )
    orders = deduplicate_orders(source.read(src.ORDER_HEADER))
    assignments = assign_round_robin(
        orders, "order_id", customer_pool, "assigned_customer_id"
    )
    return assignments.select(
        "order_id", "ordinal", "pool_position", "assigned_customer_id"
    )


def get_top_orders(source: Source, count: int) -> DataFrame:
    """Return the top ``count`` orders by total due, with their company name and line count."""
    headers = source.read(src.ORDER_HEADER).dropna(subset="total_due")
    orders = deduplicate_orders(headers, "customer_id", "order_date", "total_due")
    top_orders = materialize(top_rows(orders, count, [F.desc("total_due"), "order_id"]))

    # Each broadcast below has at most ``count`` rows, so large tables are scanned, not shuffled.
    def filter_to_top_orders(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(F.broadcast(top_orders.select(join_key)), join_key, "left_semi")

    customers = filter_to_top_orders(source.read(src.CUSTOMER), "customer_id")
    line_counts = (
        filter_to_top_orders(source.read(src.ORDER_LINE), "order_id")
        .groupBy("order_id")
        .agg(F.count_distinct("line_id").alias("line_count"))
    )
    return (
        top_orders.join(F.broadcast(customers), "customer_id", "left")
        .join(F.broadcast(line_counts), "order_id", "left")
        .select(
            "position",
            "order_id",
            "customer_id",
            "company_name",
            "order_date",
            "total_due",
            F.coalesce("line_count", F.lit(0)).alias("line_count"),
        )
        .orderBy("position")
    )

"""Product change analysis: pending merges, version history, drift and historical costs."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.money import from_ticks, to_ticks
from starmart.operators.changes import changed_fields, newest_per_key
from starmart.operators.dimensions import classify_changes, current_versions
from starmart.operators.history import as_of_join, versions_from_states
from starmart.operators.joins import union_all
from starmart.operators.windows import number_within_group
from starmart.plans import staging
from starmart.plans.model import PRODUCT_ATTRIBUTES, PRODUCTS
from starmart.plans.orders import deduplicate_orders, order_lines
from starmart.plans.products import DEFAULT_LANGUAGE, flatten_products, with_categories
from starmart.sources import order_tables as src
from starmart.sources.source import Source, SourceAsOf


def deduplicate_product_states(states: DataFrame) -> DataFrame:
    """Keep the last captured state per product and ``modified_date``, dropping null timestamps."""
    timestamped_states = states.dropna(subset="modified_date")
    return newest_per_key(
        timestamped_states, ["product_id", "modified_date"], ["edit_id"]
    )


def classify_pending_changes(source: Source) -> DataFrame:
    """Return the merge action for each product's latest edit under both null-handling modes."""
    categories = source.read(src.CATEGORY)
    latest_edits = newest_per_key(
        source.read(src.PRODUCT_EDITS), ["product_id"], src.EDIT_ORDER
    )
    current_products = with_categories(source.read(src.PRODUCT), categories)
    classified = classify_changes(
        with_categories(latest_edits, categories), current_products, PRODUCTS
    )
    return classified.select("product_id", "edit_id", "action", "strict_action")


def build_version_history(source: Source) -> DataFrame:
    """Build each product's full version history, effective from edit time instead of load time."""
    states = source.states(src.PRODUCT)
    categorized_states = with_categories(
        deduplicate_product_states(states), source.read(src.CATEGORY)
    )
    versions = versions_from_states(
        categorized_states,
        "product_id",
        "modified_date",
        PRODUCTS.tracked,
        sample_from=states,
    )
    numbered = number_within_group(
        versions, "product_id", ["effective_start"], sample_from=states
    )
    version = F.col("position").cast("int").alias("version")
    return numbered.select("product_id", version, *versions.columns[1:])


def find_attribute_drift(
    source: Source,
    versions: DataFrame,
    as_of: datetime,
    language: str = DEFAULT_LANGUAGE,
) -> DataFrame:
    """Find attributes of current versions that differ from the source because merges skip them."""
    staged_tables = staging.extract(SourceAsOf(source, as_of), staging.PRODUCT_FEEDS)
    attributes = list(PRODUCT_ATTRIBUTES)
    loaded_products = current_versions(versions).select(
        "product_id", "effective_start", F.struct(*attributes).alias("loaded")
    )
    return (
        flatten_products(*staged_tables, language)
        .join(loaded_products, "product_id")
        .select("*", changed_fields(attributes, "loaded"))
        .selectExpr(
            "product_id",
            "attribute",
            "effective_start AS version_start",
            "modified_date AS source_modified",
        )
    )


def compute_margins_at_order_date(source: Source) -> DataFrame:
    """Compute each line's margin using the product cost as of its order date."""
    lines = source.read(src.ORDER_LINE)
    headers = source.read(src.ORDER_HEADER).dropna(subset="order_date")
    dated_lines = order_lines(lines, orders=deduplicate_orders(headers, "order_date"))
    amount_columns = ("standard_cost", "list_price")
    states = source.states(src.PRODUCT).select(
        "product_id", *src.EDIT_ORDER, *amount_columns
    )
    line_columns = ("line_id", "product_id", "order_date", "line_total")
    lines_with_cost = as_of_join(
        dated_lines.select(*line_columns, "order_qty"),
        deduplicate_product_states(states).selectExpr(
            "product_id", "modified_date AS state_date", *amount_columns
        ),
        "product_id",
        time="order_date",
        stamp="state_date",
        row_id="line_id",
        sample_from=union_all(df.select("product_id") for df in (lines, states)),
    )
    cost_in_ticks = F.col("standard_cost") * to_ticks(F.col("order_qty"))
    margin = from_ticks(to_ticks(F.col("line_total")) - cost_in_ticks)
    return lines_with_cost.select(
        *line_columns, "state_date", *amount_columns, margin.alias("margin")
    )

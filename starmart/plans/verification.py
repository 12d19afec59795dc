"""Integrity checks for a loaded star schema and line-level reconciliation against the source."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import whole_total
from starmart.functions.dates import date_key
from starmart.operators.calendar import DIM_DATE
from starmart.operators.constraints import find_dangling_references
from starmart.operators.joins import lookup_members, union_all
from starmart.operators.skew import task_count
from starmart.operators.updates import first_matching_route
from starmart.plans.customers import get_main_office_addresses
from starmart.plans.facts import (
    FACT_COLUMN_RENAMES,
    HEADER_COLUMNS,
    DimensionKeyLookups,
)
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES
from starmart.plans.orders import (
    deduplicate_orders,
    effective_ship_date,
    full_outer_join_lines,
)
from starmart.plans.products import get_product_categories
from starmart.plans.star import StarSchema
from starmart.sources import order_tables as src
from starmart.sources.source import Source

# The line columns that the monthly report reads, other than country and category.
COMPARED_COLUMNS = (
    "order_date_key",
    "ship_date_key",
    "batch_year",
    "batch_month",
    "total_amount",
    "tax",
    "freight",
    "unit_price",
    "quantity",
    "discount",
)


def integrity(star: StarSchema) -> DataFrame:
    """Return one row per table and integrity rule, with the number of violating rows.

    Loads validate only new rows. This validates all rows, for example after a restore. Version
    history is valid if each version ends when the next starts and only the last is current.
    """
    # A load adds at most one version of a product, so these partitions stay small.
    version_window = Window.partitionBy("product_id").orderBy(
        "effective_start", "product_key"
    )
    products = star.products.withColumn(
        "next_start", F.lead("effective_start").over(version_window)
    )
    version_violations = F.count_if(
        ~F.col("effective_end").eqNullSafe(F.col("next_start"))
    )

    constraints = DimensionKeyLookups(
        star.customers, star.products, star.calendar
    ).fact_constraints()
    orphans = find_dangling_references(star.facts, constraints.references)
    counts_per_key = (
        whole_total(F.when(F.col("column_name") == key, F.col("row_count"))).alias(key)
        for key in constraints.references
    )
    orphan_counts = orphans.agg(F.struct(*counts_per_key)).scalar()

    def count_duplicates(*key_columns: str) -> Column:
        return F.count("*") - F.count_distinct(F.struct(*key_columns))

    def build_not_null_rules(*columns: str) -> dict[str, Column]:
        return {
            f"required_{column}": F.count_if(F.col(column).isNull())
            for column in columns
        }

    def check_table(table_name: str, df: DataFrame, **rules: Column) -> DataFrame:
        results = F.create_map(
            *(item for rule, n in rules.items() for item in (F.lit(rule), n))
        )
        counts = df.agg(F.count("*").alias("rows_checked"), results.alias("results"))
        return counts.select(
            F.lit(table_name).alias("table_name"),
            "rows_checked",
            F.explode("results").alias("rule", "violations"),
        )

    return union_all(
        [
            check_table(
                DIM_CUSTOMER.name,
                star.customers,
                unique_key=count_duplicates("customer_key"),
                unique_id=count_duplicates("customer_id"),
                **build_not_null_rules("customer_key", "customer_id"),
            ),
            check_table(
                DIM_PRODUCT.name,
                products,
                unique_key=count_duplicates("product_key"),
                unbroken_versions=version_violations,
                **build_not_null_rules("product_key", "product_id"),
            ),
            check_table(
                DIM_DATE.name,
                star.calendar,
                unique_key=count_duplicates("date_key"),
                **build_not_null_rules("date_key"),
            ),
            check_table(
                FACT_SALES.name,
                star.facts,
                unique_key=count_duplicates(*constraints.key),
                **build_not_null_rules(*constraints.required),
                **{
                    f"known_{key}": orphan_counts[key] for key in constraints.references
                },
            ),
        ]
    ).select("table_name", "rule", "rows_checked", "violations")


def classify_report_differences(source: Source, star: StarSchema) -> DataFrame:
    """Return the lines that the source and star schema monthly reports count differently.

    Each line is labeled with the first matching cause. An empty result means the reports match.
    """
    joined = _join_source_and_loaded_lines(source, star)

    def differs(field: str) -> Column:
        return ~F.col("now")[field].eqNullSafe(F.col("loaded")[field])

    office_count = F.col("offices")
    is_loaded = F.col("loaded").isNotNull()
    causes = {
        "not_loaded": ~is_loaded,
        "not_in_source": F.col("now").isNull(),
        "no_office": office_count == 0,
        "several_offices": office_count > 1,
        "other_country": differs("country"),
        "other_category": differs("category"),
        "edited_since_load": differs("values"),
        "missing_ship_date": F.col("ship_date").isNull(),
        "fractional_quantity": F.col("order_qty") != F.col("quantity"),
    }
    return (
        joined.filter(is_loaded | (office_count > 0))
        .select("line_id", "order_id", first_matching_route(causes).alias("cause"))
        .dropna(subset="cause")
    )


def _join_source_and_loaded_lines(source: Source, star: StarSchema) -> DataFrame:
    """Full outer join each line's ``loaded`` values to those a load would produce ``now``.

    ``now`` is null unless the line and its order, customer and product exist in the source.
    """
    lines = source.read(src.ORDER_LINE)
    order_ids = union_all(df.select("order_id") for df in (lines, star.facts))
    num_tasks = task_count(order_ids)
    comparison_struct = F.struct(
        "country", "category", F.struct(*COMPARED_COLUMNS).alias("values")
    )
    facts = star.with_customer(star.with_product(star.facts, "category"), "country")
    categories = get_product_categories(source)
    matched_lines = lookup_members(
        lines, categories, "product_id", "inner", spread_by="line_id"
    )
    line_struct = F.struct("category", "order_qty", "unit_price", "unit_price_discount")
    joined = full_outer_join_lines(
        matched_lines.select("order_id", "line_id", line_struct.alias("line")),
        facts.select("order_id", "line_id", comparison_struct.alias("loaded")),
        _get_source_orders(source, num_tasks),
        num_tasks,
        sample_from=order_ids,
    )
    exists_in_source = F.col("line").isNotNull() & F.col("offices").isNotNull()
    return (
        joined.select("*", "line.*")
        .withColumnsRenamed(FACT_COLUMN_RENAMES)
        .withColumn("quantity", F.col("order_qty").cast("bigint"))
        .withColumn("now", F.when(exists_in_source, comparison_struct))
    )


def _get_source_orders(source: Source, num_tasks: int | None) -> DataFrame:
    """Return orders whose customer exists, with date keys, office count and country."""
    offices = (
        get_main_office_addresses(source)
        .groupBy("customer_id")
        .agg(F.count("*").alias("offices"), F.min("country").alias("country"))
    )
    customers = (
        source.read(src.CUSTOMER)
        .select("customer_id")
        .join(offices, "customer_id", "left")
        .fillna({"offices": 0})
    )
    headers = source.read(src.ORDER_HEADER)
    orders = lookup_members(
        deduplicate_orders(headers, *HEADER_COLUMNS, tasks=num_tasks),
        customers,
        "customer_id",
        "inner",
        spread_by="order_id",
        sample_from=headers,
    )
    return orders.withColumns(
        {
            "order_date_key": date_key("order_date"),
            "ship_date_key": date_key(effective_ship_date()),
        }
    )

"""Sales reports on the star schema.

Each report scans the fact table once. Window functions run only over aggregated data, where a
partition holds at most one row per calendar day or the top few rows of a ranking.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import (
    zero_if_null,
    safe_divide,
    ratio_of_sums,
    sum_or_zero,
    whole_total,
)
from starmart.operators.updates import first_matching_route
from starmart.plans.star import (
    DATE_KEYS,
    HEADER_AMOUNTS,
    StarSchema,
    build_additive_measures,
    aggregate_by_order,
)

# Maps each rollup level to the order date parts that identify a period at that level.
ROLLUP_LEVELS = {
    "month": ("year", "quarter", "month"),
    "quarter": ("year", "quarter"),
    "year": ("year",),
    "all": (),
}


def order_headers(star: StarSchema) -> DataFrame:
    """Return one row per order, with header amounts counted once and line measures summed."""
    orders_df = star.with_customer(aggregate_by_order(star.facts), "customer_id")
    return orders_df.select(
        "order_id",
        "customer_id",
        *DATE_KEYS,
        *HEADER_AMOUNTS,
        "line_count",
        "quantity",
        F.col("gross").alias("gross_amount"),
        F.col("net").alias("loaded_total"),
        safe_divide(F.col("net"), F.col("sub_total")).alias("loaded_share"),
    )


def rollup(star: StarSchema) -> DataFrame:
    """Roll up additive sales per country and category by month, quarter, year and all time.

    Distinct customer counts are not additive across months, but each customer has exactly one
    *first* month per quarter, per year and overall. Counting those makes every level a simple sum
    of the monthly rows.
    """
    period_cols = ROLLUP_LEVELS["month"]
    market_cols = ("country", "category")
    measures = ("line_count", "order_count", "quantity", "gross", "net")
    customer_window = Window.partitionBy("customer_key", "category").orderBy(
        *period_cols
    )

    def is_first_month(parts: Sequence[str]) -> Column:
        period_key = F.struct("customer_key", *parts)
        return (~F.lag(period_key).over(customer_window).eqNullSafe(period_key)).cast(
            "int"
        )

    def sum_columns(*columns: str) -> list[Column]:
        return [F.sum(column).alias(column) for column in columns]

    first_month_flags = {
        f"first_in_{name}": is_first_month(parts)
        for name, parts in ROLLUP_LEVELS.items()
    }
    monthly_df = (
        star.entries()
        .withColumn("order_count", F.lit(1))
        .groupBy("customer_key", *period_cols, *market_cols)
        .agg(*sum_columns(*measures))
        .withColumns(first_month_flags)
        .groupBy(*period_cols, *market_cols)
        .agg(*sum_columns(*measures, *first_month_flags))
    )
    grains = [[*parts, *market_cols] for parts in ROLLUP_LEVELS.values()]
    rollup_df = monthly_df.groupingSets(grains, *period_cols, *market_cols).agg(
        *sum_columns(*measures, *first_month_flags)
    )

    level = first_matching_route(
        {part: F.col(part).isNotNull() for part in reversed(period_cols)}, "all"
    )
    customer_counts = (
        F.when(level == name, F.col(f"first_in_{name}")) for name in ROLLUP_LEVELS
    )
    return rollup_df.select(
        level.alias("level"),
        *period_cols,
        *market_cols,
        "line_count",
        "order_count",
        F.coalesce(*customer_counts).alias("customer_count"),
        F.coalesce("quantity", F.lit(0)).alias("quantity"),
        zero_if_null("gross").alias("gross_sales"),
        zero_if_null("net").alias("net_sales"),
    )


def daily_sales(star: StarSchema) -> DataFrame:
    """Return every calendar day with its attributes and order totals (0 if it has no orders)."""
    daily_df = (
        aggregate_by_order(star.facts)
        .groupBy(F.col("order_date_key").alias("date_key"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("quantity").alias("quantity"),
            F.sum("net").alias("net_sales"),
        )
    )
    filled_df = star.calendar.join(daily_df, "date_key", "left").fillna(
        {"order_count": 0, "quantity": 0}
    )
    return filled_df.withColumn("net_sales", zero_if_null("net_sales"))


def year_over_year(star: StarSchema) -> DataFrame:
    """Return monthly net sales per country and category, with YTD totals and YoY growth."""
    monthly_df = (
        star.entries()
        .groupBy("year", "month", "country", "category")
        .agg(sum_or_zero("net").alias("net_sales"))
    )
    month_window = Window.partitionBy("country", "category").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    ytd_window = Window.partitionBy("country", "category", "year").orderBy("month")
    net = F.col("net_sales")
    prior_net = F.col("prior_year_sales")
    yoy_df = monthly_df.withColumn(
        "prior_year_sales", F.sum(net).over(month_window.rangeBetween(-12, -12))
    )
    return yoy_df.select(
        *monthly_df.columns,
        F.sum(net).over(ytd_window).alias("year_to_date"),
        prior_net,
        safe_divide(net - prior_net, prior_net).alias("growth"),
    )


def top_products(star: StarSchema, count: int = 10) -> DataFrame:
    """Return the top ``count`` products by net sales per year and country, with their share."""
    facts_df = star.with_product(
        star.with_customer(star.facts, "country"), "product_id"
    )
    facts_df = star.with_day(facts_df, "order_date_key", year="year")
    market_cols = ["year", "country"]
    sales_df = facts_df.groupingSets(
        [market_cols, [*market_cols, "product_id"]], *market_cols, "product_id"
    ).agg(
        sum_or_zero("line_total").alias("net_sales"),
        whole_total("quantity").alias("quantity"),
    )
    # The market total ranks first, so it passes the rank filter with the top products. Spark
    # applies the rank limit in every task before the shuffle, so no task sees a whole market.
    is_product = F.col("product_id").isNotNull()
    rank_window = Window.partitionBy(*market_cols).orderBy(
        is_product, F.desc("net_sales"), "product_id"
    )
    top_products_df = (
        sales_df.withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= count + 1)
        .withColumn(
            "share",
            safe_divide(F.col("net_sales"), F.first("net_sales").over(rank_window)),
        )
        .filter(is_product)
    )
    product_names_df = star.current_products.select("product_id", "product_name")
    return top_products_df.join(product_names_df, "product_id").select(
        *market_cols,
        (F.col("rank") - 1).alias("position"),
        "product_id",
        "product_name",
        "net_sales",
        "quantity",
        "share",
    )


def customer_summary(star: StarSchema) -> DataFrame:
    """Return lifetime order, product and sales metrics per customer, even those with no orders."""
    facts_df = star.with_product(star.facts, "product_id")
    facts_df = star.with_day(facts_df, "order_date_key", order_date="full_date")
    grains = [["customer_key", "order_id"], ["customer_key", "product_id"]]
    subtotals_df = facts_df.groupingSets(
        grains, "customer_key", "order_id", "product_id"
    ).agg(
        F.max("order_date").alias("order_date"),
        F.max("total_amount").alias("total_amount"),
        *build_additive_measures(),
    )

    def at_order_grain(column: str) -> Column:
        return F.when(F.col("order_id").isNotNull(), F.col(column))

    metrics_df = subtotals_df.groupBy("customer_key").agg(
        F.count("order_id").alias("order_count"),
        F.count("product_id").alias("product_count"),
        F.min(at_order_grain("order_date")).alias("first_order_date"),
        F.max(at_order_grain("order_date")).alias("last_order_date"),
        F.sum(at_order_grain("total_amount")).alias("total_sales"),
        F.sum(at_order_grain("gross")).alias("gross_sales"),
        ratio_of_sums(at_order_grain("discount"), at_order_grain("quantity")).alias(
            "avg_discount_per_unit"
        ),
    )
    return (
        star.customers.select("customer_key", "customer_id")
        .join(metrics_df, "customer_key", "left")
        .drop("customer_key")
        .fillna({"order_count": 0, "product_count": 0})
        .withColumns(
            {name: zero_if_null(name) for name in ("total_sales", "gross_sales")}
        )
    )


def weekly_flow(star: StarSchema) -> DataFrame:
    """Return weekly ordered and shipped totals, using the calendar as a role-playing dimension."""
    week = F.struct("year", F.col("week_of_year").alias("week"))
    orders_df = star.with_day(
        aggregate_by_order(star.facts), "order_date_key", ordered=week
    )
    orders_df = star.with_day(orders_df, "ship_date_key", shipped=week)
    events_df = orders_df.unpivot("net", ["ordered", "shipped"], "role", "when").select(
        "*", "when.*"
    )
    is_order_event = F.col("role") == "ordered"
    net = F.col("net")
    return events_df.groupBy("year", "week").agg(
        F.count_if(is_order_event).alias("orders_placed"),
        sum_or_zero(F.when(is_order_event, net)).alias("amount_ordered"),
        F.count_if(~is_order_event).alias("orders_shipped"),
        sum_or_zero(F.when(~is_order_event, net)).alias("amount_shipped"),
    )


def open_orders(star: StarSchema) -> DataFrame:
    """Return a daily snapshot per country of orders placed but not yet shipped.

    Each order is added to a running balance on its order date and subtracted on its ship date, so
    the cost does not depend on how long orders stay open.
    """
    shipped_later_df = star.facts.filter(
        F.col("ship_date_key") > F.col("order_date_key")
    )
    orders_df = star.with_customer(aggregate_by_order(shipped_later_df), "country")
    sign = F.when(F.col("role") == "order_date_key", 1).otherwise(-1)
    deltas_df = (
        orders_df.unpivot(
            ["country", "total_amount"], list(DATE_KEYS), "role", "date_key"
        )
        .groupBy("country", "date_key")
        .agg(
            F.sum(sign).alias("orders"),
            sum_or_zero(sign * F.col("total_amount")).alias("amount"),
        )
    )
    country_window = Window.partitionBy("country").orderBy("day")
    balances_df = star.with_day(deltas_df, "date_key", day="full_date").withColumns(
        {
            "last_day": F.date_sub(F.lead("day").over(country_window), 1),
            "open_orders": F.sum("orders").over(country_window),
            "open_amount": F.sum("amount").over(country_window),
        }
    )
    return balances_df.filter(F.col("open_orders") > 0).select(
        F.explode(F.sequence("day", "last_day")).alias("snapshot_date"),
        "country",
        "open_orders",
        "open_amount",
    )


def restated_categories(star: StarSchema) -> DataFrame:
    """Return yearly sales by each product's category at load time and its current category."""
    version_sales_df = (
        star.with_day(star.facts, "order_date_key", year="year")
        .groupBy("product_key", "year")
        .agg(F.count("*").alias("line_count"), F.sum("line_total").alias("net"))
    )
    history_df = star.products.selectExpr(
        "product_key", "product_id", "category AS loaded_category"
    )
    current_df = star.current_products.selectExpr(
        "product_id", "category AS current_category"
    )
    category_changed = ~F.col("loaded_category").eqNullSafe(F.col("current_category"))
    return (
        version_sales_df.join(history_df.join(current_df, "product_id"), "product_key")
        .groupBy(
            "year",
            "loaded_category",
            "current_category",
            category_changed.alias("moved"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("product_id").alias("product_count"),
            sum_or_zero("net").alias("net_sales"),
        )
    )

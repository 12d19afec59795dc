"""Approximate aggregations using mergeable sketches, whose size is independent of row count."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import days_between
from starmart.plans.orders import get_dated_orders, order_lines
from starmart.plans.products import get_product_categories
from starmart.sources import order_tables as src
from starmart.sources.source import Source

# 2^14 HyperLogLog registers give a standard error of 0.8%, and small counts are exact.
DISTINCT_SKETCH_BITS = 14
# A percentile's rank error is at most 1/10,000 of the group's value count.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, a frequent item's count error is at most 0.04% of all lines.
MAX_TRACKED_ITEMS = 10_000


def estimate_distinct_counts(source: Source) -> DataFrame:
    """Estimate distinct customers and products per category, by month and by year (null month).

    Sketches are built once per month, then merged to produce the yearly estimates.
    """
    lines = order_lines(
        source.read(src.ORDER_LINE),
        products=get_product_categories(source),
        orders=get_dated_orders(source.read(src.ORDER_HEADER), "customer_id"),
    )
    sketch_columns = {"customers": "customer_id", "products": "product_id"}
    group_keys = ["year", "month", "category"]
    monthly_sketches = lines.groupBy(*group_keys).agg(
        F.count("*").alias("line_count"),
        *(
            F.hll_sketch_agg(c, DISTINCT_SKETCH_BITS).alias(name)
            for name, c in sketch_columns.items()
        ),
    )
    return monthly_sketches.groupingSets(
        [group_keys, ["year", "category"]], *group_keys
    ).agg(
        F.sum("line_count").alias("line_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketch_columns
        ),
    )


def estimate_order_percentiles(source: Source) -> DataFrame:
    """Estimate percentiles of order value and shipping time per year and ship method."""
    headers = source.read(src.ORDER_HEADER).withColumns(
        {
            "total_due": F.col("total_due").cast("double"),
            "days_to_ship": days_between(F.col("order_date"), F.col("ship_date")).cast(
                "double"
            ),
        }
    )
    measures = ["total_due", "days_to_ship"]
    unpivoted = get_dated_orders(headers, "ship_method", *measures).unpivot(
        ["year", "ship_method"], measures, "measure", "value"
    )
    estimates = F.percentile_approx(
        "value", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        unpivoted.dropna(subset="value")
        .groupBy("year", "ship_method", "measure")
        .agg(
            F.count("*").alias("value_count"),
            *(estimates[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def find_heavy_hitters(source: Source, least_share: float) -> DataFrame:
    """Find products and customers that account for at least ``least_share`` of a year's lines.

    The threshold is lowered by 10% so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * least_share
    lines = order_lines(
        source.read(src.ORDER_LINE),
        orders=get_dated_orders(source.read(src.ORDER_HEADER), "customer_id"),
    )

    def estimate_top_k(column: str) -> Column:
        max_items = F.lit(int(1 / threshold) + 1)
        return F.call_function(
            "approx_top_k", F.col(column), max_items, F.lit(MAX_TRACKED_ITEMS)
        )

    yearly_top_k = lines.groupBy("year").agg(
        F.count("*").alias("year_lines"),
        estimate_top_k("product_id").alias("product"),
        estimate_top_k("customer_id").alias("customer"),
    )
    members = F.inline("members").alias("member_id", "estimated_lines")
    return (
        yearly_top_k.unpivot(
            ["year", "year_lines"], ["product", "customer"], "kind", "members"
        )
        .select("year", "kind", members, "year_lines")
        .dropna(subset="member_id")
        .filter(F.col("estimated_lines") >= threshold * F.col("year_lines"))
    )

"""Sales rollups by category hierarchy and by groups of related customers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import sum_or_zero, whole_total
from starmart.operators.graphs import ROOTED, ancestor_paths, connected_components
from starmart.operators.joins import lookup
from starmart.operators.windows import with_group_totals
from starmart.plans.orders import deduplicate_lines, deduplicate_orders
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source

PATH_SEPARATOR = " > "


def build_category_paths(source: Source) -> DataFrame:
    """Return each product's category depth and status, plus its path and root if reachable."""
    path = F.col("path")
    path_from_root = F.when(F.col("status") == ROOTED, F.reverse(path))
    category_paths = _get_category_ancestor_paths(source).select(
        "category_id",
        "status",
        F.size(path).alias("depth"),
        path_from_root[0]["category_id"].alias("root_id"),
        path_from_root[0]["name"].alias("root_name"),
        F.array_join(path_from_root["name"], PATH_SEPARATOR, null_replacement="").alias(
            "path"
        ),
    )
    products = source.read(src.PRODUCT).select("product_id", "category_id")
    product_paths = lookup(
        products, category_paths, "category_id", spread_by="product_id"
    )
    return product_paths.drop("category_id").fillna({"status": "none", "depth": 0})


def aggregate_subtree_sales(source: Source) -> DataFrame:
    """Aggregate each category's direct sales and its total including all descendants.

    Lines are pre-aggregated by product and then by category before joining the hierarchy.
    """
    aggregations = (F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    direct_sales = (
        deduplicate_lines(source.read(src.ORDER_LINE))
        .groupBy("product_id")
        .agg(F.count("*").alias("lines"), F.sum("line_total").alias("sales"))
        .join(
            source.read(src.PRODUCT).select("product_id", "category_id"), "product_id"
        )
        .groupBy("category_id")
        .agg(*aggregations)
    )
    paths_with_sales = _get_category_ancestor_paths(source).join(
        direct_sales, "category_id", "left"
    )
    ancestor_sales = paths_with_sales.select(
        "lines", "sales", F.posexplode("path").alias("steps", "ancestor")
    )
    return (
        ancestor_sales.select("*", "ancestor.category_id", "ancestor.name")
        .groupBy("category_id", "name")
        .agg(
            F.count("*").alias("subtree_categories"),
            whole_total("lines").alias("subtree_lines"),
            sum_or_zero(F.when(F.col("steps") == 0, F.col("sales"))).alias("own_sales"),
            sum_or_zero("sales").alias("subtree_sales"),
        )
    )


def build_customer_groups(source: Source) -> DataFrame:
    """Group customers that are connected through shared addresses, with each group's sales.

    Each customer is linked only to the lowest customer id at the address, so the number of edges
    per address is linear rather than quadratic in its number of customers.
    """
    customers = source.read(src.CUSTOMER).select("customer_id")
    raw_links = source.read(src.CUSTOMER_ADDRESS).select("customer_id", "address_id")
    links = lookup(
        raw_links.distinct(),
        customers,
        "customer_id",
        "left_semi",
        spread_by="address_id",
        sample_from=raw_links,
    )
    anchor_aggregation = {"anchor": F.min("customer_id")}
    edges = with_group_totals(
        links, "address_id", anchor_aggregation, sample_from=raw_links
    )
    components = connected_components(
        edges.selectExpr("customer_id AS a", "anchor AS b")
    )

    customer_sales = (
        deduplicate_orders(source.read(src.ORDER_HEADER), "customer_id", "total_due")
        .groupBy("customer_id")
        .agg(F.sum("total_due").alias("sales"))
    )
    members = materialize(
        customers.join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .join(customer_sales, "customer_id", "left")
        .withColumn("component", F.coalesce("component", "customer_id"))
    )
    aggregations = {
        "group_id": F.min("customer_id"),
        "group_size": F.count("*"),
        "group_sales": F.sum(F.coalesce("sales", F.lit(0))),
    }
    grouped = with_group_totals(members, "component", aggregations)
    return grouped.select("customer_id", *aggregations)


def _get_category_ancestor_paths(source: Source) -> DataFrame:
    return ancestor_paths(
        source.read(src.CATEGORY), "category_id", "parent_category_id"
    )

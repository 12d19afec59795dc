"""Queries over category hierarchies of arbitrary depth and customer buying groups."""

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import groupings
from starmart.sources.source import ParquetSource

_CATEGORY_WALKS = """
WITH RECURSIVE walks AS (
    SELECT category_id, category_id AS reached, name AS reached_name,
           parent_category_id AS upcoming, [category_id] AS visited, coalesce(name, '') AS names
    FROM src_category
    UNION ALL
    SELECT w.category_id, c.category_id, c.name, c.parent_category_id,
           list_append(visited, c.category_id), coalesce(c.name, '') || ' > ' || names
    FROM walks w JOIN src_category c ON c.category_id = upcoming
    WHERE NOT list_contains(visited, upcoming))
"""


def product_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product's category path to the root, flagging missing parents and cycles."""
    return groupings.build_category_paths(ParquetSource(spark, folder))


PRODUCT_CATEGORY_PATHS_SQL = f"""{_CATEGORY_WALKS}
SELECT product_id,
       CASE WHEN reached IS NULL THEN 'none' WHEN upcoming IS NULL THEN 'rooted'
            WHEN list_contains(visited, upcoming) THEN 'loop' ELSE 'broken' END AS status,
       coalesce(len(visited), 0)::INT AS depth, if(status = 'rooted', reached, NULL) AS root_id,
       if(status = 'rooted', reached_name, NULL) AS root_name,
       if(status = 'rooted', names, NULL) AS path
FROM src_product
LEFT JOIN (FROM walks QUALIFY len(visited) = max(len(visited)) OVER (PARTITION BY category_id))
    USING (category_id)"""


def category_tree_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up sales through the category tree so each category includes all its descendants."""
    return groupings.aggregate_subtree_sales(ParquetSource(spark, folder))


CATEGORY_TREE_SALES_SQL = f"""{_CATEGORY_WALKS}
SELECT reached AS category_id, reached_name AS name,
       count(DISTINCT w.category_id) AS subtree_categories, count(line_id) AS subtree_lines,
       coalesce(sum(line_total) FILTER (w.category_id = reached), 0) AS own_sales,
       coalesce(sum(line_total), 0) AS subtree_sales
FROM walks w
LEFT JOIN src_product USING (category_id)
LEFT JOIN (SELECT DISTINCT * FROM src_order_line) USING (product_id)
GROUP BY reached, reached_name"""


def group_customers_by_shared_address(spark: SparkSession, folder: str) -> DataFrame:
    """Group customers connected by shared addresses, with the size and sales of each group."""
    return groupings.build_customer_groups(ParquetSource(spark, folder))


GROUP_CUSTOMERS_BY_SHARED_ADDRESS_SQL = """
WITH RECURSIVE links AS (
    SELECT DISTINCT customer_id, address_id
    FROM src_customer_address JOIN src_customer USING (customer_id)),
reachable(customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM src_customer
    UNION
    SELECT b.customer_id, other_id
    FROM reachable JOIN links a USING (customer_id) JOIN links b USING (address_id)
    WHERE other_id < b.customer_id)
SELECT customer_id, group_id, count(*) OVER own AS group_size,
       coalesce(sum(sales) OVER own, 0) AS group_sales
FROM (SELECT customer_id, min(other_id) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (SELECT customer_id, sum(total_due) AS sales
           FROM (SELECT DISTINCT * FROM src_order_header) GROUP BY ALL) USING (customer_id)
WINDOW own AS (PARTITION BY group_id)"""

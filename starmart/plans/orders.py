"""Deduplicate and join order headers and lines.

The source may deliver a header or line many times, but duplicates are identical in every column.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import (
    lookup,
    lookup_members,
    deduplicate_by_key,
    union_all,
)
from starmart.operators.skew import hot_values, task_count


def deduplicate_orders(
    headers: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Return one row per order, with its id and the given columns.

    Setting ``tasks`` to the partition count of the lines avoids another shuffle when joining them.
    """
    return deduplicate_by_key(headers.select("order_id", *columns), "order_id", tasks)


def get_dated_orders(
    headers: DataFrame, *columns: str, tasks: int | None = None
) -> DataFrame:
    """Return one row per order with a non-null order date, adding its ``year`` and ``month``."""
    dated_headers = headers.dropna(subset="order_date").withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )
    return deduplicate_orders(dated_headers, "year", "month", *columns, tasks=tasks)


def deduplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per line, with map-side deduplication before the shuffle."""
    return lines.dropDuplicates(["line_id"])


def effective_ship_date() -> Column:
    """Return the ship date, falling back to the order date when it is null."""
    return F.coalesce("ship_date", "order_date")


def order_lines(
    lines: DataFrame,
    *,
    products: DataFrame | None = None,
    orders: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """Deduplicate lines and join them to ``products`` and ``orders``, which must be unique by id.

    If large orders or duplicate lines skew ``order_id``, lines are deduplicated map-side first and
    hot keys are spread across partitions. Otherwise one shuffle on ``order_id`` covers the
    deduplication, the order join and any later grouping by order. Joining the orders produces wide
    rows, so in that case the partition count scales with the size of ``lines``.
    """

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame | None, join_key: str
    ) -> DataFrame:
        if lookup_df is None:
            return df
        return lookup_members(
            df, lookup_df, join_key, how, spread_by="line_id", sample_from=lines
        )

    # Duplicates share all three ids. Including them all allows predicate pushdown on any of them.
    key_columns = ["order_id", "line_id", "product_id"]
    if hot_values(lines, "order_id"):
        return join_lookup(
            join_lookup(lines.dropDuplicates(key_columns), products, "product_id"),
            orders,
            "order_id",
        )

    # Duplicates are adjacent after sorting, and the join with the orders needs that sort anyway.
    previous_line_id = F.lag("line_id").over(
        Window.partitionBy(*key_columns).orderBy("line_id")
    )
    tasks = None if orders is None else task_count(lines)
    deduplicated = (
        _repartition_by_order(join_lookup(lines, products, "product_id"), tasks)
        .withColumn("_copy_before", previous_line_id)
        .filter(F.col("_copy_before").isNull())
        .drop("_copy_before")
    )
    return (
        deduplicated
        if orders is None
        else _join_orders(deduplicated, orders, tasks, how)
    )


def full_outer_join_lines(
    left: DataFrame,
    right: DataFrame,
    orders: DataFrame,
    tasks: int | None,
    sample_from: DataFrame,
) -> DataFrame:
    """Full outer join the two sides on ``order_id`` and ``line_id``, then left join ``orders``.

    The sides must share only the join keys; a side without a match yields nulls. Unless
    ``sample_from`` is skewed on ``order_id``, one shuffle covers deduplication and both joins.
    An order's lines are co-located in that shuffle, so their repeated values compress well.
    """
    join_keys = ["order_id", "line_id"]
    unioned = union_all([left, right])
    aggregations = [
        F.first(name, ignorenulls=True).alias(name)
        for name in unioned.drop(*join_keys).columns
    ]
    if hot_values(sample_from, "order_id"):
        merged_lines = unioned.groupBy(*join_keys).agg(*aggregations)
        return lookup(
            merged_lines,
            orders,
            "order_id",
            spread_by="line_id",
            sample_from=sample_from,
        )
    return _join_orders(
        _repartition_by_order(unioned, tasks).groupBy(*join_keys).agg(*aggregations),
        orders,
        tasks,
        "left",
    )


def _repartition_by_order(df: DataFrame, tasks: int | None) -> DataFrame:
    return df.repartition(tasks, "order_id") if tasks else df.repartition("order_id")


def _join_orders(
    lines: DataFrame, orders: DataFrame, tasks: int | None, how: str
) -> DataFrame:
    """Join lines to orders, co-partitioning the orders to avoid reshuffling the lines."""
    return lines.join(
        _repartition_by_order(orders, tasks) if tasks else orders, "order_id", how
    )

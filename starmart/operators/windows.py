"""Skew-aware window operations that never process a whole table or hot group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.joins import lookup
from starmart.operators.skew import hot_values, null_safe_isin
from starmart.scratch import materialize

# ``monotonically_increasing_id`` stores the partition ID above this many bits of row index.
ROW_BITS = 33
# Numbered rows are joined to their group's statistics in blocks of 2**BLOCK_BITS positions.
BLOCK_BITS = 8


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number as ``output_col``, by ascending ``order_by`` (nulls first).

    The data is range-partitioned, sorted and then materialized, because range boundaries are
    sampled and could change on a retry. Each row number is the row's position in its partition plus
    the sizes of all preceding partitions; only those sizes are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", ROW_BITS).cast("int")
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    partition_offset = F.from_json(F.lit(str(list(offsets))), "array<bigint>")[
        partition_id
    ]
    position = partition_offset + F.col("_place").bitwiseAND(2**ROW_BITS - 1)
    return indexed_df.withColumn(output_col, position).drop("_place")


def number_within_group(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based ``position`` and the ``group_size`` per ``key``. Null keys form one group.

    Uses a standard window unless a key is hot. In that case, rows are numbered globally and each
    group's starting offset is subtracted.
    """
    sample_from = df if sample_from is None else sample_from
    if not hot_values(sample_from, key):
        window = Window.partitionBy(key)
        position = F.row_number().over(window.orderBy(*order_by)).cast("bigint")
        return df.withColumns(
            {"position": position, "group_size": F.count("*").over(window)}
        )

    # Wrap the key in a struct to make the join null-safe.
    numbered_df = number_rows(df, [key, *order_by], "position").withColumn(
        "_group", F.struct(key)
    )
    group_stats_df = numbered_df.groupBy("_group").agg(
        F.min("position").alias("_first"), F.count("*").alias("group_size")
    )
    # Replicate each group's statistics to every block of positions the group spans.
    last_pos = F.col("_first") + F.col("group_size") - 1
    block_ids = F.sequence(
        F.shiftright("_first", BLOCK_BITS), F.shiftright(last_pos, BLOCK_BITS)
    )
    joined_df = numbered_df.withColumn(
        "_block", F.shiftright("position", BLOCK_BITS)
    ).join(
        group_stats_df.withColumn("_block", F.explode(block_ids)), ["_group", "_block"]
    )
    position = (F.col("position") - F.col("_first") + 1).alias("position")
    return joined_df.select(*df.columns, position, "group_size")


def top_rows(df: DataFrame, n: int, order_by: Sequence[Column | str]) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits at most ``n`` rows."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).withColumn("position", position)


def assign_round_robin(
    df: DataFrame, order_by: str, pool_df: DataFrame, pool_key: str
) -> DataFrame:
    """Assign rows to pool members round-robin, with both sorted in ascending order.

    Adds the row's ``ordinal``, the member's ``pool_position`` and the pool's columns.
    """
    members_df = number_rows(pool_df, [pool_key], "pool_position")
    pool_position = (F.col("ordinal") - 1) % max(members_df.count(), 1) + 1
    assigned_df = number_rows(df, [order_by], "ordinal").withColumn(
        "pool_position", pool_position
    )
    return lookup(
        assigned_df, members_df, "pool_position", "inner", spread_by="ordinal"
    )


def with_group_totals(
    df: DataFrame,
    key: str,
    aggs: Mapping[str, Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add per-``key`` aggregates to every row. Null keys form one group.

    Non-skewed keys use a standard window. Hot keys are never shuffled into a single partition:
    their rows are aggregated map-side and the results are joined back with a broadcast.
    """
    window_exprs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()
    }
    hot_keys = hot_values(df if sample_from is None else sample_from, key)
    if not hot_keys:
        return df.withColumns(window_exprs)

    hot_df = materialize(df.filter(null_safe_isin(key, hot_keys))).withColumn(
        "_group", F.struct(key)
    )
    hot_totals_df = hot_df.groupBy("_group").agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    non_hot_df = df.filter(~null_safe_isin(key, hot_keys)).withColumns(window_exprs)
    # Safe to broadcast: one row per hot key, and at most two hot keys per shuffle partition.
    return non_hot_df.unionByName(
        hot_df.join(F.broadcast(hot_totals_df), "_group").drop("_group")
    )


def with_neighbour(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    *,
    following: bool = False,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with the nearest non-null ``value`` from preceding rows of the same key.

    With ``following``, use the following rows instead. This covers lag, lead and forward fill.
    Rows with a non-null value must not tie on ``order_by``. Non-skewed keys use a standard window.
    Hot keys are range-partitioned, and each partition is scanned separately, starting from the
    value carried over from the partitions before it.
    """
    sort_fn = F.desc if following else F.asc

    def find_nearest(
        column: str, partition_by: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*map(sort_fn, sort_cols))
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return F.last(column, ignorenulls=True).over(preceding_window)

    values_df = df.withColumn("_value", value)
    hot_keys = hot_values(df if sample_from is None else sample_from, key)
    if not hot_keys:
        return values_df.withColumn(
            output_col, find_nearest("_value", [key], order_by)
        ).drop("_value")

    non_hot_df = values_df.filter(~null_safe_isin(key, hot_keys)).withColumn(
        output_col, find_nearest("_value", [key], order_by)
    )
    hot_df = values_df.filter(null_safe_isin(key, hot_keys)).repartitionByRange(
        key, *order_by
    )
    # Wrap the key in a struct to make the join null-safe.
    hot_df = materialize(hot_df.withColumn("_range", F.spark_partition_id()))
    hot_df = hot_df.withColumn("_key", F.struct(key))
    boundary_fn = F.min_by if following else F.max_by
    boundary_df = hot_df.groupBy("_key", "_range").agg(
        boundary_fn(
            "_value", F.when(F.col("_value").isNotNull(), F.struct(*order_by))
        ).alias("_edge")
    )
    carryover_df = boundary_df.select(
        "_key", "_range", find_nearest("_edge", ["_key"], ["_range"]).alias("_handed")
    )
    # Ranges are contiguous, so the broadcast has at most one row per range plus one per hot key.
    filled_df = hot_df.join(F.broadcast(carryover_df), ["_key", "_range"]).withColumn(
        output_col,
        F.coalesce(find_nearest("_value", [key, "_range"], order_by), "_handed"),
    )
    return non_hot_df.unionByName(filled_df.select(non_hot_df.columns)).drop("_value")

"""Skew-aware joins, aggregations and deduplication."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.skew import (
    HASH_ENTRY_BYTES,
    broadcast_budget,
    estimate_memory_bytes,
    hot_values,
    null_safe_isin,
    would_auto_broadcast,
    shuffle_partitions,
    task_count,
)

# Use more salts than partitions to even out hash collisions.
SALTS_PER_PARTITION = 4
# Limits the broadcast of a batch's ID blocks to a few megabytes, unless memory allows more.
MAX_BLOCKS = 2**18
# Size of one broadcast bitmap word. Each word covers 64 consecutive integers.
WORD_BYTES = 24 + HASH_ENTRY_BYTES
# Below this many rows per word, map-side bitmap aggregation is not worth the cost.
MIN_ROWS_PER_WORD = 4


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with one row per key, salting hot keys if needed.

    Spark decides whether to broadcast the lookup table. In a shuffle join, hot keys are salted
    with a hash of ``spread_by`` to spread them across all tasks, and only the lookup rows for those
    keys are replicated. The salt is deterministic, so task retries cannot lose or duplicate rows.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti`` (unmatched rows).
    ``sample_from`` is a DataFrame with the same hot keys as ``df`` that is cheaper to sample.
    ``tasks`` sets the number of partitions for a shuffle join.
    """

    def shuffle_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *on)
            right = right.repartition(tasks, *on)
        return left.join(right, on, how)

    if would_auto_broadcast(lookup_df):
        return df.join(lookup_df, key, how)
    hot_keys = hot_values(df if sample_from is None else sample_from, key)
    if not hot_keys:
        return shuffle_join(df, lookup_df, [key])
    salts_per_hot_key = SALTS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    num_salts = F.when(null_safe_isin(key, hot_keys), salts_per_hot_key).otherwise(1)
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return shuffle_join(salted_df, replicated_df, [key, "_salt"]).drop("_salt")


def lookup_members(
    df: DataFrame,
    dimension_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` against a dimension or other table that is usually much smaller than ``df``.

    If Spark would plan a shuffle join, the dimension is measured first and broadcast when its
    in-memory size fits within ``broadcast_budget``.
    """
    budget_bytes = 0 if would_auto_broadcast(dimension_df) else broadcast_budget(df)
    if (
        budget_bytes
        and estimate_memory_bytes(dimension_df, HASH_ENTRY_BYTES) <= budget_bytes
    ):
        return df.join(F.broadcast(dimension_df), key, how)
    return lookup(
        df, dimension_df, key, how, spread_by=spread_by, sample_from=sample_from
    )


def with_membership_flags(
    df: DataFrame,
    other_df: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    *,
    spread_by: str,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add a column per flag: true if an ``other_df`` row with the same key meets its condition.

    Keys must be integers. They are encoded as bitmaps, so many millions can be broadcast if they
    are dense. Keys that are too sparse fall back to a shuffle join. Null keys never match.
    """
    word, mask = bitmap_position(F.col(key))
    bitmaps = (
        F.bit_or(F.when(condition, mask)).alias(name)
        for name, condition in flags.items()
    )
    joined_df = lookup_members(
        df.withColumn("_word", word),
        other_df.groupBy(word.alias("_word")).agg(*bitmaps),
        "_word",
        spread_by=spread_by,
        sample_from=(df if sample_from is None else sample_from).select(
            word.alias("_word")
        ),
    )
    flag_exprs = {
        name: (F.col(name).bitwiseAND(mask) != 0).eqNullSafe(True) for name in flags
    }
    return joined_df.withColumns(flag_exprs).drop("_word")


def anti_join_ids(df: DataFrame, other_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose integer ID does not appear in ``other_df``."""
    flagged_df = with_membership_flags(
        df, other_df, key, {"_found": F.lit(True)}, spread_by=key
    )
    return flagged_df.filter(~F.col("_found")).drop("_found")


def deduplicate_bridge(
    bridge_df: DataFrame, source_key: str, target_key: str
) -> DataFrame:
    """Keep the minimum target key per source key, so joins to the bridge table never fan out."""
    return bridge_df.groupBy(source_key).agg(F.min(target_key).alias(target_key))


def summarize_bridge(
    bridge_df: DataFrame, source_keys: list[str], target_key: str
) -> DataFrame:
    """Return each source's distinct target count and the target ``deduplicate_bridge`` keeps."""
    return bridge_df.groupBy(*source_keys).agg(
        F.count_distinct(target_key).alias("candidates"),
        F.min(target_key).alias(target_key),
    )


def prune_to_batch(existing_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Prune a large table, without shuffling it, to a superset of the rows matching a batch's keys.

    Filtering on the batch's key range enables file skipping. A single old ID can extend that range
    to the whole table, so integer ranges are also split into a bounded number of blocks, and only
    rows in blocks containing a batch key are kept. The blocks are broadcast as bitmaps, with one ID
    per block if memory allows. Null keys never match and are always dropped.
    """
    if would_auto_broadcast(existing_df):
        return existing_df.filter(F.col(key).isNotNull())
    min_key, max_key, num_keys = batch_df.agg(
        F.min(key), F.max(key), F.count(key)
    ).first()
    in_range_df = existing_df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    if not isinstance(min_key, int):
        return in_range_df
    max_words = max(MAX_BLOCKS, broadcast_budget(existing_df) // WORD_BYTES)
    shift = (
        0
        if num_keys <= max_words
        else ((max_key - min_key) // (64 * max_words)).bit_length()
    )
    word, mask = bitmap_position(F.shiftright(key, shift))
    bitmap_df = batch_df.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    in_batch_block = (word == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return in_range_df.join(F.broadcast(bitmap_df), in_batch_block, "left_semi")


def semi_join_batch(existing_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the existing rows (at most one per key) whose key appears in the batch."""
    return prune_to_batch(existing_df, batch_df, key).join(
        batch_df.select(key), key, "left_semi"
    )


def repartition_by_key(
    df: DataFrame, key: str, tasks: int | None, sample_from: DataFrame | None = None
) -> DataFrame:
    """Repartition into ``tasks`` partitions before grouping or joining on a nearly unique key.

    By default, Spark partially aggregates each whole file split in memory, then coalesces shuffle
    partitions by compressed size. That default is kept if ``tasks`` is unset or any key is hot.
    """
    if not tasks or hot_values(df if sample_from is None else sample_from, key):
        return df
    return df.repartition(tasks, key)


def aggregate_by(
    df: DataFrame, key: str, tasks: int | None, *aggs: Column
) -> DataFrame:
    """Aggregate by a nearly unique key. With ``tasks``, only hot keys are aggregated map-side."""
    if not tasks or not (hot_keys := hot_values(df, key)):
        return repartition_by_key(df, key, tasks).groupBy(key).agg(*aggs)
    is_hot = null_safe_isin(key, hot_keys)
    subsets = df.filter(~is_hot).repartition(tasks, key), df.filter(is_hot)
    return union_all(subset_df.groupBy(key).agg(*aggs) for subset_df in subsets)


def count_keys(
    df: DataFrame, key_cols: Sequence[str], tasks: int | None, *aggs: Column
) -> DataFrame:
    """Return subtotals that sum to the exact ``row_count`` and ``distinct_keys``, plus ``aggs``.

    The last key column must be an integer; rows where it is null do not count as keys. Keys are
    encoded as bitmaps, so up to 64 consecutive keys are grouped and shuffled as one row. With
    ``tasks``, keys that are too sparse to benefit are repartitioned first.
    """
    word, mask = bitmap_position(F.col(key_cols[-1]))
    df = df.withColumn("_word", word)
    if tasks:
        num_rows, num_words = df.agg(
            F.count("*"), F.approx_count_distinct("_word")
        ).first()
        if num_rows < MIN_ROWS_PER_WORD * num_words:
            df = repartition_by_key(df, "_word", tasks)
    return df.groupBy(*key_cols[:-1], "_word").agg(
        F.count("*").alias("row_count"),
        F.bit_count(F.bit_or(mask)).alias("distinct_keys"),
        *aggs,
    )


def deduplicate_by_key(df: DataFrame, key: str, tasks: int | None) -> DataFrame:
    """Keep one arbitrary row per key. With ``tasks``, only hot keys are deduplicated map-side."""
    if not tasks:
        return df.dropDuplicates([key])
    if hot_keys := hot_values(df, key):
        is_hot = null_safe_isin(key, hot_keys)
        df = df.filter(~is_hot).unionByName(df.filter(is_hot).dropDuplicates([key]))
    return df.repartition(tasks, key).dropDuplicates([key])


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, key_cols: Iterable[str]
) -> Column:
    """Build a null-safe equality join condition on ``key_cols``."""
    return reduce(and_, (left[column].eqNullSafe(right[column]) for column in key_cols))


def find_new_rows(batch_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Return the batch rows whose key is not in the existing table, deduplicated by key."""
    existing_keys_df = prune_to_batch(existing_df.select(key), batch_df, key)
    tasks = task_count(batch_df)
    if tasks and not would_auto_broadcast(existing_keys_df):
        existing_keys_df = existing_keys_df.repartition(tasks, key)
    return deduplicate_by_key(batch_df, key, tasks).join(
        existing_keys_df, key, "left_anti"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def bitmap_position(value: Column) -> tuple[Column, Column]:
    """Return an integer's word index and bit mask in a bitmap of 64-bit words."""
    offset = value.bitwiseAND(63).cast("int")
    return F.shiftright(value, 6), F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), offset
    )

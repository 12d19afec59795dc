"""Assign records to shards by weighted rendezvous hashing, using native Spark expressions.

Each (record, shard) pair is scored as ``weight / -ln(u)``, where *u* is a uniform hash of the
record key and shard id, and the record goes to the highest-scoring shard (Thaler and Ravishankar,
1998; weighting follows Schindelhauer and Schomaker, 2005). A shard's expected share of records is
proportional to its weight. Scores are independent across shards, so adding, removing or reweighting
a shard moves only the records that it gains or loses.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import uniform, unique_column_name, with_row_index

# Maps shard id to weight.
type Shards = Mapping[int, float]


def equal_shards(num_shards: int) -> Shards:
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, shards: Shards) -> Column:
    """Return the shard id for a key. The key is hashed as a string, so its type does not matter.

    Equal keys map to the same shard, as do all null keys. Score ties go to the higher shard id.
    """
    if not shards or not all(0 < weight < math.inf for weight in shards.values()):
        raise ValueError(
            "There must be a shard, and every weight must be positive and finite"
        )
    shard_ids = F.lit(list(shards)).cast("array<int>")
    weights = F.lit([float(weight) for weight in shards.values()])

    def score_shard(shard_id: Column, weight: Column) -> Column:
        score = weight / -F.ln(uniform(key.cast("string"), shard_id))
        return F.struct(score.alias("amount"), shard_id.alias("shard"))

    return F.array_max(F.zip_with(shard_ids, weights, score_shard))["shard"]


def assign_shards(records: DataFrame, key: str, shards: Shards) -> DataFrame:
    """Add ``shard`` and ``slot``, a consecutive zero-based index within the shard, ordered by key.

    Null keys sort first. Records with equal keys get distinct slots in arbitrary order. Slots come
    from a range-partitioned sort, which avoids sending a whole shard through a single task.
    Existing ``shard`` and ``slot`` columns are overwritten and all others are preserved. Empty
    input gives an empty result.
    """
    sharded = records.withColumn("shard", shard_for_key(F.col(key), shards))
    indexed = with_row_index(sharded, [F.col("shard"), F.col(key)], "slot")
    offset_col = unique_column_name(indexed, "first")
    shard_offsets = indexed.groupBy("shard").agg(F.min("slot").alias(offset_col))
    # Safe to broadcast: only one row per shard.
    joined = indexed.join(F.broadcast(shard_offsets), "shard")
    return joined.withColumn("slot", F.col("slot") - F.col(offset_col)).drop(offset_col)


def plan_rebalance(
    records: DataFrame, key: str, old_shards: Shards, new_shards: Shards
) -> DataFrame:
    """Return the records that move when resharding, with ``from_shard`` and ``to_shard``."""
    shard_cols = {
        "from_shard": shard_for_key(F.col(key), old_shards),
        "to_shard": shard_for_key(F.col(key), new_shards),
    }
    return records.withColumns(shard_cols).filter(
        F.col("from_shard") != F.col("to_shard")
    )


def write_shards(records: DataFrame, key: str, shards: Shards, folder: str) -> None:
    """Write Parquet partitioned as ``shard=<id>``. Large shards are split across tasks."""
    sharded = records.withColumn("shard", shard_for_key(F.col(key), shards))
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)

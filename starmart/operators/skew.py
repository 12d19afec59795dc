"""Size estimation and hot-key detection, used by other operators to choose an execution plan.

These estimates affect only the plan. Results do not depend on which keys are detected as hot.
"""

from collections.abc import Sequence
from math import ceil
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, DecimalType, StringType

# A key must exceed this many input bytes to be hot, so smaller inputs skip sampling.
HOT_KEY_BYTES_CONF = "spark.starmart.hotKeyBytes"
DEFAULT_HOT_KEY_BYTES = 2**20
# Sample this fraction of the rows, but at least SAMPLE_BYTES of input.
SAMPLE_FRACTION = 0.002
SAMPLE_BYTES = 2**17
MIN_SAMPLED_ROWS = 20
# Fraction of the smallest heap a broadcast may use. Building it briefly takes a few times more.
BROADCAST_HEAP_FRACTION = 0.1
HASH_ENTRY_BYTES = 32
# Input bytes per sort or aggregation task. Parquet decodes to tens of times its on-disk size.
TASK_BYTES_CONF = "spark.starmart.taskBytes"
DEFAULT_TASK_BYTES = 2**23
MAX_TASKS = 2**15
# Spark reports an unknown size as 2**63 bytes, scaled down by column pruning.
UNKNOWN_BYTES = 2**53

_hot_values_cache: WeakKeyDictionary[DataFrame, dict[str, list]] = WeakKeyDictionary()


def shuffle_partitions(spark: SparkSession) -> int:
    aqe_count = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_count or spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of the DataFrame's inputs. Unknown sizes count as very large."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def task_count(df: DataFrame) -> int | None:
    """Return the number of tasks needed to bound the input per task, rounded up to full waves.

    Returns None to defer to Spark when one task per core is enough or the input size is unknown.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_cores = spark.sparkContext.defaultParallelism
    num_waves = ceil(input_bytes / num_cores / _task_bytes(spark))
    if num_waves <= 1 or input_bytes >= UNKNOWN_BYTES:
        return None
    return min(num_waves * num_cores, max(MAX_TASKS, shuffle_partitions(spark)))


def exceeds_one_task(df: DataFrame) -> bool:
    """Return whether the input size is known and exceeds the per-task limit."""
    return _task_bytes(df.sparkSession) < estimate_input_bytes(df) < UNKNOWN_BYTES


def would_auto_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold.

    The estimate is based on compressed file sizes. It can be used to skip sampling, but never to
    add a broadcast hint, which adaptive query execution cannot override.
    """
    threshold = _broadcast_threshold(df.sparkSession)
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def estimate_memory_bytes(df: DataFrame, overhead_per_row: int = 0) -> int:
    """Estimate the in-memory size of ``df``, independent of file size. Requires one full scan."""
    row_bytes = F.lit(8 + 8 * len(df.columns) + overhead_per_row).cast("bigint")
    for field in df.schema:
        data_type, column = field.dataType, df[field.name]
        if isinstance(data_type, DecimalType) and data_type.precision > 18:
            row_bytes += 16
        elif isinstance(data_type, StringType | BinaryType):
            row_bytes += F.coalesce(F.octet_length(column) + 4, F.lit(0))
        elif not isinstance(data_type, AtomicType):
            row_bytes += F.coalesce(4 * F.octet_length(column.cast("string")), F.lit(0))
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def broadcast_budget(df: DataFrame) -> int:
    """Return the largest broadcast size, in bytes, worth using to avoid shuffling ``df``.

    Returns 0 if broadcast joins are disabled or ``df`` is small enough to shuffle cheaply.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    if not 0 < _broadcast_threshold(spark) < input_bytes:
        return 0
    sc = spark.sparkContext._jsc.sc()
    heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    if not sc.isLocal():
        heap_bytes = min(heap_bytes, sc.executorMemory() * 2**20)
    result_limit = (
        sc.getConf().getSizeAsBytes("spark.driver.maxResultSize", "1g") or 2**30
    )
    # Shuffle data is several times larger than the input files.
    return min(
        int(heap_bytes * BROADCAST_HEAP_FRACTION),
        result_limit // 2,
        2**30,
        4 * input_bytes,
    )


def hot_values(df: DataFrame, column: str) -> list:
    """Return the column values, including null, that would each fill half a shuffle partition.

    All such values are returned; there are at most twice as many as there are partitions. Detection
    takes one sampled scan of the column, and the result is cached per DataFrame.
    """
    cache = _hot_values_cache.setdefault(df, {})
    if column not in cache:
        cache[column] = _find_hot_values(df, column)
    return cache[column]


def null_safe_isin(column: str, values: Sequence) -> Column:
    """Like ``isin``, but never returns null, and matches nulls if ``values`` contains None."""
    non_nulls = [value for value in values if value is not None]
    return F.when(F.col(column).isNull(), None in values).otherwise(
        F.col(column).isin(non_nulls)
    )


def _broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def _task_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_BYTES_CONF, str(DEFAULT_TASK_BYTES)))


def _hot_key_threshold_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_BYTES_CONF, str(DEFAULT_HOT_KEY_BYTES)))


def _find_hot_values(df: DataFrame, column: str) -> list:
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    threshold_bytes = _hot_key_threshold_bytes(spark)
    if input_bytes <= threshold_bytes:
        return []
    sample_fraction = min(max(SAMPLE_FRACTION, SAMPLE_BYTES / input_bytes), 1.0)
    max_hot_keys = 2 * shuffle_partitions(spark)
    top_counts = (
        df.select(F.col(column).alias("value"))
        .sample(sample_fraction, seed=0)
        .rollup("value")
        .agg(F.count("*").alias("n"), F.grouping("value").alias("is_total"))
        .orderBy(F.desc("is_total"), F.desc("n"))
        .take(max_hot_keys + 1)
    )
    if not top_counts:
        return []
    total_row, *value_counts = top_counts
    min_hot_fraction = max(1 / max_hot_keys, threshold_bytes / input_bytes)
    min_hot_count = max(min_hot_fraction * total_row.n, MIN_SAMPLED_ROWS)
    return [row.value for row in value_counts if row.n >= min_hot_count]

"""Pack documents into fixed-length training sequences with minimal truncation and padding.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", 2024). Two constraints keep sequences diverse: at most one piece per duplicate cluster,
so that the model does not learn to copy, and a limited number of pieces per source.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.best_fit import pack_best_fit
from starmart.llm.corpus import utf8, with_row_index
from starmart.llm.tokens import Vocabulary
from starmart.llm.workers import apply_text_udf, prepare_workers
from starmart.scratch import materialize

SEQUENCE_TOKENS = 2048
MAX_PIECES_PER_SOURCE = 2
# Number of pieces a task packs at a time. Larger groups would barely reduce padding.
PIECES_PER_GROUP = 4096
TOKEN_BYTES = 4

PLACEMENT_SCHEMA = (
    "bin_id long, bin_offset long, doc_id long, piece long, token_start long, n_tokens long, "
    "source string, cluster string"
)


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
    cluster: Column | None = None,
) -> DataFrame:
    """Count each document's tokens, including an EOS token, and pack with ``pack_lengths``.

    Requires a ``source`` column. ``cluster`` identifies each document's duplicate cluster, such as
    a SimHash component, and defaults to a hash of the text. A null or empty text counts as a single
    EOS token, so every row is packed. Other columns are ignored.
    """

    def count_tokens(texts: list[bytes]) -> pa.Array:
        return pa.array(
            [len(ids) + 1 for ids in vocabulary.encoder.encode(texts)], pa.int64()
        )

    token_count = apply_text_udf(documents.sparkSession, count_tokens, "long")
    cluster = F.xxhash64(utf8()) if cluster is None else cluster
    lengths = documents.select(
        "doc_id", "source", cluster.alias("cluster"), token_count.alias("n_tokens")
    )
    return pack_lengths(materialize(lengths), capacity, max_per_source)


def pack_lengths(
    lengths: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    max_per_source: int = MAX_PIECES_PER_SOURCE,
    group_pieces: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Bin-pack documents given their ``doc_id``, ``source``, ``cluster`` and ``n_tokens``.

    Returns one row per piece: the ``n_tokens`` document tokens starting at ``token_start`` are
    assigned to ``bin_offset`` in bin ``bin_id``. Every token is assigned exactly once. A bin holds
    at most ``capacity`` tokens, one piece per cluster and ``max_per_source`` pieces per source. Bin
    ids are unique but not consecutive.

    Pieces are ordered by hash and split into groups of ``group_pieces``, so that every group is
    representative of the corpus even with skewed sources or clusters. Each group is packed longest
    first with ties broken by that hash, so the result is independent of partitioning. Null sources
    and clusters never conflict, duplicate rows are all packed, and rows without tokens are dropped.
    """
    if min(capacity, max_per_source, group_pieces) < 1:
        raise ValueError("The capacity and both limits must be positive")
    prepare_workers(lengths.sparkSession)

    def pack_group(pieces: pa.Table) -> pa.Table:
        pieces = pieces.sort_by([("n_tokens", "descending"), ("position", "ascending")])
        columns = pieces.select(["n_tokens", "source", "cluster"]).to_pydict().values()
        placements = pack_best_fit(zip(*columns, strict=True), capacity, max_per_source)
        bin_indices, offsets = np.array(list(placements)).T
        return (
            pieces.drop_columns(["position", "group"])
            .add_column(
                0, "bin_id", [pieces["group"].to_numpy() * group_pieces + bin_indices]
            )
            .add_column(1, "bin_offset", [offsets])
        )

    pieces = _split_into_pieces(lengths, capacity)
    indexed = with_row_index(pieces, [F.xxhash64(*pieces.columns)], "position")
    grouped = indexed.withColumn("group", F.expr(f"position div {group_pieces}"))
    return grouped.groupBy("group").applyInArrow(pack_group, PLACEMENT_SCHEMA)


def assemble_sequences(pieces: DataFrame, tokens: DataFrame) -> DataFrame:
    """Build sequences from the ``ids`` of ``token_store.read_tokens``. ``doc_id`` must be unique.

    Returns one row per bin: its ``ids``, unpadded and in the same encoding, and the ``doc_ids`` and
    ``offsets`` of its pieces, from which a trainer builds the attention mask.
    """
    placements = F.collect_list(
        F.struct("bin_id", "bin_offset", "token_start", "n_tokens")
    )
    start, length = (TOKEN_BYTES * F.col(name) for name in ("token_start", "n_tokens"))
    piece = F.struct(
        "bin_offset", "doc_id", F.substring("ids", start + 1, length).alias("ids")
    )
    return (
        tokens.select("doc_id", "ids")
        .join(pieces.groupBy("doc_id").agg(placements.alias("cuts")), "doc_id")
        .select("doc_id", "ids", F.inline("cuts"))
        .groupBy("bin_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "bin_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.bin_offset").alias("offsets"),
        )
    )


def _split_into_pieces(lengths: DataFrame, capacity: int) -> DataFrame:
    total_tokens = F.col("n_tokens").cast("long")
    start = F.col("token_start")
    starts = F.sequence(F.lit(0), total_tokens - 1, F.lit(capacity))
    return (
        lengths.filter(total_tokens > 0)
        .withColumn("token_start", F.explode(starts))
        .select(
            F.col("doc_id").cast("long"),
            F.expr(f"token_start div {capacity}").alias("piece"),
            start,
            F.least(total_tokens - start, F.lit(capacity)).alias("n_tokens"),
            F.col("source").cast("string"),
            F.col("cluster").cast("string"),
        )
    )

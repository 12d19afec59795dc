"""Link all 64-bit fingerprints within a Hamming distance using meet-in-the-middle ball hashing.

Two fingerprints are within distance *d* only if some *variant* is within half of *d* of both. Each
fingerprint therefore emits every variant in its Hamming ball, the variants are shuffled, and
colliding fingerprints are verified and linked. The result is exact: nothing is sampled or capped.

A ball of radius 2 has 2,081 variants, and most of them share their leading bits. The shuffle is
therefore keyed by a variant's prefix, its *bucket*. All of a fingerprint's variants in one bucket
are shuffled as a single row, which the receiving task expands.
"""

from functools import cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.workers import prepare_workers
from starmart.operators.joins import lookup, union_all
from starmart.scratch import materialize

BITS = 64
# Maximum number of variants a task expands at once. Larger buckets are split on a longer prefix.
VARIANTS_PER_BUCKET = 2**21
LEAST_BUCKET_BITS, SPLIT_BITS = 10, 8


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int,
    bucket_variants: int = VARIANTS_PER_BUCKET,
) -> DataFrame:
    """Build edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprints`` must have distinct values in its bigint column ``fingerprint`` and is scanned
    several times. Each bucket emits a spanning forest of its pairs, so the edge count of a dense
    cluster is linear in its size rather than quadratic.
    """
    prepare_workers(fingerprints.sparkSession)

    def build_bucket_edges(key: tuple, table: pa.Table) -> pa.Table:
        free_bits, bucket = (part.as_py() for part in key)
        bucket_fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
        pairs = _find_bucket_pairs(
            bucket_fingerprints,
            (bucket << free_bits) % 2**BITS,
            free_bits,
            max_distance,
        )
        return pa.table(
            [nodes.view(np.int64) for nodes in _spanning_forest(pairs)], ["a", "b"]
        )

    bucketed_df = assign_buckets(fingerprints, _radius(max_distance), bucket_variants)
    edges = bucketed_df.groupBy("free_bits", "bucket").applyInArrow(
        build_bucket_edges, "a long, b long"
    )
    return edges.distinct()


def assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_variants: int
) -> DataFrame:
    """Return one row per ``fingerprint`` and ``bucket`` in which it has variants.

    A bucket fixes all but the last ``free_bits`` of a variant. The initial prefix is long enough
    for an average bucket to be at most half full.
    """
    pending = fingerprints.select("fingerprint", F.col("fingerprint").alias("stem"))
    num_variants = pending.count() * _hamming_ball_size(BITS, radius)
    step_bits = max(
        LEAST_BUCKET_BITS, (2 * num_variants // bucket_variants).bit_length()
    )
    prefix_distance = F.bit_count(F.col("stem").bitwiseXOR(F.col("fingerprint")))
    free_bits, completed = BITS, []
    while True:
        step_bits = min(step_bits, free_bits)
        free_bits -= step_bits
        masks = (_flip_masks(step_bits, radius) << free_bits).view(np.int64)
        bucketed_df = (
            pending.withColumn("mask", F.explode(F.lit(masks.tolist())))
            .select(
                "fingerprint", F.col("stem").bitwiseXOR(F.col("mask")).alias("stem")
            )
            .filter(prefix_distance <= radius)
            .withColumn("bucket", F.shiftrightunsigned("stem", free_bits))
            .withColumn("free_bits", F.lit(free_bits))
        )
        variants_per_row = F.lit(
            [
                _hamming_ball_size(free_bits, radius - flips)
                for flips in range(radius + 1)
            ]
        )[prefix_distance]
        bucket_sizes = bucketed_df.groupBy("bucket").agg(
            F.sum(variants_per_row).alias("variants")
        )
        oversized = materialize(
            bucket_sizes.filter(F.col("variants") > bucket_variants).select("bucket")
        )
        # With no free bits, a bucket is a single variant, so the Hamming ball size bounds its rows.
        if not free_bits or oversized.isEmpty():
            return union_all([*completed, bucketed_df]).select(
                "free_bits", "bucket", "fingerprint"
            )
        completed.append(
            lookup(
                bucketed_df, oversized, "bucket", "left_anti", spread_by="fingerprint"
            )
        )
        pending = lookup(
            bucketed_df, oversized, "bucket", "left_semi", spread_by="fingerprint"
        )
        pending = materialize(pending)
        step_bits = SPLIT_BITS


def _radius(max_distance: int) -> int:
    return (max_distance + 1) // 2


def _hamming_ball_size(bits: int, radius: int) -> int:
    return sum(comb(bits, flips) for flips in range(radius + 1))


@cache
def _flip_masks(bits: int, radius: int) -> np.ndarray:
    """Return all masks of width ``bits`` with at most ``radius`` bits set."""
    bit_masks = [1 << bit for bit in range(bits)]
    masks = [
        sum(subset)
        for flips in range(radius + 1)
        for subset in combinations(bit_masks, flips)
    ]
    return np.array(masks, np.uint64)


def _find_bucket_pairs(
    fingerprints: np.ndarray, prefix: int, free_bits: int, max_distance: int
) -> np.ndarray:
    """Expand a bucket's variants and return the verified pairs of colliding fingerprints.

    Fingerprints that share a variant are paired with the one nearest to that variant. For an even
    distance, every such pair is a match. For an odd distance, a matching pair shares a variant
    less than the radius away from one of them, and every pair formed there is also a match.
    """
    radius = _radius(max_distance)
    base_variants = fingerprints & np.uint64(2**free_bits - 1) | np.uint64(prefix)
    prefix_distances = np.bitwise_count(base_variants ^ fingerprints)
    mask_groups = [
        (prefix_distances == n, _flip_masks(free_bits, radius - n))
        for n in range(radius + 1)
    ]
    variants = np.concatenate(
        [(base_variants[rows, None] ^ masks).ravel() for rows, masks in mask_groups]
    )
    sorted_variants = np.sort(variants)
    duplicates = np.unique(
        sorted_variants[1:][sorted_variants[1:] == sorted_variants[:-1]]
    )
    if not len(duplicates):
        return np.zeros((2, 0), np.uint64)

    sources = np.concatenate(
        [fingerprints[rows].repeat(len(masks)) for rows, masks in mask_groups]
    )
    is_collision = (
        duplicates.take(np.searchsorted(duplicates, variants), mode="clip") == variants
    )
    variants = variants[is_collision]
    sources = sources[is_collision]
    order = np.lexsort((sources, np.bitwise_count(variants ^ sources), variants))
    variants = variants[order]
    sources = sources[order]
    nearest = sources[np.searchsorted(variants, variants)]
    is_match = (sources != nearest) & (
        np.bitwise_count(sources ^ nearest) <= max_distance
    )
    return np.stack([sources[is_match], nearest[is_match]])


def _spanning_forest(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Link each node to the minimum node of its connected component. Input pairs may repeat."""
    nodes, endpoints = np.unique(pairs, return_inverse=True)
    node_indices = np.arange(len(nodes))
    roots = node_indices.copy()
    while (
        (edge_roots := roots[endpoints.reshape(pairs.shape)])[0] != edge_roots[1]
    ).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return nodes[roots != node_indices], nodes[roots[roots != node_indices]]

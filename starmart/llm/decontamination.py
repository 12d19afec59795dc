"""Detect benchmark items in a corpus, including copies with changed numbers, names or units.

Items and documents are tokenized in two modes, or *readings*: verbatim and as templates (see
``templates``). Each sliding window of tokens is hashed, and the hash is used as the join key.
Matches that place an item at the same document offset form an *alignment*, which is valid only if
its slots are consistent: the item's names and units must map one-to-one to the document's. Numbers
are unconstrained, because two quantities in a question are often equal by chance.

Items with the same token sequence and the same pattern of repeated names and units share a *form*.
A document is aligned once with each form that contains any of its windows, and the result applies
to all items of that form. An item's matches therefore never depend on the other items.

The corpus is scanned once. A Bloom filter of the benchmark's windows drops nearly all non-matching
windows map-side, so shuffle size scales with the contamination rather than with the corpus.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.bloom import BloomFilter
from starmart.llm.corpus import document_join_key, unique_column_name, utf8
from starmart.llm.templates import NAME, PLAIN, UNIT, Tokens
from starmart.llm.words import SpanHasher, Words, mix64, segment_batches
from starmart.llm.workers import bounded_slices, decode_texts, prepare_workers
from starmart.scratch import materialize

WINDOW_TOKENS = 10
# Windows with fewer non-slot words than this are widened to avoid false positives.
LEAST_PLAIN_WORDS = 5
# Segments of a long text overlap by this many words per token of a window.
OVERLAP_PER_TOKEN = 32
# A join key that produces more row pairs than this is salted across several tasks.
PAIRS_PER_SALT = 2**13

VERBATIM, TEMPLATE = "verbatim", "template"
READINGS = {VERBATIM: Tokens.literal, TEMPLATE: Tokens.template}

_WINDOW = (
    "reading string, key long, position long, start long, stop long, values array<long>"
)
# The role of a slot that may take any value.
_FREE = -1


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Return one row per passage that matches an item in ``benchmark`` (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id``, the matching ``reading`` (``verbatim`` or
    ``template``), ``start`` and ``stop`` in code points, ``windows`` and ``changed_slots``.

    An item shorter than the window must match in full. Items under five words and null or empty
    texts are ignored. Windows are widened until they contain five non-slot words, so an item with
    fewer in total can only match verbatim. A passage shared by several items is reported for each
    of them. Duplicate rows are reported once. In a text of over 131,072 characters, a passage may
    be reported in overlapping parts.
    """
    leaks = _match_leaks(documents, benchmark, window).distinct()
    return leaks.select(
        F.col("document.id").alias("doc_id"), *leaks.drop("document").columns
    )


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Annotate every row, including duplicates, with a summary of its ``find_leaks`` matches.

    Adds ``contaminated``, the sorted ``item_ids``, and ``reparameterized`` (whether any item
    appears with changed slots). Existing columns with those names are replaced.
    """
    leaks = _match_leaks(documents, benchmark, window)
    key_col = unique_column_name(documents, "key")
    summary_col = unique_column_name(documents, "found")
    summary = F.struct(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.bool_or(F.col("reading") == TEMPLATE).alias("changed"),
    )
    summaries = materialize(
        leaks.groupBy(F.col("document").alias(key_col)).agg(summary.alias(summary_col))
    )
    joined_df = documents.withColumn(key_col, document_join_key()).join(
        summaries, key_col, "left"
    )
    flags = {
        "contaminated": F.col(summary_col).isNotNull(),
        "item_ids": F.coalesce(F.col(summary_col)["items"], F.array()),
        "reparameterized": F.col(summary_col)["changed"].eqNullSafe(True),
    }
    return joined_df.withColumns(flags).drop(key_col, summary_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_TOKENS
) -> DataFrame:
    """Drop the rows that have a ``find_leaks`` match and return the rest unchanged."""
    key_col = unique_column_name(documents, "key")
    candidates, benchmark_windows = _find_candidate_windows(
        documents, benchmark, window
    )
    # One verbatim window is enough to drop a document, however many items contain it.
    verbatim_keys = (
        benchmark_windows.filter(F.col("reading") == VERBATIM)
        .select("reading", "key")
        .distinct()
    )
    verbatim_docs = materialize(
        candidates.join(verbatim_keys, ["reading", "key"]).select("document").distinct()
    )
    alignments = _find_alignments(
        materialize(candidates.join(verbatim_docs, "document", "left_anti")),
        benchmark_windows,
    )
    contaminated_docs = materialize(
        verbatim_docs.union(alignments.select("document").distinct())
    )
    keyed_df = documents.withColumn(key_col, document_join_key())
    return keyed_df.join(contaminated_docs.toDF(key_col), key_col, "left_anti").drop(
        key_col
    )


def _find_candidate_windows(
    documents: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate document windows and the benchmark windows they may match."""
    if window < LEAST_PLAIN_WORDS:
        raise ValueError(f"A window needs at least {LEAST_PLAIN_WORDS} tokens")
    prepare_workers(documents.sparkSession)
    benchmark_windows = _benchmark_windows(benchmark, window)
    return (
        materialize(_document_windows(documents, benchmark_windows, window)),
        benchmark_windows,
    )


def _match_leaks(documents: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    def pair_slot_values(slot: Column) -> Column:
        item_value = F.col("item_values")[slot["place"]]
        return F.struct(item_value.alias("ours"), slot["value"].alias("theirs"))

    alignments = materialize(
        _find_alignments(*_find_candidate_windows(documents, benchmark, window))
    )
    item_matches = _salted_join(
        alignments, _benchmark_item_forms(benchmark), ["reading", "form"]
    )
    pairs = F.array_distinct(F.transform("slots", pair_slot_values))
    num_changed = F.size(F.filter(pairs, lambda pair: pair["ours"] != pair["theirs"]))
    # A template match with no changed slots is already reported as a verbatim match.
    return item_matches.filter(
        (F.col("reading") == VERBATIM) | (num_changed > 0)
    ).select(
        "document",
        "item_id",
        "reading",
        "start",
        "stop",
        "windows",
        num_changed.alias("changed_slots"),
    )


def _find_alignments(candidates: DataFrame, benchmark_windows: DataFrame) -> DataFrame:
    """Return each consistent alignment of a form with a document, including its slot values."""

    def build_slot(role: Column, index: Column) -> Column:
        position = F.col("item_position") + index
        value = F.col("values")[index]
        return F.struct(
            position.cast("int").alias("place"),
            role.alias("role"),
            value.alias("value"),
        )

    slots = F.filter(
        F.transform("roles", build_slot), lambda token: token["role"] != PLAIN
    )
    shift = F.col("position") - F.col("item_position")
    return (
        _salted_join(candidates, benchmark_windows, ["reading", "key"])
        .groupBy("document", "segment", "reading", "form", shift.alias("shift"))
        .agg(
            F.min("start").alias("start"),
            F.max("stop").alias("stop"),
            F.size(F.collect_set("position")).alias("windows"),
            F.array_distinct(F.flatten(F.collect_set(slots))).alias("slots"),
        )
        .filter(_is_consistent(F.col("slots")))
    )


def _is_consistent(slots: Column) -> Column:
    """Return whether name and unit roles map one-to-one to their values."""
    bound_slots = F.filter(slots, lambda slot: slot["role"] != _FREE)
    pairs = F.array_distinct(
        F.transform(bound_slots, lambda slot: slot.dropFields("place"))
    )
    num_roles, num_values = (
        F.size(F.array_distinct(bound_slots[field])) for field in ("role", "value")
    )
    return F.least(num_roles, num_values) == F.size(pairs)


def _salted_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join, salting skewed keys on the left and replicating their matches on the right."""
    right_counts = right.groupBy(keys).agg(F.count("*").alias("ours"))
    left_counts = left.groupBy(keys).agg(F.count("*").alias("theirs"))
    required_salts = F.least(
        F.ceil(F.col("ours") / PAIRS_PER_SALT * F.col("theirs")), "theirs"
    )
    hot_keys = materialize(
        right_counts.join(left_counts, keys)
        .withColumn("salts", required_salts)
        .filter("salts > 1")
    )
    num_salts = F.coalesce("salts", F.lit(1))
    left_salt = F.pmod(F.xxhash64("document", "start"), num_salts)
    right_salt = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df = left.join(hot_keys, keys, "left").select(
        *left.columns, left_salt.alias("salt")
    )
    replicated_df = right.join(hot_keys, keys, "left").select(
        *right.columns, right_salt.alias("salt")
    )
    return salted_df.join(replicated_df, [*keys, "salt"]).drop("salt")


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return one row per window of each benchmark form."""

    def extract_windows(tokens: Tokens) -> tuple[np.ndarray, dict]:
        starts, stops = _informative_windows(tokens, window)
        text_indices = tokens.owners[starts]
        return text_indices, {
            "key": tokens.hash_windows(starts, stops).view(np.int64),
            "item_position": starts - np.searchsorted(tokens.owners, text_indices),
            "roles": _slices_to_list_array(_token_roles(tokens), starts, stops),
        }

    windows_df = _map_benchmark_items(
        benchmark, extract_windows, "key long, item_position long, roles array<long>"
    )
    return materialize(windows_df.drop("item_id").distinct())


def _benchmark_item_forms(benchmark: DataFrame) -> DataFrame:
    """Return one row per item and reading, with its form and all its token values."""

    def extract_values(tokens: Tokens) -> tuple[np.ndarray, dict]:
        item_values = _slices_to_list_array(
            tokens.values.view(np.int64), *_text_spans(tokens)
        )
        return np.arange(len(item_values)), {"item_values": item_values}

    return materialize(
        _map_benchmark_items(
            benchmark, extract_values, "item_values array<long>"
        ).distinct()
    )


def _map_benchmark_items(
    benchmark: DataFrame,
    extract: Callable[[Tokens], tuple[np.ndarray, dict]],
    schema: str,
) -> DataFrame:
    """Apply ``extract`` to both readings. It returns the output rows' item indices and columns."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for items in (
            batch[row_slice]
            for batch in batches
            for row_slice in bounded_slices(batch["text"])
        ):
            words = Words(decode_texts(items["text"].to_pylist()))
            for reading, tokenize in READINGS.items():
                tokens = tokenize(words)
                item_indices, columns = extract(tokens)
                metadata = {
                    "item_id": items["item_id"].take(item_indices),
                    "reading": pa.repeat(reading, len(item_indices)),
                    "form": _hash_forms(tokens)[item_indices],
                }
                yield pa.record_batch(metadata | columns)

    items = benchmark.select(F.col("item_id").cast("long"), utf8().alias("text"))
    return items.mapInArrow(
        map_batches, f"item_id long, reading string, form long, {schema}"
    )


def _text_spans(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive stop token index of each text."""
    lengths = np.bincount(tokens.owners)
    return np.cumsum(lengths) - lengths, np.cumsum(lengths)


def _hash_forms(tokens: Tokens) -> np.ndarray:
    """Compute one hash per text over all its tokens and their roles."""
    hash_roles = SpanHasher(mix64(_token_roles(tokens).view(np.uint64)))
    spans = _text_spans(tokens)
    return (mix64(tokens.hash_windows(*spans)) ^ hash_roles(*spans)).view(np.int64)


def _token_roles(tokens: Tokens) -> np.ndarray:
    """Return the role of each token.

    For a name or unit, this is the one-based position of its first occurrence in its text. Other
    tokens get ``PLAIN`` or ``_FREE``.
    """
    roles = np.where(tokens.kinds == PLAIN, PLAIN, _FREE)
    bound_indices = np.flatnonzero(np.isin(tokens.kinds, (NAME, UNIT)))
    text_indices = tokens.owners[bound_indices]
    mentions = np.column_stack(
        [text_indices, tokens.values[bound_indices].view(np.int64)]
    )
    _, first_indices, inverse = np.unique(
        mentions, axis=0, return_index=True, return_inverse=True
    )
    roles[bound_indices] = (
        bound_indices[first_indices[inverse.ravel()]]
        - np.searchsorted(tokens.owners, text_indices)
        + 1
    )
    return roles


def _document_windows(
    documents: DataFrame, benchmark_windows: DataFrame, window: int
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of the benchmark windows."""
    widths = [
        width
        for (width,) in benchmark_windows.select(F.size("roles")).distinct().collect()
    ]
    overlap = OVERLAP_PER_TOKEN * max([window, *widths])
    bloom_broadcast = documents.sparkSession.sparkContext.broadcast(
        BloomFilter.of(benchmark_windows, "key")
    )

    def extract_candidates(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        texts = decode_texts(batch["text"].to_pylist())
        for segments in segment_batches(texts, overlap):
            words = Words([segment.text for segment in segments])
            segment_origins = np.array(
                [(segment.row, segment.offset) for segment in segments]
            )
            for reading, tokenize in READINGS.items():
                tokens = tokenize(words)
                starts, stops = _bloom_filter_windows(
                    tokens, window, widths, bloom_broadcast.value
                )
                if len(starts):
                    row_indices, offset = segment_origins[tokens.owners[starts]].T
                    columns = _build_window_columns(
                        reading, tokens, starts, stops, offset
                    )
                    yield pa.record_batch(
                        columns
                        | {
                            "document": batch["document"].take(row_indices),
                            "segment": offset,
                        }
                    )

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                yield from extract_candidates(batch[row_slice])

    texts = documents.select(
        document_join_key().alias("document"), utf8().alias("text")
    )
    return texts.mapInArrow(
        map_batches, f"{_WINDOW}, document struct<id: long, hash: long>, segment long"
    )


def _informative_windows(tokens: Tokens, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return window start and stop indices, widening each until it has enough non-slot words."""
    text_starts, text_stops = _text_spans(tokens)
    starts = np.arange(len(tokens.owners))
    is_plain = tokens.kinds == PLAIN
    plain_indices = np.append(
        np.flatnonzero(is_plain), [len(starts)] * LEAST_PLAIN_WORDS
    )
    last_required = plain_indices[
        np.cumsum(is_plain) - is_plain + LEAST_PLAIN_WORDS - 1
    ]
    stops = np.maximum(
        starts + np.minimum(text_stops - text_starts, window)[tokens.owners],
        last_required + 1,
    )
    in_bounds = stops <= text_stops[tokens.owners]
    return starts[in_bounds], stops[in_bounds]


def _bloom_filter_windows(
    tokens: Tokens, window: int, widths: list[int], bloom_filter: BloomFilter
) -> np.ndarray:
    """Return start and stop indices of windows of the given widths that pass the Bloom filter."""
    matches = [np.zeros((2, 0), np.intp)]
    for width in (width for width in widths if width <= window):
        count = max(len(tokens.owners) - width + 1, 0)
        starts = bloom_filter.candidates(
            tokens.hash_windows(slice(count), slice(width, width + count))
        )
        starts = starts[tokens.owners[starts] == tokens.owners[starts + width - 1]]
        matches.append([starts, starts + width])
    if max(widths, default=0) > window and tokens.kinds.any():
        # Windows widen identically in an item and its copy, so one pass covers all larger widths.
        spans = np.array(_informative_windows(tokens, window))
        widened = spans[:, spans[1] - spans[0] > window]
        matches.append(
            widened[:, bloom_filter.candidates(tokens.hash_windows(*widened))]
        )
    return np.hstack(matches)


def _build_window_columns(
    reading: str,
    tokens: Tokens,
    starts: np.ndarray,
    stops: np.ndarray,
    offset: np.ndarray | int,
) -> dict[str, pa.Array | np.ndarray]:
    text_indices = tokens.owners[starts]
    return {
        "reading": pa.repeat(reading, len(starts)),
        "key": tokens.hash_windows(starts, stops).view(np.int64),
        "position": starts - np.searchsorted(tokens.owners, text_indices),
        "start": offset
        + tokens.words.offsets_in_text(tokens.starts[starts], text_indices),
        "stop": offset
        + tokens.words.offsets_in_text(tokens.stops[stops - 1], text_indices),
        "values": _slices_to_list_array(tokens.values.view(np.int64), starts, stops),
    }


def _slices_to_list_array(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.ListArray:
    offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int32)
    indices = np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(stops - starts)
    return pa.ListArray.from_arrays(offsets, values[indices])

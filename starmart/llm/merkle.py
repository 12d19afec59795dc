"""Merkle trees over the paragraphs and sections of texts, built with native Spark expressions.

*Paragraphs* are delimited by line feeds. A *section* ends at an empty paragraph, and also after one
paragraph in eight, chosen by its hash (content-defined chunking). Text without blank lines thus
still has branches, and an edit only moves nearby section boundaries. A tree has the schema

    root, sections: [hash, first, paragraphs: [hash, length, sentences: [hash, length]]]

where ``first`` is the one-based index of the section's first paragraph and lengths are in code
points. Paragraph, section and root hashes are SHA-256 with a prefix per level, so equal roots imply
equal texts. Sentences have 64-bit checksums, which are only used to compare differing paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A sentence ends after terminal punctuation and a space, or after full-width terminal punctuation.
SENTENCE_ENDS = (". ", "! ", "? ", "。", "！", "？")
# Bit mask wide enough for the length of any string.
LENGTH_MASK = 2**31 - 1
# Paragraphs whose hex hash sorts below this end their section.
SECTION_BOUNDARY_THRESHOLD = "2"
REMOVED = "removed"
ADDED = "added"
REARRANGED = "rearranged"


def build_merkle_tree(text: Column) -> Column:
    """Build a text's Merkle tree. Null is treated as empty text, which has one empty paragraph."""
    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return _bind_once(
        _bind_once(F.transform(paragraphs, _build_leaf), _build_sections),
        lambda sections: F.struct(
            _hash("R", F.array_join(sections["hash"], "")).alias("root"),
            sections.alias("sections"),
        ),
    )


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """Add each text's Merkle ``tree`` and its root hash as ``fingerprint``.

    Returns one row per input row without a shuffle; existing columns with those names are
    replaced. Runtime is linear in the text length.
    """
    with_tree = documents.withColumn("tree", build_merkle_tree(F.col("text")))
    return with_tree.withColumn("fingerprint", F.col("tree.root"))


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the fraction, from 0 to 1, of two texts' characters that are in shared sentences.

    Equal roots short-circuit to 1. Duplicate sentences within a text count once, and sentence
    order is ignored. Two different sentences of the same length collide with probability 2**-33.
    """

    def dice_coefficient(left: Column, right: Column) -> Column:
        shared_length = _sum_sentence_lengths(F.array_intersect(left, right))
        return F.coalesce(
            F.try_divide(
                2 * shared_length, _sum_sentence_lengths(F.concat(left, right))
            ),
            F.lit(0),
        )

    sentence_sets = F.array(_distinct_sentences(tree), _distinct_sentences(other))
    similarity = _bind_once(
        sentence_sets, lambda pair: dice_coefficient(pair[0], pair[1])
    )
    return F.when(tree["root"] == other["root"], 1.0).otherwise(similarity)


def differing_paragraphs(tree: Column, other: Column) -> Column:
    """Return the ``paragraph`` number and ``length`` of each paragraph missing from ``other``.

    Only sections whose hash is absent from the other tree are traversed, and their leaves are
    compared only with those of the other tree's differing sections.
    """
    unmatched = _unmatched_paragraphs(tree, other)
    return F.transform(unmatched, lambda leaf: leaf.dropFields("hash", "sentences"))


def differing_sentences(tree: Column, other: Column) -> Column:
    """Like ``differing_paragraphs``, for sentences. ``sentence`` is one-based per paragraph."""

    def get_candidates(left: Column, right: Column) -> Column:
        return F.flatten(
            F.transform(_unmatched_paragraphs(left, right), _numbered_sentences)
        )

    unmatched = _unmatched_nodes(
        get_candidates(tree, other), get_candidates(other, tree)
    )
    return F.transform(unmatched, lambda sentence: sentence.dropFields("hash"))


def locate_edits(
    before: DataFrame, after: DataFrame, by_sentence: bool = False
) -> DataFrame:
    """Diff two fingerprinted versions of a corpus by ``doc_id``, without reading the texts.

    Returns ``doc_id``, ``change``, ``paragraph`` and ``length``, with a row for each paragraph
    ``removed`` (numbered as in ``before``) or ``added`` (numbered as in ``after``). If the roots
    differ but both versions have the same paragraphs, a single ``rearranged`` row is returned.
    Documents that have equal roots, have a null ID or exist in only one version are omitted.
    Duplicate IDs are deduplicated by keeping the lowest root hash.

    With ``by_sentence``, the diff is per sentence and a ``sentence`` column follows ``paragraph``.
    """
    diff_fn = differing_sentences if by_sentence else differing_paragraphs
    position_cols = ["paragraph", "sentence"] if by_sentence else ["paragraph"]

    def deduplicate_trees(documents: DataFrame, name: str) -> DataFrame:
        return documents.groupBy("doc_id").agg(
            F.min_by("tree", "tree.root").alias(name)
        )

    old, new = F.col("old"), F.col("new")
    pairs = deduplicate_trees(before, "old").join(
        deduplicate_trees(after, "new"), "doc_id"
    )
    changed_docs = pairs.filter(old["root"] != new["root"]).select(
        "doc_id",
        diff_fn(old, new).alias(REMOVED),
        diff_fn(new, old).alias(ADDED),
    )

    def tag_changes(change_type: str) -> Column:
        return F.transform(
            change_type, lambda leaf: leaf.withField("change", F.lit(change_type))
        )

    edits = changed_docs.select(
        "doc_id", F.inline_outer(F.concat(tag_changes(REMOVED), tag_changes(ADDED)))
    )
    return edits.fillna({"change": REARRANGED}).select(
        "doc_id", "change", *position_cols, "length"
    )


def _hash(level: str, content: Column) -> Column:
    return F.sha2(F.concat(F.lit(level), content), 256)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it is evaluated per element."""
    return F.transform(F.array(value), func)[0]


def _split_and_transform(
    items: Column,
    is_boundary: Callable[[Column, Column], Column],
    func: Callable[[Column, Column], Column],
) -> Column:
    """Split an array after each ``is_boundary(item, index)`` and apply ``func(chunk, start)``."""

    def get_chunk_stop(item: Column, index: Column) -> Column:
        return F.when(
            is_boundary(item, index) | (index + 1 == F.size(items)), index + 1
        )

    def transform_chunk(start: Column, stop: Column) -> Column:
        return func(F.slice(items, start + 1, stop - start), start)

    def transform_chunks(stops: Column) -> Column:
        return F.zip_with(
            F.slice(F.array_prepend(stops, 0), 1, F.size(stops)), stops, transform_chunk
        )

    return _bind_once(
        F.array_compact(F.transform(items, get_chunk_stop)), transform_chunks
    )


def _build_leaf(paragraph: Column) -> Column:
    def build_sentence_node(sentence: Column) -> Column:
        return F.struct(
            F.xxhash64(sentence).alias("hash"), F.length(sentence).alias("length")
        )

    return F.struct(
        _hash("P", paragraph).alias("hash"),
        F.length(paragraph).alias("length"),
        F.transform(_split_sentences(paragraph), build_sentence_node).alias(
            "sentences"
        ),
    )


def _split_sentences(paragraph: Column) -> Column:
    # Inserting line feeds is several times faster than splitting on a regex lookbehind.
    for delimiter in SENTENCE_ENDS:
        paragraph = F.replace(paragraph, F.lit(delimiter), F.lit(delimiter + "\n"))
    return F.filter(
        F.split(paragraph, "\n"), lambda part, index: (index == 0) | (part != "")
    )


def _build_sections(leaves: Column) -> Column:
    def is_section_end(leaf: Column, _: Column) -> Column:
        return (leaf["length"] == 0) | (leaf["hash"] < SECTION_BOUNDARY_THRESHOLD)

    def build_section(paragraphs: Column, start: Column) -> Column:
        digest = _hash("S", F.array_join(paragraphs["hash"], ""))
        return F.struct(
            digest.alias("hash"),
            (start + 1).alias("first"),
            paragraphs.alias("paragraphs"),
        )

    return _split_and_transform(leaves, is_section_end, build_section)


def _distinct_sentences(tree: Column) -> Column:
    """Pack each distinct sentence's hash and length into a long.

    Unlike structs, longs can be compared using hash sets in array operations.
    """

    def pack_sentence(sentence: Column) -> Column:
        return sentence["hash"].bitwiseAND(~LENGTH_MASK).bitwiseOR(sentence["length"])

    sentences = F.flatten(F.flatten(tree["sections"]["paragraphs"])["sentences"])
    return F.array_distinct(F.transform(sentences, pack_sentence))


def _sum_sentence_lengths(sentences: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(sentences, zero, lambda acc, x: acc + x.bitwiseAND(LENGTH_MASK))


def _numbered_paragraphs(section: Column) -> Column:
    return F.transform(
        section["paragraphs"],
        lambda leaf, n: leaf.withField("paragraph", section["first"] + n),
    )


def _numbered_sentences(leaf: Column) -> Column:
    def add_position(sentence: Column, index: Column) -> Column:
        return sentence.withField("paragraph", leaf["paragraph"]).withField(
            "sentence", index + 1
        )

    return F.transform(leaf["sentences"], add_position)


def _unmatched_paragraphs(tree: Column, other: Column) -> Column:
    def get_candidates(left: Column, right: Column) -> Column:
        sections = _unmatched_nodes(left["sections"], right["sections"])
        return F.flatten(F.transform(sections, _numbered_paragraphs))

    return _unmatched_nodes(get_candidates(tree, other), get_candidates(other, tree))


def _unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the nodes whose hash is absent from ``other_nodes``, preserving their order.

    All hashes are sorted together, which keeps the runtime near linear in the paragraph count.
    ``other_nodes`` get negative indices, so they sort first within each group of equal hashes.
    """

    def find_unmatched_indices(sorted_entries: Column) -> Column:
        groups = _split_and_transform(
            sorted_entries,
            lambda entry, index: entry["hash"]
            != F.get(sorted_entries, index + 1)["hash"],
            lambda group, _: group["place"],
        )
        return F.sort_array(
            F.flatten(F.filter(groups, lambda indices: indices[0] >= 0))
        )

    def anti_join(pair: Column) -> Column:
        left, right = pair[0], pair[1]
        entries = F.transform(
            F.concat(right["hash"], left["hash"]),
            lambda digest, n: F.struct(
                digest.alias("hash"), (n - F.size(right)).alias("place")
            ),
        )
        return F.transform(
            _bind_once(F.sort_array(entries), find_unmatched_indices),
            lambda index: left[index],
        )

    return _bind_once(F.array(nodes, other_nodes), anti_join)

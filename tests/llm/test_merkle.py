"""Tests for Merkle tree hashing (against a reference implementation), similarity and diffs."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from starmart.llm import merkle
from tests.compare import collect_sorted_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_df


def reference_merkle_root(text):
    def hash_node(level, parts):
        return sha256((level + "".join(parts)).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sections[-1].append(hash_node("P", paragraph))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_node("R", [hash_node("S", leaves) for leaves in sections if leaves])


def edits(spark, before, after, **options):
    trees = (
        merkle.fingerprint_documents(create_df(spark, rows)) for rows in (before, after)
    )
    return collect_sorted_rows(merkle.locate_edits(*trees, **options))


def test_root_hashes_match_reference_for_edge_cases(odd, empty):
    rows = (
        merkle.fingerprint_documents(odd)
        .select("text", "fingerprint", "first")
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (root, extra) == (reference_merkle_root(text), "theirs")
        for text, root, extra in rows
    )
    assert merkle.fingerprint_documents(empty).isEmpty()


def test_distinct_texts_have_distinct_root_hashes(spark):
    texts = [
        "",
        "\n",
        "\n\n",
        "a",
        "a\n",
        "\na",
        "a b",
        "a\nb",
        "a\n\nb",
        "b\na",
        "a\r\nb",
        "A",
    ]
    trees = merkle.fingerprint_documents(create_df(spark, enumerate(texts)))
    assert len(set(collect_sorted_rows(trees, "fingerprint"))) == len(texts)


def test_inserting_paragraph_changes_only_local_section_hashes(spark):
    lines = LONG_TEXT.split("\n")[:400]
    texts = ["\n".join(lines), "\n".join([*lines[:7], "new", *lines[7:]])]
    trees = merkle.fingerprint_documents(create_df(spark, enumerate(texts)))
    before, after = (
        set(hashes) for (hashes,) in trees.select("tree.sections.hash").collect()
    )
    assert len(before) > 30
    assert len(before - after) == 1


def test_similarity_is_fraction_of_characters_in_shared_sentences(spark):
    cases = [
        (None, "", 1),
        ("abc\nd", "d\nabc\nd", 1),
        ("abc\nd", "abc\nxyz", 0.6),
        ("abc", "abd", 0),
        ("", "\n", 0),
        ("One. Two? ", "One. Six! ", 0.5),
        ("One. Two.", "Two.\nOne. ", 1),
        ("Pi is 3.14", "Pi is 3.15", 0),
        ("你好。再见。", "你好。谢谢。", 0.5),
    ]
    rows = [(n, a, b) for n, (a, b, _) in enumerate(cases)]
    pairs = create_df(spark, rows, "n int, a string, b string")
    scores = pairs.select(
        "n", merkle.tree_similarity(*(merkle.build_merkle_tree(F.col(c)) for c in "ab"))
    )
    assert [value for _, value in collect_sorted_rows(scores)] == pytest.approx(
        [case[2] for case in cases]
    )


def test_locates_paragraph_level_edits(spark):
    lines = LONG_TEXT.split("\n")
    edited = ["first", *lines[:9000], "changed", *lines[9001:]]
    before = [
        (1, LONG_TEXT),
        (2, "a\nb"),
        (3, "same"),
        (4, None),
        (4, None),
        (5, "x"),
        (None, "x"),
    ]
    after = [
        (1, "\n".join(edited)),
        (2, "b\na"),
        (3, "same"),
        (4, "\nnew"),
        (None, "y"),
    ]
    assert edits(spark, before, after) == [
        (1, "added", 1, 5),
        (1, "added", 9002, 7),
        (1, "removed", 9001, len(lines[9000])),
        (2, "rearranged", None, None),
        (4, "added", 2, 3),
    ]
    assert edits(spark, [], after) == []


def test_locates_edit_in_document_with_many_paragraphs(spark):
    lines = list(map(str, range(200_000)))
    texts = ["\n".join(lines), "\n".join([*lines[:150_000], *lines[150_001:]])]
    assert edits(spark, [(1, texts[0])], [(1, texts[1])]) == [
        (1, "removed", 150_001, 6)
    ]


def test_locates_sentence_level_edits(spark):
    before = [
        (1, "Same.\nOne. Two! 𝄞?"),
        (2, "A. B. "),
        (3, None),
        (3, None),
        (None, "x"),
    ]
    after = [(1, "New\nSame.\nOne. Three! 𝄞?"), (2, "B. A. "), (3, "好。"), (None, "y")]
    assert edits(spark, before, after, by_sentence=True) == [
        (1, "added", 1, 1, 3),
        (1, "added", 3, 2, 7),
        (1, "removed", 2, 2, 5),
        (2, "rearranged", None, None, None),
        (3, "added", 1, 1, 2),
        (3, "removed", 1, 1, 0),
    ]
    assert edits(spark, [], after, by_sentence=True) == []


def test_locates_edit_in_very_long_paragraph(spark):
    text = "".join(f"Item {n}. " for n in range(200_000))
    edited = text.replace("Item 150000. ", "")
    actual = edits(spark, [(1, text)], [(1, edited)], by_sentence=True)
    assert actual == [(1, "removed", 1, 150_001, 13)]


def test_plan_has_no_python_udf_or_shuffle(odd, capsys):
    merkle.fingerprint_documents(odd).explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "Exchange"))

"""Tests for benchmark contamination detection. All questions are synthetic."""

import re
from itertools import product

import pytest

from starmart.llm import decontamination, queries
from starmart.llm.bloom import BloomFilter
from starmart.llm.corpus import read_table
from starmart.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from starmart.llm.templates import NAME, NUMBER, PLAIN, PRONOUN, UNIT, Tokens
from starmart.llm.words import SEGMENT_CHARS, Words
from tests.compare import collect_sorted_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_df, prose

ITEM_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{a} carries {n} {u} of flour to the market, where {b} buys {m} {v} of it. "
    "How much flour does {c} have left to sell?"
)
DEFAULT_QUESTION_PARAMS = {
    "a": "Anna",
    "b": "Ben",
    "c": "Anna",
    "n": 12,
    "m": 12,
    "u": "kg",
    "v": "kg",
}


def make_question(**overrides):
    return QUESTION_TEMPLATE.format(**DEFAULT_QUESTION_PARAMS | overrides)


def test_tokenizes_text_into_typed_slots():
    texts = [
        "Mary Ann walks 1,200.5 km to her school.",
        "Al walks twenty-one miles, to HIS school",
    ]
    tokens = Tokens.template(Words(texts))
    assert (
        tokens.kinds.tolist() == [NAME, PLAIN, NUMBER, UNIT, PLAIN, PRONOUN, PLAIN] * 2
    )
    first_hash, second_hash = tokens.hash_windows([0, 7], [7, 14])
    assert first_hash == second_hash


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(50_000).selectExpr("xxhash64(id) AS key")
    hashes = keys.toArrow()["key"].to_numpy().view("u8")
    candidates = BloomFilter.of(keys.filter("id < 1000"), "key").candidates(hashes)
    assert candidates[:1000].tolist() == list(range(1000))
    assert len(candidates) < 1050


def test_flags_reparameterized_items_only_if_substitutions_are_consistent(any_spark):
    other_numbers = {"n": "3.5", "m": "two"}
    texts = {
        1: make_question(),
        2: make_question().upper().replace(" ", "\n"),
        3: make_question(
            a="Mary Lou", c="Mary Lou", b="Tom", u="pounds", v="pounds", **other_numbers
        ),
        4: f"{make_question(a='Eve', c='Eve', **other_numbers)} or {make_question(a='Bo', c='Bo', n=1, m=2)}",
        5: make_question(a="Eve", c="Joe", **other_numbers),
        6: make_question(a="Eve", b="Eve", c="Eve", **other_numbers),
        7: make_question(a="Eve", c="Eve", u="tons", v="grams", **other_numbers),
        8: "Anna carries 12 kg of flour, and nobody asks how much she has left to sell.",
    }
    rows = [
        (doc_id, f"{prose(doc_id)} {text} {prose(9)}") for doc_id, text in texts.items()
    ]
    flags = flag_contaminated(
        create_df(any_spark, rows),
        create_df(any_spark, [(70, make_question())], ITEM_SCHEMA),
    )
    assert collect_sorted_rows(
        flags, "doc_id", "contaminated", "item_ids", "reparameterized"
    ) == [
        (1, True, [70], False),
        (2, True, [70], False),
        (3, True, [70], True),
        (4, True, [70], True),
        *((doc_id, False, [], False) for doc_id in (5, 6, 7, 8)),
    ]


def test_locates_leaks_across_segment_boundaries(spark):
    item = "Die große Straße führt über den Fluß bis zum alten Markt der Stadt"
    start = LONG_TEXT.index(" ", SEGMENT_CHARS - 30) + 1
    texts = [f"süß 𝄞 {item}.", f"{LONG_TEXT[:start]}{item.upper()} {LONG_TEXT} {item}"]
    leaks = find_leaks(
        create_df(spark, enumerate(texts)), create_df(spark, [(1, item)], ITEM_SCHEMA)
    )
    spans = collect_sorted_rows(leaks, "doc_id", "start", "stop")
    assert [texts[doc_id][start:stop] for doc_id, start, stop in spans] == [
        item,
        item.upper(),
        item,
    ]


def test_short_items_require_full_match_and_slot_only_templates_never_match(spark):
    items = [
        (1, "name the longest river on earth"),
        (2, "yes or no"),
        (3, "Al 1 Bo 2 Cy 3 " * 3),
    ]
    texts = [
        "so name the longest river on earth!",
        "the longest river on earth",
        "yes or no",
    ]
    documents = create_df(
        spark, enumerate([*texts, "Di 4 Ed 5 Fay 6 " * 3, "name the", texts[1][4:]])
    )
    leaks = find_leaks(documents.coalesce(1), create_df(spark, items, ITEM_SCHEMA))
    assert collect_sorted_rows(leaks, "doc_id") == [(0,)]


def test_widens_slot_heavy_windows(spark):
    template = "{} runs {} km in 30 minutes. Eve runs {} km in 45 minutes. {} runs {} km in 70 minutes."
    item = template.format("Tom", 5, 8, "Ben", 12)
    variant = template.format("Al", 6, 9, "Bo", 13)
    items = [(1, f"{item} Who wins?"), (2, f"{item} {prose(1, 20)}")]
    texts = [
        variant,
        template.format("Al", 6, 9, "Al", 13),
        variant.replace("runs", "swims"),
    ]
    rows = [(n, f"{prose(2)} {text} {prose(3)}") for n, text in enumerate(texts)]
    leaks = find_leaks(
        create_df(spark, rows).coalesce(1),
        create_df(spark, items, ITEM_SCHEMA).coalesce(1),
    )
    assert collect_sorted_rows(leaks, "doc_id", "item_id", "reading") == [
        (0, n, "template") for n in (1, 2)
    ]


def test_shared_window_matches_every_item_containing_it(spark):
    items = create_df(
        spark,
        [(n, f"{prose(1, 12)} {prose(n, 12)}") for n in range(5, 300)],
        ITEM_SCHEMA,
    )
    documents = create_df(spark, [(n, prose(1, 12)) for n in range(100)])
    leaks = find_leaks(documents, items)
    assert collect_sorted_rows(leaks, "doc_id", "item_id") == list(
        product(range(100), range(5, 300))
    )


def test_checks_slots_against_every_item_sharing_a_template(any_spark, monkeypatch):
    # Make every shared window a hot key to exercise the salted join.
    monkeypatch.setattr(decontamination, "PAIRS_PER_SALT", 1)
    items = [
        (1, make_question()),
        (2, make_question(c="Ben")),
        (3, make_question(b="Jo", c="Jo", n=7)),
    ]
    numbers = {"n": 7, "m": 3}
    texts = [
        make_question(a="Eve", b="Tom", c=name, **numbers)
        for name in ("Tom", "Eve", "Al")
    ]
    documents = create_df(any_spark, enumerate(texts))
    benchmark = create_df(any_spark, items, ITEM_SCHEMA)
    leaks = collect_sorted_rows(
        find_leaks(documents, benchmark), "doc_id", "item_id", "changed_slots"
    )
    assert leaks == [(0, 2, 4), (0, 3, 3), (1, 1, 4)]
    assert collect_sorted_rows(drop_contaminated(documents, benchmark), "doc_id") == [
        (2,)
    ]


def test_evaluates_edge_case_rows_independently(spark, odd, empty):
    items = [
        (1, prose(1)),
        (1, prose(1)),
        (None, prose(2)),
        (3, prose(4)),
        (4, None),
        (5, ""),
    ]
    benchmark = create_df(spark, items, ITEM_SCHEMA)
    flags = collect_sorted_rows(
        flag_contaminated(odd, benchmark), "contaminated", "doc_id", "found"
    )
    assert len(flags) == len(EDGE_CASE_ROWS)
    assert [row[1:] for row in flags if row[0]] == [
        (n, "theirs") for n in (None, 7, 8, 8)
    ]
    clean_df = drop_contaminated(odd, benchmark)
    assert clean_df.columns == odd.columns
    assert collect_sorted_rows(odd.exceptAll(clean_df), "doc_id") == [
        (None,),
        (7,),
        (8,),
        (8,),
    ]
    assert drop_contaminated(odd, benchmark.limit(0)).count() == len(EDGE_CASE_ROWS)
    assert flag_contaminated(empty, benchmark).isEmpty()
    with pytest.raises(ValueError, match="at least"):
        find_leaks(odd, benchmark, window=4)


def test_query_matches_naive_ngram_search_without_reparameterization(spark, corpus):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 10]) for start in range(len(words) - 9)}

    items = read_table(spark, corpus, "benchmark").collect()
    benchmark_ngrams = set().union(*(extract_ngrams(item.text) for item in items))
    documents = collect_sorted_rows(
        read_table(spark, corpus, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, bool(extract_ngrams(text) & benchmark_ngrams))
        for doc_id, text in documents
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    actual = queries.benchmark_contamination(spark, corpus)
    assert collect_sorted_rows(actual, "doc_id", "contaminated") == expected

"""Tests for the string kernel and kernel-based language identification."""

import numpy as np
import pytest

from starmart.llm import queries, string_kernel
from starmart.llm.corpus import read_table
from starmart.llm.language import (
    LanguageModel,
    identify_language,
    filter_by_language,
    split_passages,
)
from tests.compare import collect_sorted_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, SYLLABLES, create_df, prose


@pytest.fixture(scope="module")
def model(spark):
    languages = [*SYLLABLES, "aa", "aa"] * 40
    rows = [
        (n, prose(n, lang=lang), lang) for n, lang in enumerate(languages, start=100)
    ]
    return LanguageModel.fit(create_df(spark, rows + EDGE_CASE_ROWS))


def test_kernel_counts_shared_ngrams_of_all_lengths():
    def extract_ngrams(text):
        padded = f" {text}   "
        return {
            padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - n + 1)
        }

    left = extract_ngrams("banana split")
    right = extract_ngrams("a bandana")
    vectors = string_kernel.presence(["Banana-Split", "", "a bandana"])
    assert vectors[0] @ vectors[0] == pytest.approx(1)
    assert vectors[0] @ vectors[2] == pytest.approx(
        len(left & right) / (len(left) * len(right)) ** 0.5
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_passages_are_landmarks():
    examples = [(prose(n, 20, lang), lang) for n, lang in enumerate([*SYLLABLES] * 5)]
    x_train = string_kernel.presence([passage for passage, _ in examples])
    dual_coef = np.linalg.solve(
        x_train @ x_train.T + 0.1 * np.eye(15), np.tile(np.eye(3), (5, 1))
    )
    test_texts = [prose(99, 20, lang) for lang in SYLLABLES]
    model = LanguageModel.from_examples(examples, landmarks=15, ridge=0.1)
    expected = string_kernel.presence(test_texts) @ x_train.T @ dual_coef
    assert string_kernel.times(test_texts, model.weights) == pytest.approx(
        expected, abs=1e-4
    )


def test_prediction_uses_full_text(spark, model):
    texts = [
        prose(1, 3, "bb").upper(),
        prose(2, 1000, "aa") + prose(3, 3000, "cc"),
        "你好，世界",
    ]
    documents = create_df(
        spark, [(n, text, "misleading") for n, text in enumerate(texts)]
    )
    assert collect_sorted_rows(
        identify_language(documents, model), "doc_id", "lang_pred"
    )[:2] == [
        (0, "bb"),
        (1, "cc"),
    ]
    assert collect_sorted_rows(filter_by_language(documents, model), "doc_id") == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_language(documents, model, wanted=["cc"]), "doc_id"
    ) == [(1,)]
    assert "".join(split_passages(LONG_TEXT)) == LONG_TEXT


def test_only_texts_without_letters_are_undetermined(odd, empty, model):
    predictions = identify_language(odd, model)
    assert predictions.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    undetermined = collect_sorted_rows(
        predictions.filter("lang_pred = 'und'"), "doc_id", "score"
    )
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1, 2, 3, 4)]
    assert filter_by_language(odd, model).exceptAll(odd).isEmpty()
    assert identify_language(empty, model).isEmpty()


def test_fit_handles_zero_or_one_language(odd, empty):
    for documents, language in [
        (odd, "aa"),
        (empty, "und"),
        (odd.filter("doc_id = 4"), "und"),
    ]:
        [prediction] = (
            LanguageModel.fit(documents).predictions([b"kalo mitu"]).to_pylist()
        )
        assert prediction["language"] == language


def test_held_out_accuracy(spark, corpus):
    predictions = queries.document_languages(spark, corpus).filter("held_out")
    documents = read_table(spark, corpus, "documents")
    pairs = collect_sorted_rows(
        predictions.join(documents, "doc_id"), "lang_pred", "lang"
    )
    assert np.mean([predicted == label for predicted, label in pairs]) >= 0.98

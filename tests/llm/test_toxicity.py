"""Tests for the toxicity classifier chain. All toxic samples are synthetic."""

import numpy as np
import pytest

from starmart.llm import queries, words
from starmart.llm.classifier_chain import (
    ClassifierChain,
    Features,
    Link,
    predict_out_of_fold,
)
from starmart.llm.corpus import read_table
from starmart.llm.toxicity import ToxicityModel, score_toxicity
from tests.compare import collect_sorted_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_df, prose

TOXIC_PHRASES = [
    "idiot moron stupid",
    "worthless pathetic loser",
    "scum vermin filth",
    *[""] * 7,
]
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    return create_df(
        spark, [(n, f"{prose(n)} {TOXIC_PHRASES[n % 10]}") for n in range(100, 500)]
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(
        training, training.selectExpr("doc_id", "doc_id % 10 < 3 AS toxic")
    )


def test_detects_each_category_within_surrounding_text(spark, model):
    rows = [
        (n, f"{prose(n, 40)} {phrase.upper()}! {prose(9, 40)}")
        for n, phrase in enumerate(TOXIC_PHRASES)
    ]
    scored = score_toxicity(create_df(spark, rows[:4]), model)
    columns = [f"{category}_score > 0.5" for category in model.categories]
    assert collect_sorted_rows(scored.selectExpr("doc_id", *columns, "is_toxic")) == [
        (0, True, False, False, True, True),
        (1, False, True, False, True, True),
        (2, False, False, True, True, True),
        (3, False, False, False, False, False),
    ]


def test_flags_toxic_suffix_of_long_text_but_not_single_word(model):
    texts = [
        f"{LONG_TEXT[:150_000]} {suffix}"
        for suffix in ("idiot", f"{' '.join(TOXIC_PHRASES)} " * 300)
    ]
    assert list(model.chain.probabilities(texts)[:, -1] > 0.5) == [False, True]


def test_detects_toxic_passage_anywhere_in_long_text(model):
    passage = " ".join(f"{prose(n)} {TOXIC_PHRASES[0]}" for n in range(3))
    offsets = (0, 5_000, words.SEGMENT_CHARS - 800, len(LONG_TEXT))
    texts = [
        f"{LONG_TEXT[:offset]} {passage} {LONG_TEXT[offset:]}" for offset in offsets
    ]
    predictions = model.chain.probabilities([LONG_TEXT, "", passage, *texts]) > 0.5
    assert predictions.tolist() == [[False] * 4] * 2 + [[True, False, False, True]] * 5


def test_chained_classifiers_use_earlier_predictions(model):
    assert [len(link.chain_weights) for link in model.chain.links] == [0, 1, 2, 3]
    last_link = model.chain.links[-1]
    benign_features = Features.of([prose(1)] * 2)
    low_score, high_score = last_link.probabilities(
        benign_features, np.array([[0, 0, 0], [1, 1, 1]])
    )
    assert low_score < 0.5 < high_score


def test_out_of_fold_predictions_do_not_leak_labels():
    # Texts n and n + 40 are in the same fold and share a word that appears in no other text.
    features = Features.of([f"w{n % 40}" for n in range(80)])
    labels = (np.arange(80) % 40 < 8).astype(float)
    fit_args = (features, np.zeros((80, 0)), labels, np.ones(80))
    assert Link.fit(*fit_args).probabilities(*fit_args[:2])[:8].min() > 0.8
    assert predict_out_of_fold(*fit_args, folds=4).max() < 0.3


def test_fit_ignores_missing_labels():
    texts = ["bad"] * 30 + ["fine"] * 10
    labels = np.array([[1.0]] * 5 + [[np.nan]] * 25 + [[0.0]] * 10)
    chain = ClassifierChain.fit(texts, labels, np.ones(40), folds=2)
    assert chain.probabilities(["bad"])[0, 0] > 0.9


def test_features_are_independent_of_segment_size(monkeypatch):
    texts = [prose(1), "", prose(2, 500), prose(3, 3)]
    expected = Features.of(texts)
    monkeypatch.setattr(words, "SEGMENT_CHARS", 64)
    for name, values in vars(Features.of(texts)).items():
        assert np.array_equal(values, getattr(expected, name))


def test_edge_case_rows_are_not_flagged_as_toxic(odd, empty, model):
    predictions = collect_sorted_rows(score_toxicity(odd, model), "is_toxic", "key")
    assert predictions == [(False, "theirs")] * len(EDGE_CASE_ROWS)
    assert score_toxicity(empty, model).isEmpty()


@pytest.mark.parametrize(
    "labels", [[], [(7, 0), (7, 0), (None, 1), (2, None), (404, 1)]]
)
def test_predicts_non_toxic_without_positive_examples(spark, odd, labels):
    model = ToxicityModel.fit(odd, create_df(spark, labels, LABEL_SCHEMA))
    assert model.chain.probabilities(TOXIC_PHRASES).max() < 0.1


def test_rejects_category_without_labels_or_seed_words(spark, training):
    with pytest.raises(ValueError, match="threat"):
        ToxicityModel.fit(
            training, create_df(spark, [], LABEL_SCHEMA), categories=["threat", "toxic"]
        )


def test_held_out_accuracy(spark, corpus):
    labels = read_table(spark, corpus, "labels")
    scored = queries.toxicity_scores(spark, corpus).join(labels, "doc_id")
    y_pred, y_true = np.array(
        collect_sorted_rows(scored.filter("held_out"), "is_toxic", "toxic"), bool
    ).T
    assert y_pred[y_true].mean() >= 0.85
    assert y_pred[~y_true].mean() <= 0.02

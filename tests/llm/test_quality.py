"""Tests for the byte-level quality classifier. The low-quality samples are synthetic."""

import numpy as np
import pytest

from starmart.llm import queries
from starmart.llm.byte_network import CHUNK_BYTES, FILTER_WIDTH, ByteNetwork, Chunks
from starmart.llm.corpus import read_table
from starmart.llm.quality import QualityModel, filter_by_quality, score_quality
from tests.compare import collect_sorted_rows
from tests.llm.samples import LONG_TEXT, EDGE_CASE_ROWS, create_df, prose

LABEL_SCHEMA = "doc_id long, quality int"


def make_low_quality_text(seed):
    return prose(seed, 10 * (seed % 40)) + " " + prose(-seed, 30).replace(" ", "### ")


@pytest.fixture(scope="module")
def model(spark):
    documents = create_df(
        spark,
        [
            (n, prose(n, n % 200) if n % 2 else make_low_quality_text(n))
            for n in range(400)
        ],
    )
    labels = documents.selectExpr("doc_id", "doc_id % 2 AS quality")
    return QualityModel.fit(documents, labels, steps=100)


@pytest.mark.parametrize(
    "length", [9, CHUNK_BYTES - 1, CHUNK_BYTES, CHUNK_BYTES + 1, 999]
)
def test_chunks_cover_all_byte_windows_without_crossing_texts(length):
    text = (
        np.random.default_rng(length)
        .integers(255, size=length, dtype=np.uint8)
        .tobytes()
    )
    chunks = Chunks.of([b"before", text, b"after"])
    actual = {window.tobytes() for chunk in chunks.windows[1:-1] for window in chunk}
    expected = {
        text[start : start + FILTER_WIDTH] for start in range(length - FILTER_WIDTH + 1)
    }
    assert {window for window in actual if b"\xff" not in window} == expected


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in ByteNetwork.untrained().weights.items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    texts = [prose(1).encode(), b"", b"ab" * 200]
    labels = np.array([1, 0, 0])
    sample_weights = np.array([1, 2, 0.5])

    def compute_loss(name, step):
        probs = ByteNetwork(weights | {name: weights[name] + step}).probabilities(texts)
        return -np.mean(sample_weights * np.log(np.where(labels, probs, 1 - probs)))

    for name, gradient in (
        ByteNetwork(weights).gradients(texts, labels, sample_weights).items()
    ):
        step = rng.normal(0, 1e-7, shapes[name])
        loss_delta = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_detects_low_quality_content_at_end_of_long_text(spark, model):
    texts = [
        prose(1001),
        make_low_quality_text(1000),
        LONG_TEXT,
        LONG_TEXT + make_low_quality_text(1000),
    ]
    documents = create_df(spark, enumerate(texts))
    assert collect_sorted_rows(filter_by_quality(documents, model), "doc_id") == [
        (0,),
        (2,),
    ]


def test_scores_are_independent_of_batching(model):
    texts = [prose(1).encode(), b"", make_low_quality_text(2).encode()]
    unbatched_scores = [model.network.probabilities([text])[0] for text in texts]
    assert model.network.probabilities(texts) == pytest.approx(
        unbatched_scores, abs=1e-6
    )


def test_scores_all_edge_case_rows(odd, empty, model):
    rows = score_quality(odd, model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({round(row.score, 5) for row in rows if not row.text}) == 1
    filtered = filter_by_quality(odd, model)
    assert filtered.exceptAll(odd).isEmpty()
    assert filtered.count() == sum(row.predicted for row in rows)
    assert score_quality(empty, model).isEmpty()


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 1), ([(404, 0)], 1), ([(7, 1), (8, None)], 1), ([(1, 0)], 0)],
)
def test_score_is_constant_with_fewer_than_two_classes(spark, odd, labels, score):
    model = QualityModel.fit(odd, create_df(spark, labels, LABEL_SCHEMA))
    assert model.scores([b"anything", b""]).to_pylist() == [score, score]


def test_held_out_accuracy(spark, corpus):
    labels = read_table(spark, corpus, "labels")
    scored = queries.quality_scores(spark, corpus).join(labels, "doc_id")
    y_pred, y_true = np.array(
        collect_sorted_rows(scored.filter("held_out"), "predicted", "quality"), bool
    ).T
    assert y_pred[y_true].mean() >= 0.98
    assert y_pred[~y_true].mean() <= 0.1

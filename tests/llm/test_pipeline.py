"""Tests for the five pipeline stages on a synthetic corpus with one defect type per filter."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from starmart.llm import queries
from starmart.scratch import materialize
from starmart.session import run_concurrently
from tests.compare import collect_sorted_rows
from tests.llm.samples import SYLLABLES, create_df, prose

CLEAN = set(range(100, 190))
JUNK = set(range(200, 230))
UNKNOWN_SCRIPT, COPY, NEAR_COPY, LEAK = range(300, 304)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("planted")
    languages = list(SYLLABLES)
    rows = [
        (n, prose(n, 60, languages[n % 3]), languages[n % 3]) for n in CLEAN - {102}
    ]
    rows += [(n, prose(n).replace(" ", "### "), "aa") for n in JUNK]
    rows += [
        (102, prose(102, 3000), "aa"),
        (UNKNOWN_SCRIPT, "天地玄黄 宇宙洪荒 日月盈昃 辰宿列张 " * 5),
        (COPY, rows[0][1], rows[0][2]),
        (NEAR_COPY, prose(102, 3000) + " kalo", "aa"),
        (LEAK, f"{prose(7)} {prose(8, 20)} {prose(9)}", "aa"),
    ]
    labels = [(doc_id, int(doc_id not in JUNK)) for doc_id, *_ in rows]
    tables = {
        "documents": create_df(spark, rows),
        "labels": create_df(spark, labels, "doc_id long, quality int"),
        "benchmark": create_df(spark, [(1, prose(8, 20))], "item_id long, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def ids(documents):
    return {doc_id for (doc_id,) in documents.select("doc_id").collect()}


def test_each_stage_drops_only_expected_documents(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    expected_drops = [JUNK, {UNKNOWN_SCRIPT}, {COPY, NEAR_COPY}, {LEAK}, set()]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, expected_drops, strict=True
    ):
        result = materialize(stage(spark, docs, planted))
        assert ids(docs) - ids(result) == dropped_ids, name
        assert name == "packing" or result.exceptAll(docs).isEmpty()
        docs = result
    assert ids(docs) == CLEAN
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, planted)
    ) == collect_sorted_rows(docs)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, planted, odd, empty, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result, empty_result = run_concurrently(
        spark, lambda: stage(spark, odd, planted), lambda: stage(spark, empty, planted)
    )
    assert {6, 7, 8, None} <= ids(result)
    assert name == "packing" or result.columns == odd.columns
    assert empty_result.isEmpty()


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_components, queries.stored_token_ids]
)
def test_query_recovers_from_lost_shuffle_files(large_spark, planted, query):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    expected = collect_sorted_rows(query(large_spark, planted))
    tracker = large_spark._jsc.sc().env().mapOutputTracker()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: collect_sorted_rows(query(large_spark, planted)))
        for attempt in range(1, 30):
            if wait([future], timeout=attempt / 10).not_done:
                tracker.removeOutputsOnHost(large_spark.conf.get("spark.driver.host"))
    assert future.result() == expected

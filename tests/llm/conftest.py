"""Input fixtures that every text operator must handle."""

import pytest
from pyspark.sql import functions as F

from starmart.scratch import materialize
from tests.llm.samples import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, create_df


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case rows, with extra columns whose names collide with those the operators use."""
    extra_columns = (F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    return materialize(create_df(spark, EDGE_CASE_ROWS).select("*", *extra_columns))


@pytest.fixture(scope="session")
def empty(odd):
    return materialize(odd.limit(0))


@pytest.fixture(scope="session")
def corpus(data_dir):
    return f"{data_dir}/sf0.01"

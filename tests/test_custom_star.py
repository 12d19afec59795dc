"""Tests for incremental loads of a custom star schema."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starmart.operators.constraints import ConstraintError
from starmart.operators.dimensions import Dimension
from starmart.plans.custom_star import DimensionFeed, FactFeed, load_star
from starmart.queries import other_schema
from starmart.queries.other_schema import FIRST_RUN, LAST_RUN
from tests.compare import collect_sorted_rows
from tests.shop import IN_1, IN_2, RUN_1, RUN_2, RUN_3


def test_incremental_facts_match_full_load_and_use_load_time_dimension_versions(
    shop, ask
):
    def add_row(table, *values):
        shop.add(table, **dict(zip(table.columns, values, strict=True)))

    add_row(other_schema.CUSTOMER, 1, "Ann", 404)
    add_row(other_schema.PART, 1, "Saw", "Steel")
    add_row(other_schema.ORDERS, 1, 1, 100.0, datetime(1999, 12, 31), "low")
    add_row(other_schema.ORDERS, 2, 1, 50.0, datetime(2000, 1, 1), "high")
    for _ in range(2):
        add_row(other_schema.LINEITEM, 1, 1, 2.0, 10.0, 0.25, None, 1)
    add_row(other_schema.LINEITEM, 2, 1, 0.0, 5.0, 0.5, datetime(1995, 1, 1), 1)
    add_row(other_schema.LINEITEM, 2, 1, 1.0, 7.0, 0.5, datetime(2003, 1, 1), 2)
    assert ask(other_schema.load_star_from_other_schema) == [
        (1999, 12, None, "Steel", 1, 2, 100, 20, 0.25),
        (2000, 1, None, "Steel", 1, 1, 50, 5, None),
    ]
    columns = (
        "order_id",
        "amount",
        "loaded_at",
        "priority",
        "version_start",
        "version_end",
    )
    assert ask(other_schema.incremental_load_other_schema, *columns) == [
        *[(1, 10, FIRST_RUN, "low", FIRST_RUN, LAST_RUN)] * 2,
        (2, 5, LAST_RUN, "high", LAST_RUN, None),
    ]


def test_load_raises_on_duplicate_facts_or_job_time_before_watermark(spark, store):
    rows = [(1, "a", IN_1), (2, "?", IN_1), (3, "a", IN_2)]
    visits = spark.createDataFrame(rows, "visit long, shop string, day timestamp_ntz")
    shops = DimensionFeed(
        "shops", Dimension("shop", "shop_key"), visits.select("shop").limit(1)
    )
    facts = FactFeed(visits, ["visit"], {"day_key": F.col("day")}, window_column="day")
    date_range = (date(2020, 1, 1), date(2021, 12, 31))
    load_star(store, facts, [shops], date_range, RUN_1)
    with pytest.raises(ConstraintError, match="duplicate_rows=1"):
        load_star(store, replace(facts, window_column=None), [shops], date_range, RUN_3)
    with pytest.raises(ValueError, match="before the watermark"):
        load_star(store, facts, [shops], date_range, IN_1)
    tables = load_star(store, facts, [shops], date_range, RUN_2)
    assert collect_sorted_rows(tables["facts"], "visit", "shop_key") == [(1, 1), (3, 1)]
    assert collect_sorted_rows(tables["rejects"], "visit", "error_description") == [
        (2, "shops")
    ]

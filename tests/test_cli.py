"""Tests for the CLI against a persisted warehouse."""

import pytest

from starmart import cli
from starmart.plans import staging
from starmart.plans.load import run_load
from starmart.plans.model import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, RUN_LOG
from starmart.queries.scenario import LAST_RUN, build_star_preview
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource
from starmart.sources.store import TableStore
from tests.compare import assert_results_equal, collect_sorted_rows
from tests.shop import IN_1, IN_2


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture(scope="module")
def loaded(spark, data_dir, tmp_path_factory):
    """Load a warehouse and return the source and warehouse directories."""
    source_dir = f"{data_dir}/sf0.001"
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    run_load(
        ParquetSource(spark, source_dir),
        TableStore(spark, warehouse_dir),
        job_time=LAST_RUN,
    )
    return source_dir, warehouse_dir


@pytest.mark.parametrize("name", cli.REPORTS)
def test_reports_on_persisted_star_match_preview(spark, loaded, tmp_path, name):
    source_dir, warehouse_dir = loaded
    output = str(tmp_path / "report")
    cli.main(["report", name, "--warehouse", warehouse_dir, "--output", output])
    preview = cli.REPORTS[name](build_star_preview(spark, source_dir))
    assert_results_equal(spark.read.parquet(output), preview.toArrow())


def test_warehouse_lifecycle_from_create_to_reset(shop, store, capsys):
    shop.sale(1)
    shop.sale(2, modified_date=None)
    shop.sale(3, customer_id=404)
    source = ["--source", shop.source().folder]
    warehouse = ["--warehouse", store.root.path]

    def run_cli(*args):
        cli.main(args)
        return capsys.readouterr().out

    run_cli("create", *warehouse)
    assert "404" in run_cli("check", "references", *source)
    log = run_cli("load", "--initial", "--job-time", "2021-01-01", *source, *warehouse)
    assert "facts_added" in log
    assert "2022-01-01" in run_cli(
        "catch-up", "2021-01-01", "2022-01-01", *source, *warehouse
    )
    assert "not_loaded" in run_cli("reconcile", "--explain", *source, *warehouse)
    run_cli("backfill", *source, *warehouse)
    assert "customer" in run_cli("replay", *source, *warehouse)
    run_cli("reload-year", "2020", *source, *warehouse)
    assert "|equal" in run_cli("reconcile", *source, *warehouse)
    run_cli("refresh-summary", *warehouse)
    assert "200.0000" in run_cli(
        "sql", "SELECT total_sales FROM monthly_summary", *warehouse
    )
    assert "facts_since_2020" in run_cli("audit", "--since-year", "2020", *warehouse)
    run_cli("compact", *warehouse)
    assert "stg_order_line" in run_cli("obsolete", *warehouse)
    assert len(store.read(RUN_LOG).inputFiles()) == 1
    run_cli("reset", "star", *warehouse)
    assert store.read(FACT_SALES).isEmpty()


def test_cli_exposes_load_rules_and_order_edits(shop, store, capsys):
    shop.sale(1, order_date=IN_1.replace(hour=9))
    [product], [line] = shop.rows[src.PRODUCT.name], shop.rows[src.ORDER_LINE.name]
    edit_metadata = {"edit_id": 1, "modified_date": IN_2}
    shop.add(src.PRODUCT_EDITS, **product | edit_metadata, color="")
    shop.add(src.ORDER_LINE_EDITS, **line | edit_metadata, is_deleted=True)
    path_args = ["--source", shop.source().folder, "--warehouse", store.root.path]

    def run_cli(*args):
        cli.main([*args, *path_args])
        return capsys.readouterr().out

    for job_time in ("2021-01-01", "2022-01-01"):
        run_cli(
            "load",
            "--job-time",
            job_time,
            "--edits",
            "--any-time",
            "--strict-nulls",
            "--strict",
        )
    assert collect_sorted_rows(store.read(DIM_PRODUCT), "color") == [(None,), ("",)]
    assert "|equal" in run_cli("reconcile", "--edits")
    assert "line_deleted" in run_cli("stale-facts")
    assert "deleted" in run_cli("apply-edits")
    assert store.read(FACT_SALES).isEmpty()


def test_all_streams_write_to_same_warehouse(shop, store):
    shop.sale(1)
    path_args = ["--source", shop.source().folder, "--warehouse", store.root.path]
    cli.main(["load-dimensions", *path_args])
    for name in cli.STREAMS:
        cli.main(["stream", name, *path_args])
    for table in (
        FACT_SALES,
        DIM_CUSTOMER,
        staging.ORDER_LINE.table,
        *cli.STREAMED_TABLES,
    ):
        assert store.read(table).count() == 1


def test_builtin_queries_are_listed_and_run_by_name(shop, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    assert "top_orders\n    The 100 largest orders" in capsys.readouterr().out
    cli.main(["query", "format_customer_names", shop.source().folder])
    assert "Ann Lee" in capsys.readouterr().out

"""Load, repair, check and report on a sales warehouse from the command line."""

import argparse
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starmart.plans import (
    analysis,
    monthly_sales,
    order_changes,
    quality,
    repairs,
    verification,
    warehouse,
)
from starmart.plans.load import LoadConfig, load_dimensions, run_load, run_schedule
from starmart.plans.model import CALENDAR_RANGE, RUN_LOG
from starmart.plans.products import DEFAULT_LANGUAGE
from starmart.plans.star import StarSchema
from starmart.queries import catalog
from starmart.session import build_session
from starmart.sources import order_tables as src
from starmart.sources.jdbc import JdbcSource
from starmart.sources.source import EditedSource, ParquetSource, Source
from starmart.sources.store import TableStore
from starmart.sources.upkeep import obsolete_files
from starmart.streaming import corrections, dimensions, orders

# Settings under this prefix become JDBC options, which keeps passwords out of the command line.
JDBC_SETTINGS = "spark.starmart.jdbc."

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    "monthly": monthly_sales.from_star,
    "daily": analysis.daily_sales,
    "weekly": analysis.weekly_flow,
    "rollup": analysis.rollup,
    "year-over-year": analysis.year_over_year,
    "top-products": analysis.top_products,
    "customers": analysis.customer_summary,
    "orders": analysis.order_headers,
    "open-orders": analysis.open_orders,
    "restated-categories": analysis.restated_categories,
    "integrity": verification.integrity,
}
SOURCE_CHECKS: dict[str, Callable[[Source], DataFrame]] = {
    "fit": quality.misfit_values,
    "keys": quality.broken_keys,
    "references": quality.broken_references,
    "lookups": quality.ambiguous_lookups,
    "totals": quality.unbalanced_orders,
}
STREAMS = (
    "staging",
    "facts",
    "customers",
    "prices",
    "orders",
    "monthly",
    "corrections",
)
STREAMED_TABLES = (
    dimensions.PRICE_HISTORY,
    orders.ORDER_STATES,
    orders.CATEGORY_MONTHS,
    corrections.CUSTOMER_YEARLY_TOTALS,
)
STREAM_STATE = (
    dimensions.PRICE_POINTS,
    orders.WAITING_LINES,
    orders.MATCHED_LINES,
    orders.COUNTED_LINES,
    orders.UNCOUNTED_LINES,
    orders.COUNTED_ENTRIES,
    corrections.CURRENT_LINES,
    corrections.CURRENT_ORDERS,
)
ALL_TABLES = (*warehouse.TABLES, *STREAMED_TABLES, *STREAM_STATE)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command and print its result, if any, or write it to ``--output``."""
    options = _build_parser().parse_args(argv)
    result_df = _run_command(build_session(), options)
    if result_df is None:
        return
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(options.show, truncate=False)


def _run_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame | None:
    source = _open_source(spark, options.source) if "source" in options else None
    store = TableStore(spark, options.warehouse) if "warehouse" in options else None
    config_keys = (field.name for field in fields(LoadConfig) if field.name in options)
    config = LoadConfig(**{name: getattr(options, name) for name in config_keys})
    match options.command:
        case "create":
            warehouse.create(store, (options.first_day, options.last_day))
        case "load":
            run_load(
                source,
                store,
                config,
                initial=options.initial,
                job_time=options.job_time,
            )
            return store.read(RUN_LOG).orderBy("job_time", ascending=False)
        case "catch-up":
            run_schedule(source, store, options.job_times, config)
            return store.read(RUN_LOG).orderBy("job_time", ascending=False)
        case "load-dimensions":
            load_dimensions(source, store, config)
        case "stream":
            _start_stream(options.name, source, store, options.every).awaitTermination()
        case "reset":
            warehouse.reset(store, options.scope)
        case "backfill":
            return repairs.backfill(source, store).facts
        case "replay":
            return repairs.replay_rejects(source, store)
        case "reload-year":
            repairs.reload_year(source, store, options.year)
        case "stale-facts":
            return order_changes.stale_facts(
                source, StarSchema.stored(store.snapshot())
            )
        case "apply-edits":
            return order_changes.apply_order_edits(source, store)
        case "roll-forward":
            return order_changes.roll_forward(source, options.closes)
        case "compact":
            warehouse.compact_tables(store, ALL_TABLES)
        case "obsolete":
            return obsolete_files(store, options.keep_versions)
        case "refresh-summary":
            monthly_sales.refresh_summary(store, options.full)
        case "report":
            return REPORTS[options.name](StarSchema.stored(store.snapshot()))
        case "audit":
            return warehouse.compute_audit_metrics(store.snapshot(), options.since_year)
        case "reconcile":
            current_source = EditedSource(source) if options.edits else source
            return _reconcile_monthly_sales(
                current_source, StarSchema.stored(store.snapshot()), options.explain
            )
        case "check":
            return SOURCE_CHECKS[options.name](source)
        case "query":
            return catalog.QUERIES[options.name](spark, options.folder)
        case "sql":
            store.snapshot().register_views(*ALL_TABLES)
            return spark.sql(options.statement)
    return None


def _reconcile_monthly_sales(
    source: Source, star: StarSchema, explain: bool
) -> DataFrame:
    if explain:
        return verification.classify_report_differences(source, star)
    return monthly_sales.compare_reports(
        monthly_sales.build_source_report(source), monthly_sales.from_star(star)
    )


def _start_stream(
    name: str, source: Source, store: TableStore, every: str | None
) -> StreamingQuery:
    if not isinstance(source, ParquetSource):
        raise SystemExit("Streams read files, so --source must be a folder")
    stream = source.stream
    match name:
        case "staging":
            watermark = warehouse.read_watermark(store.snapshot())
            return orders.stage_lines(stream(src.ORDER_LINE), store, watermark, every)
        case "facts":
            return orders.load_facts(stream(src.ORDER_LINE), source, store, every=every)
        case "customers":
            return dimensions.upsert_customers(
                stream(src.CUSTOMER_EDITS), source, store, every
            )
        case "prices":
            return dimensions.version_prices(
                stream(src.PRODUCT_EDITS), source, store, every
            )
        case "orders":
            headers = stream(src.ORDER_HEADER)
            lines = stream(src.ORDER_LINE)
            return orders.match_orders(headers, lines, store, every)
        case "corrections":
            edit_streams = stream(src.ORDER_HEADER_EDITS), stream(src.ORDER_LINE_EDITS)
            return corrections.correct_customer_sales(
                *edit_streams, source, store, every
            )
        case _:
            return orders.sum_monthly_sales(
                stream(src.ORDER_LINE), source, store, every
            )


def _open_source(spark: SparkSession, location: str) -> Source:
    if not location.startswith("jdbc:"):
        return ParquetSource(spark, location)
    jdbc_options = {
        key.removeprefix(JDBC_SETTINGS): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_SETTINGS)
    }
    return JdbcSource(spark, location, **jdbc_options)


def _build_parser() -> argparse.ArgumentParser:
    source, store, output, edits, merge_opts, load_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    source.add_argument(
        "--source", required=True, help="folder of Parquet tables, or JDBC URL"
    )
    store.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    output.add_argument(
        "--output", help="write the whole result to this new folder as Parquet"
    )
    output.add_argument(
        "--show", type=int, default=50, help="rows to print without --output"
    )
    edits.add_argument(
        "--edits", action="store_true", help="apply customer and product edits"
    )
    merge_opts.add_argument(
        "--language", default=DEFAULT_LANGUAGE, help="of product descriptions"
    )
    merge_opts.add_argument(
        "--strict-nulls", action="store_true", help="tell null from '' and 0"
    )
    load_opts.add_argument(
        "--any-time", action="store_true", help="accept dates with a time of day"
    )
    load_opts.add_argument(
        "--strict", action="store_true", help="fail on values that do not fit"
    )

    parser = argparse.ArgumentParser(prog="starmart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str, *parents: argparse.ArgumentParser):
        return subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )

    create = add_command("create", "set up a warehouse or widen its calendar", store)
    create.add_argument(
        "--first-day", type=date.fromisoformat, default=CALENDAR_RANGE[0]
    )
    create.add_argument(
        "--last-day", type=date.fromisoformat, default=CALENDAR_RANGE[1]
    )

    load_parents = (source, store, merge_opts, load_opts, output)
    load = add_command("load", "load changes since the watermark", *load_parents, edits)
    load.add_argument("--initial", action="store_true", help="start from an empty star")
    load.add_argument("--job-time", type=datetime.fromisoformat, help="default: now")

    catch_up = add_command(
        "catch-up", "run loads as of past times, edits included", *load_parents
    )
    catch_up.set_defaults(edits=True)
    catch_up.add_argument("job_times", nargs="+", type=datetime.fromisoformat)

    add_command(
        "load-dimensions",
        "merge customers and products only",
        source,
        store,
        merge_opts,
        edits,
    )
    stream = add_command(
        "stream", "run a continuous job on arriving files", source, store
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--every", help='such as "5 minutes"; default: stop once caught up'
    )

    reset = add_command(
        "reset", "empty staging, the star or the whole warehouse", store
    )
    reset.add_argument("scope", choices=[scope.value for scope in warehouse.ResetScope])

    add_command(
        "backfill",
        "add the lines that incremental loads skipped",
        source,
        store,
        output,
    )
    add_command("replay", "retry the rejected lines", source, store, output)
    reload_year = add_command(
        "reload-year", "replace one booking year of facts", source, store
    )
    reload_year.add_argument("year", type=int)

    add_command(
        "stale-facts",
        "list facts whose order was edited or deleted",
        source,
        store,
        output,
    )
    add_command(
        "apply-edits",
        "correct the facts of edited and deleted orders",
        source,
        store,
        output,
    )
    roll_forward = add_command(
        "roll-forward", "booked sales from close to close", source, output
    )
    roll_forward.add_argument("closes", nargs="+", type=datetime.fromisoformat)

    add_command("compact", "merge the small files of all tables", store)
    obsolete = add_command(
        "obsolete", "list the data files that may be deleted", store, output
    )
    obsolete.add_argument(
        "--keep-versions", type=int, default=1, help="commits to keep readable"
    )

    refresh = add_command("refresh-summary", "update the stored monthly report", store)
    refresh.add_argument("--full", action="store_true", help="recompute every month")

    report = add_command("report", "run a report on the star", store, output)
    report.add_argument("name", choices=list(REPORTS))
    audit = add_command("audit", "count what the warehouse holds", store, output)
    audit.add_argument("--since-year", type=int, default=date.today().year)
    reconcile = add_command(
        "reconcile", "compare star and source", source, store, output, edits
    )
    reconcile.add_argument(
        "--explain", action="store_true", help="list the lines that differ"
    )
    check = add_command("check", "find bad rows in the source", source, output)
    check.add_argument("name", choices=list(SOURCE_CHECKS))
    sql = add_command("sql", "run Spark SQL on the warehouse's tables", store, output)
    sql.add_argument("statement")

    query = add_command(
        "query", "run a ready-made query in a scratch warehouse", output
    )
    query.add_argument(
        "name", choices=list(catalog.QUERIES), metavar="name", help="see below"
    )
    query.add_argument("folder", help="folder of Parquet tables")
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    summaries = (f"{name}\n    {catalog.summary(name)}" for name in catalog.QUERIES)
    query.epilog = "\n".join(summaries)
    return parser

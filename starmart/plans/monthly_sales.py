"""Monthly sales reports built from the star schema and the source, and their reconciliation.

Both first aggregate lines to *entries*: one row per order and category. An order that spans two
categories is therefore counted in both, each time with its full total, tax and freight.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.aggregates import integer_average, ratio_of_sums
from starmart.functions.dates import days_between, month_end
from starmart.functions.money import from_ticks, to_ticks
from starmart.operators.joins import lookup_members
from starmart.operators.reconcile import DIFFERENT, EQUAL, reconcile
from starmart.plans.customers import get_main_office_addresses
from starmart.plans.facts import FACT_COLUMN_RENAMES, HEADER_COLUMNS
from starmart.plans.model import FACT_SALES, MONTHLY_SUMMARY, SUMMARIZED_COUNTRIES
from starmart.plans.orders import deduplicate_orders, order_lines
from starmart.plans.products import get_product_categories
from starmart.plans.star import StarSchema
from starmart.session import run_concurrently
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import Snapshot, TableStore
from starmart.tables import TOTAL

REPORT_KEY = ("year", "month", "country", "category")
RATIO_TOLERANCE = 1e-9


def from_star(star: StarSchema) -> DataFrame:
    """Aggregate the star schema into seven measures per order month, country and category."""
    return _aggregate_star_report(star).drop("refreshed_at").orderBy(*REPORT_KEY)


def build_source_report(source: Source) -> DataFrame:
    """Build the monthly sales report from the current normalized source tables.

    Unlike the star schema report, it bypasses the load rules: it keeps fractional quantities and
    rejected lines, skips missing ship dates, drops customers without an office, and counts the
    lines of a customer with several offices once per office.
    """
    quantity = to_ticks(F.col("order_qty"))
    line_totals = (
        order_lines(
            source.read(src.ORDER_LINE), products=get_product_categories(source)
        )
        .groupBy("order_id", "category")
        .agg(
            F.sum(quantity).alias("quantity"),
            F.sum(F.col("unit_price") * quantity).alias("gross"),
            F.sum(F.col("unit_price_discount") * quantity).alias("discount"),
        )
    )
    # Weight by the office count per country to avoid join fan-out.
    office_counts = (
        get_main_office_addresses(source)
        .join(source.read(src.CUSTOMER), "customer_id", "left_semi")
        .groupBy("customer_id", "country")
        .agg(F.count("*").alias("offices"))
    )
    headers = source.read(src.ORDER_HEADER)
    orders = deduplicate_orders(headers, *HEADER_COLUMNS).withColumnsRenamed(
        FACT_COLUMN_RENAMES
    )
    orders_with_country = lookup_members(
        orders,
        office_counts,
        "customer_id",
        "inner",
        spread_by="order_id",
        sample_from=headers,
    )
    entries = line_totals.join(orders_with_country, "order_id").withColumns(
        {
            "year": F.year("order_date"),
            "month": F.month("order_date"),
            **{
                name: F.col(name) * F.col("offices")
                for name in ("quantity", "gross", "discount")
            },
        }
    )
    report = entries.groupBy(*REPORT_KEY).agg(*_build_measures())
    return report.withColumn("gross_sales", from_ticks(F.col("gross_sales"))).orderBy(
        *REPORT_KEY
    )


def compare_reports(source_report: DataFrame, star_report: DataFrame) -> DataFrame:
    """Return the reconciliation status and differing measures for each key in either report."""
    reports = {"source": source_report, "star": star_report}
    measure_columns = [
        F.col(side)[measure].alias(f"{side}_{measure}")
        for measure in ("order_count", "gross_sales")
        for side in reports
    ]
    comparison = reconcile(reports, REPORT_KEY, RATIO_TOLERANCE)
    return comparison.select(
        *REPORT_KEY, "status", "differing_measures", *measure_columns
    )


def count_statuses_by_year(comparison: DataFrame) -> DataFrame:
    """Count the rows of ``compare_reports`` by status for each year."""
    status = F.col("status")
    statuses = (EQUAL, DIFFERENT, "source_only", "star_only")
    return comparison.groupBy("year").agg(
        F.count("source_order_count").alias("source_rows"),
        F.count("star_order_count").alias("star_rows"),
        *(F.count_if(status == name).alias(f"{name}_rows") for name in statuses),
        F.bool_and(status == EQUAL).alias("identical"),
    )


def refresh_summary(store: TableStore, full_refresh: bool = False) -> None:
    """Incrementally refresh the stored report by recomputing only stale order months.

    A month is stale if it has facts that were added, or whose customer changed country, since the
    last refresh. All months are recomputed if facts were replaced or ``full_refresh`` is set.
    """
    with store.transaction() as txn:
        star = StarSchema.stored(txn)
        stale_months = None if full_refresh else _find_stale_months(txn, star)

        def write_report() -> None:
            if stale_months is None:
                txn.overwrite(
                    MONTHLY_SUMMARY,
                    _with_monthly_refresh_time(_aggregate_star_report(star)),
                )
            elif stale_months:
                report = _aggregate_star_report(
                    star.narrowed_to(_filter_by_order_months(star.facts, stale_months))
                )
                txn.replace_partitions(
                    MONTHLY_SUMMARY, _with_monthly_refresh_time(report), stale_months
                )

        write_country_snapshot = partial(
            txn.overwrite, SUMMARIZED_COUNTRIES, star.customers
        )
        run_concurrently(store.spark, write_report, write_country_snapshot)
        txn.properties["summarized_version"] = str(txn.version)


def _find_stale_months(
    snapshot: Snapshot, star: StarSchema
) -> list[tuple[int, int]] | None:
    """Return stale (year, month) pairs, bounded by the calendar, or None for a full refresh."""
    if not snapshot.folders(MONTHLY_SUMMARY):
        return None
    last_refresh_snapshot = snapshot.store.snapshot(
        int(snapshot.properties["summarized_version"])
    )
    affected_facts = snapshot.appended_since(FACT_SALES, last_refresh_snapshot)
    if affected_facts is None:
        return None
    relocated_customers = (
        snapshot.read(SUMMARIZED_COUNTRIES)
        .withColumnRenamed("country", "old_country")
        .join(star.customers, "customer_key")
        .filter(~F.col("country").eqNullSafe(F.col("old_country")))
        .select("customer_key")
    )
    if relocated_customers.count():
        relocated_facts = lookup_members(
            star.facts,
            relocated_customers,
            "customer_key",
            "left_semi",
            spread_by="line_id",
        )
        affected_facts = affected_facts.unionByName(relocated_facts)
    dated_facts = star.with_day(
        affected_facts, "order_date_key", year="year", month="month"
    )
    return dated_facts.select("year", "month").distinct().collect()


def _filter_by_order_months(
    facts: DataFrame, months: list[tuple[int, int]]
) -> DataFrame:
    month_keys = [year * 100 + month for year, month in months]
    date_key = F.col("order_date_key")
    # The range predicate is logically redundant, but only it enables file skipping in the scan.
    in_range = date_key.between(min(month_keys) * 100, max(month_keys) * 100 + 99)
    return facts.filter(in_range & F.floor(date_key / 100).isin(month_keys))


def _with_monthly_refresh_time(report: DataFrame) -> DataFrame:
    """Set ``refreshed_at`` to each month's latest load time. Also yields one file per month."""
    month_window = Window.partitionBy("year", "month")
    return report.withColumn("refreshed_at", F.max("refreshed_at").over(month_window))


def _aggregate_star_report(star: StarSchema) -> DataFrame:
    entries = star.with_day(star.entries(), "ship_date_key", ship_date="full_date")
    return entries.groupBy(*REPORT_KEY).agg(
        *_build_measures(), F.max("loaded_at").alias("refreshed_at")
    )


def _build_measures() -> list[Column]:
    days_after_batch = days_between(
        month_end("batch_year", "batch_month"), F.col("ship_date")
    )
    return [
        F.count("*").alias("order_count"),
        F.sum("total_amount").cast(TOTAL).alias("total_sales"),
        F.sum("gross").alias("gross_sales"),
        ratio_of_sums("discount", "quantity").alias("avg_discount_per_unit"),
        integer_average(days_after_batch).alias("avg_days_to_ship"),
        ratio_of_sums("tax", "total_amount").alias("tax_ratio"),
        ratio_of_sums("freight", "total_amount").alias("freight_ratio"),
    ]

"""Price lines and orders at catalog prices, and allocate header amounts to lines."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.aggregates import zero_if_null
from starmart.functions.money import line_amount, prorate_amount, times
from starmart.operators.joins import lookup
from starmart.operators.windows import with_group_totals
from starmart.plans.orders import deduplicate_lines, deduplicate_orders, order_lines
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.tables import AMOUNT, TOTAL

# Maps each allocated header amount to its line-level share column.
SHARE_COLUMNS = {"tax_amt": "tax_share", "freight": "freight_share"}


def apply_catalog_prices(source: Source) -> DataFrame:
    """Price each line at its catalog price and compute the shortfall of the booked amount."""
    lines = source.read(src.ORDER_LINE)
    priced_lines = lookup(
        deduplicate_lines(lines),
        _read_list_prices(source),
        "product_id",
        spread_by="line_id",
        sample_from=lines,
    ).withColumn("list_total", _list_total())
    shortfall = (
        (F.col("list_total") - F.col("line_total")).cast(TOTAL).alias("shortfall")
    )
    return priced_lines.select(
        "line_id", "order_id", "product_id", "list_price", "list_total", shortfall
    )


def order_totals(source: Source, tax_rate: Decimal) -> DataFrame:
    """Compute each order's subtotal at catalog prices, its tax and its total including freight."""
    subtotals = (
        order_lines(source.read(src.ORDER_LINE), products=_read_list_prices(source))
        .withColumn("amount", _list_total())
        .groupBy("order_id")
        .agg(
            F.count("amount").alias("priced_lines"), F.sum("amount").alias("sub_total")
        )
    )
    orders = deduplicate_orders(source.read(src.ORDER_HEADER), "freight")
    order_amounts = orders.join(subtotals, "order_id", "left").select(
        "order_id",
        F.coalesce("priced_lines", F.lit(0)).alias("priced_lines"),
        zero_if_null("sub_total").alias("sub_total"),
        times(zero_if_null("sub_total"), F.lit(tax_rate)).alias("tax_amt"),
        zero_if_null("freight").cast(AMOUNT).alias("freight"),
    )
    total_due = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    return order_amounts.withColumn("total_due", total_due.cast(TOTAL))


def allocated_amounts(source: Source) -> DataFrame:
    """Allocate each order's tax and freight to its lines in proportion to positive line totals.

    An order without a positive line is split evenly. Shares are truncated and the remainder goes
    to the line with the largest weight (lowest id on ties), so they sum exactly to the header.
    """
    raw_lines = source.read(src.ORDER_LINE)
    passthrough_columns = ("line_id", "order_id", "product_id", *SHARE_COLUMNS)
    orders = deduplicate_orders(source.read(src.ORDER_HEADER), *SHARE_COLUMNS)
    lines = order_lines(raw_lines, orders=orders).select(
        *passthrough_columns, "line_total"
    )
    lines = lines.withColumn("weight", F.greatest("line_total", F.lit(0)))

    def with_order_totals(df: DataFrame, **totals: Column) -> DataFrame:
        return with_group_totals(df, "order_id", totals, sample_from=raw_lines)

    weighted_lines = with_order_totals(
        lines,
        order_weight=F.sum("weight"),
        heaviest=F.max("weight"),
        line_count=F.count("*"),
    )
    is_even_split = F.col("order_weight") == 0
    weight = F.when(is_even_split, 1).otherwise(F.col("weight"))
    order_weight = F.when(is_even_split, F.col("line_count")).otherwise(
        F.col("order_weight")
    )
    prorated_lines = weighted_lines.select(
        *passthrough_columns,
        F.when(F.col("weight") == F.col("heaviest"), F.col("line_id")).alias(
            "heavy_line"
        ),
        *(
            prorate_amount(F.col(amount), weight, order_weight).alias(share)
            for amount, share in SHARE_COLUMNS.items()
        ),
    )
    with_share_totals = with_order_totals(
        prorated_lines,
        taker=F.min("heavy_line"),
        **{f"all_{share}": F.sum(share) for share in SHARE_COLUMNS.values()},
    )

    def allocate_remainder(amount: str, share: str) -> Column:
        remainder = F.col(amount) - F.col(f"all_{share}")
        adjustment = F.when(F.col("line_id") == F.col("taker"), remainder).otherwise(0)
        return (F.col(share) + adjustment).cast(AMOUNT).alias(share)

    shares = (
        allocate_remainder(amount, share) for amount, share in SHARE_COLUMNS.items()
    )
    return with_share_totals.select("line_id", "order_id", "product_id", *shares)


def _read_list_prices(source: Source) -> DataFrame:
    return source.read(src.PRODUCT).select("product_id", "list_price")


def _list_total() -> Column:
    return line_amount(
        F.col("list_price"), F.col("unit_price_discount"), F.col("order_qty")
    )

"""Models of shipping time and order volume, fitted by aggregation on the executors."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import days_between
from starmart.operators.joins import lookup
from starmart.plans.orders import get_dated_orders, order_lines
from starmart.plans.products import get_product_categories
from starmart.scratch import materialize
from starmart.sources import order_tables as src
from starmart.sources.source import Source

PLAUSIBLE_SHIPPING_DAYS = (0, 180)
SHIPPING_FEATURES = ("ship_method", "territory", "online_order_flag")
# Shrinkage prior: a feature value seen on this many orders gets half of its observed effect.
EFFECT_PRIOR_ORDERS = 1
# Shrinkage prior: at this many expected orders in a calendar month, a category's own seasonality
# and the global seasonality are weighted equally.
SEASON_PRIOR_ORDERS = 200


def predict_shipping_days(source: Source, holdout_start_year: int) -> DataFrame:
    """Predict days to ship for every dated order outside the training set.

    The training set is all orders before ``holdout_start_year`` with a plausible shipping time.
    The prediction is their median plus one effect per feature, fitted sequentially as the median
    residual. Medians minimize absolute error and are robust to outliers such as very late
    shipments. Unseen feature values have no effect. An empty training set yields no predictions.
    """
    days = days_between(F.col("order_date"), F.col("ship_date"))
    headers = source.read(src.ORDER_HEADER).withColumn(
        "actual_days", F.when(days.between(*PLAUSIBLE_SHIPPING_DAYS), days)
    )
    orders = get_dated_orders(headers, "actual_days", *SHIPPING_FEATURES)
    is_training = (F.col("year") < holdout_start_year) & F.col(
        "actual_days"
    ).isNotNull()
    # Fitting needs only the frequency of each combination, so it scans the orders just once.
    frequencies = materialize(
        orders.filter(is_training).groupBy(*SHIPPING_FEATURES, "actual_days").count()
    )
    (median,) = frequencies.agg(
        F.percentile("actual_days", 0.5, F.col("count"))
    ).first()
    baseline = F.lit(median).cast("double")
    frequencies = frequencies.withColumn("predicted_days", baseline)
    scored = orders.filter(~is_training & baseline.isNotNull()).withColumn(
        "predicted_days", baseline
    )

    for feature in SHIPPING_FEATURES:
        effects = materialize(_compute_feature_effects(frequencies, feature))
        frequencies = _add_effect(
            lookup(frequencies, effects, feature, spread_by="actual_days")
        )
        scored = _add_effect(lookup(scored, effects, feature, spread_by="order_id"))

    min_days, max_days = map(F.lit, PLAUSIBLE_SHIPPING_DAYS)
    predicted = F.least(F.greatest("predicted_days", min_days), max_days)
    return scored.select("order_id", "actual_days", predicted.alias("predicted_days"))


def _compute_feature_effects(frequencies: DataFrame, feature: str) -> DataFrame:
    # Rounding limits the number of distinct values that the exact median holds in memory.
    residual = F.round(F.col("actual_days") - F.col("predicted_days"), 1)
    shrinkage_factor = F.sum("count") / (F.sum("count") + EFFECT_PRIOR_ORDERS)
    effect = F.percentile(residual, 0.5, F.col("count")) * shrinkage_factor
    return frequencies.groupBy(feature).agg(effect.alias("effect"))


def _add_effect(df: DataFrame) -> DataFrame:
    predicted = F.col("predicted_days") + F.coalesce("effect", F.lit(0.0))
    return df.withColumn("predicted_days", predicted).drop("effect")


def forecast_orders(source: Source, training_years: Sequence[int]) -> DataFrame:
    """Forecast each category's monthly orders in the year after the consecutive training years.

    The forecast is a linear trend times a seasonal factor. The slope compares the same month
    across years, so seasonality cannot bias it. Each category's seasonal factor is shrunk toward
    the global one to stabilize small categories. Windows operate on one row per category and month.
    """
    first_year = min(training_years)
    target_year = max(training_years) + 1
    monthly_orders = _count_monthly_orders(source, first_year, target_year)
    year, orders = F.col("year"), F.col("orders")

    def mask_target_year(value: Column) -> Column:
        return F.when(year < target_year, value)

    category_window = Window.partitionBy("category")
    fractional_year = year + (F.col("month") - 6.5) / 12
    slope = F.coalesce(
        F.regr_slope(mask_target_year(orders), year).over(category_window), F.lit(0.0)
    )
    level = F.avg(mask_target_year(orders)).over(category_window)
    trend = F.greatest(
        level + slope * (fractional_year - (first_year + target_year - 1) / 2),
        F.lit(0.0),
    )
    monthly_stats = (
        monthly_orders.withColumn("trend", trend)
        .groupBy("category", "month")
        .agg(
            F.sum(mask_target_year(orders)).alias("seen"),
            F.sum(mask_target_year(F.col("trend"))).alias("expected"),
            F.max(F.when(year == target_year, F.col("trend"))).alias("trend"),
            F.max(F.when(year == target_year, orders)).alias("actual_orders"),
        )
    )
    month_window = Window.partitionBy("month")
    global_factor = F.try_divide(
        F.sum("seen").over(month_window), F.sum("expected").over(month_window)
    )
    seasonal_factor = (
        F.col("seen") + SEASON_PRIOR_ORDERS * F.coalesce(global_factor, F.lit(1.0))
    ) / (F.col("expected") + SEASON_PRIOR_ORDERS)
    forecast = (F.col("trend") * seasonal_factor).alias("forecast_orders")
    return monthly_stats.select("category", "month", "actual_orders", forecast)


def _count_monthly_orders(
    source: Source, first_year: int, target_year: int
) -> DataFrame:
    """Count distinct orders per category and month, filling missing months with 0.

    Only categories with orders before the target year are included.
    """
    headers = source.read(src.ORDER_HEADER)
    headers_in_range = headers.filter(
        F.year("order_date").between(first_year, target_year)
    )
    order_categories = (
        order_lines(
            source.read(src.ORDER_LINE), products=get_product_categories(source)
        )
        .select("order_id", "category")
        .distinct()
        .join(get_dated_orders(headers_in_range), "order_id")
    )
    period = F.col("period")
    grouped = order_categories.groupBy(
        "category", (F.col("year") * 12 + F.col("month") - 1).alias("period")
    )
    counts_by_category = (
        grouped.count()
        .groupBy("category")
        .agg(F.map_from_entries(F.array_agg(F.struct(period, "count"))).alias("counts"))
        .filter(F.array_min(F.map_keys("counts")) < target_year * 12)
    )
    periods = F.sequence(F.lit(first_year * 12), F.lit(target_year * 12 + 11))
    return counts_by_category.withColumn("period", F.explode(periods)).select(
        "category",
        F.floor(period / 12).alias("year"),
        (period % 12 + 1).alias("month"),
        F.coalesce(F.try_element_at("counts", period), F.lit(0)).alias("orders"),
    )

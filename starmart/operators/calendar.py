"""Date dimension and date key lookups."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_key, week_of_year
from starmart.tables import DATE, INT, TEXT, TIMESTAMP, Table, schema

DIM_DATE = Table(
    "dim_date",
    schema(
        date_key=INT,
        full_date=DATE,
        day_of_week=INT,
        day_name=TEXT,
        day_of_month=INT,
        day_of_year=INT,
        week_of_year=INT,
        month_name=TEXT,
        month=INT,
        quarter=INT,
        year=INT,
        semester=INT,
    ),
)


def date_attributes(day: Column) -> dict[str, Column]:
    """Return the date dimension's column expressions for a date. Sunday is day 1 of the week."""
    return {
        "date_key": date_key(day),
        "full_date": day,
        "day_of_week": F.dayofweek(day),
        "day_name": F.date_format(day, "EEEE"),
        "day_of_month": F.dayofmonth(day),
        "day_of_year": F.dayofyear(day),
        "week_of_year": week_of_year(day),
        "month_name": F.date_format(day, "MMMM"),
        "month": F.month(day),
        "quarter": F.quarter(day),
        "year": F.year(day),
        "semester": F.ceil(F.quarter(day) / 2).cast("int"),
    }


def build_date_dimension(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Build the date dimension with one row per day, ``start_date`` to ``end_date`` inclusive."""
    offsets = spark.range((end_date - start_date).days + 1, numPartitions=1)
    day = F.date_add(
        F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return offsets.withColumns(date_attributes(day)).drop("id")


def calendar_role(dim_date: DataFrame, key: str, **columns: Column | str) -> DataFrame:
    """Return a role-playing date dimension (e.g. order date) with join key ``key`` and ``columns``.

    The result is always broadcast: it has one row per day regardless of data volume.
    """
    exprs = {name: F.col(c) if isinstance(c, str) else c for name, c in columns.items()}
    aliased = (column.alias(name) for name, column in exprs.items())
    return F.broadcast(dim_date.select(F.col("date_key").alias(key), *aliased))


def lookup_date_keys(
    df: DataFrame,
    dim_date: DataFrame,
    roles: Mapping[str, Column],
    ignore_time: bool = False,
) -> DataFrame:
    """Add a date key column for each name in ``roles``; null where ``dim_date`` has no match.

    Only midnight timestamps match, unless ``ignore_time`` is set to truncate them to the date.
    """
    for key, timestamp in roles.items():
        role_df = calendar_role(
            dim_date, key, _midnight=F.col("full_date").cast(TIMESTAMP)
        )
        join_key = timestamp.cast(DATE).cast(TIMESTAMP) if ignore_time else timestamp
        df = df.join(role_df, join_key == F.col("_midnight"), "left").drop("_midnight")
    return df

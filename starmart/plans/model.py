"""Table definitions for the sales warehouse. ``max_lengths`` are column widths in characters."""

from datetime import date

from pyspark.sql.types import DecimalType

from starmart.functions.dates import MIN_TIMESTAMP
from starmart.operators.dimensions import Dimension
from starmart.tables import (
    AMOUNT,
    BIGINT,
    BOOLEAN,
    INT,
    RATIO,
    TEXT,
    TIMESTAMP,
    TOTAL,
    Table,
    schema,
)

# Inclusive range of the date dimension in a new warehouse.
CALENDAR_RANGE = (date(2000, 1, 1), date(2030, 12, 31))

# SCD Type 1: one row per customer, overwritten on change. modified_date and edit_id determine the
# order of updates; edit_id is set only by the edit stream.
CUSTOMERS = Dimension(business_key="customer_id", surrogate_key="customer_key")
DIM_CUSTOMER = Table(
    "dim_customer",
    schema(
        customer_key=BIGINT,
        customer_id=BIGINT,
        company_name=TEXT,
        name=TEXT,
        title=TEXT,
        phone=TEXT,
        email=TEXT,
        office_address=TEXT,
        city=TEXT,
        state=TEXT,
        country=TEXT,
        modified_date=TIMESTAMP,
        edit_id=BIGINT,
    ),
    key=("customer_id",),
    max_lengths={"name": 50},
)

# SCD Type 2: one row per product version. The current version has a null effective_end.
PRODUCTS = Dimension(
    business_key="product_id",
    surrogate_key="product_key",
    tracked=(
        "product_name",
        "price",
        "cost",
        "color",
        "size",
        "sub_category",
        "category",
    ),
    overwritten=("sell_end_date",),
)
PRODUCT_ATTRIBUTES = {
    "product_number": TEXT,
    "product_name": TEXT,
    "product_model": TEXT,
    "category": TEXT,
    "sub_category": TEXT,
    "description": TEXT,
    "sell_start_date": TIMESTAMP,
    "sell_end_date": TIMESTAMP,
    "size": TEXT,
    "color": TEXT,
    "weight": DecimalType(18, 4),
    "cost": AMOUNT,
    "price": AMOUNT,
}
DIM_PRODUCT = Table(
    "dim_product",
    schema(
        product_key=BIGINT,
        product_id=BIGINT,
        **PRODUCT_ATTRIBUTES,
        effective_start=TIMESTAMP,
        effective_end=TIMESTAMP,
    ),
    key=("product_id", "product_key"),
    defaults={"effective_start": MIN_TIMESTAMP},
)

# One row per order line. The header amounts sub_total, freight, tax and total_amount repeat on
# every line of an order, so deduplicate to one row per order before summing them.
FACT_SALES = Table(
    "fact_sales",
    schema(
        order_id=BIGINT,
        line_id=BIGINT,
        batch_year=INT,
        batch_month=INT,
        order_date_key=INT,
        ship_date_key=INT,
        sub_total=AMOUNT,
        freight=AMOUNT,
        tax=AMOUNT,
        total_amount=AMOUNT,
        customer_key=BIGINT,
        product_key=BIGINT,
        unit_price=AMOUNT,
        quantity=BIGINT,
        discount=AMOUNT,
        line_total=AMOUNT,
        loaded_at=TIMESTAMP,
    ),
    partition_by=("batch_year",),
)

# Lines that failed a dimension lookup, with their raw ids and dates and the first failed lookup.
REJECTS = Table(
    "rejects",
    schema(
        order_id=BIGINT,
        line_id=BIGINT,
        customer_id=BIGINT,
        product_id=BIGINT,
        order_date=TIMESTAMP,
        ship_date=TIMESTAMP,
        error_description=TEXT,
        error_timestamp=TIMESTAMP,
    ),
)

# One row per completed load. lines_staged is the sum of the four counts that follow it.
RUN_LOG = Table(
    "run_log",
    schema(
        job_time=TIMESTAMP,
        is_initial=BOOLEAN,
        last_job_time=TIMESTAMP,
        lines_staged=BIGINT,
        lines_without_header=BIGINT,
        lines_outside_window=BIGINT,
        facts_added=BIGINT,
        rejects_added=BIGINT,
        customers_added=BIGINT,
        versions_added=BIGINT,
    ),
)

# The monthly sales report, materialized so that a load recomputes only the affected months.
MONTHLY_SUMMARY = Table(
    "monthly_summary",
    schema(
        year=INT,
        month=INT,
        country=TEXT,
        category=TEXT,
        order_count=BIGINT,
        total_sales=TOTAL,
        gross_sales=TOTAL,
        avg_discount_per_unit=RATIO,
        avg_days_to_ship=INT,
        tax_ratio=RATIO,
        freight_ratio=RATIO,
        refreshed_at=TIMESTAMP,
    ),
    partition_by=("year", "month"),
)

# The country each customer is attributed to in the materialized report.
SUMMARIZED_COUNTRIES = Table(
    "summarized_countries", schema(customer_key=BIGINT, country=TEXT)
)

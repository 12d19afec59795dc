"""Customer transformations, main office lookups, and the SCD Type 1 customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import (
    display_name,
    full_name,
    matches_code,
    pad_last_digits,
)
from starmart.operators.conform import conform_to_schema
from starmart.operators.dimensions import scd1_upserts
from starmart.operators.history import field_changes
from starmart.operators.joins import lookup, deduplicate_bridge, prune_to_batch
from starmart.plans.model import CUSTOMERS, DIM_CUSTOMER
from starmart.sources import order_tables as src
from starmart.sources.source import Source
from starmart.sources.store import Transaction

# The address type that identifies a customer's primary address.
MAIN_OFFICE = "Main Office"


def filter_main_office_links(links: DataFrame) -> DataFrame:
    """Filter customer-address links to the main office address type."""
    return links.filter(matches_code("address_type", MAIN_OFFICE))


def flatten_customers(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Denormalize customers by adding dimension attributes from staged links and addresses.

    If a customer has multiple main offices, the lowest address id is used. Customers with no
    office or an unmatched address id are kept with null address columns.
    """
    address_lookup = addresses.select(
        "address_id",
        F.col("address").alias("office_address"),
        "city",
        "state",
        "country",
    )
    office_links = deduplicate_bridge(
        filter_main_office_links(links), "customer_id", "address_id"
    )
    offices = lookup(
        office_links,
        address_lookup,
        "address_id",
        spread_by="customer_id",
        sample_from=links,
    )
    return customers.join(
        offices.drop("address_id"), "customer_id", "left"
    ).withColumns(
        {"name": full_name("first_name", "last_name"), "email": F.col("email_address")}
    )


def flatten_changed_customers(
    customers: DataFrame, links: DataFrame, addresses: DataFrame
) -> DataFrame:
    """Flatten a customer batch, pruning unrelated links and addresses before the shuffle."""
    links = prune_to_batch(filter_main_office_links(links), customers, "customer_id")
    return flatten_customers(
        customers, links, prune_to_batch(addresses, links, "address_id")
    )


def merge_customers(
    txn: Transaction, updates: DataFrame, only_newer: bool = False
) -> DataFrame:
    """Upsert flattened customers into the stored dimension and return the updated dimension.

    An incoming row overwrites the stored row regardless of its timestamp, unless the edit stream
    has written a newer state. With ``only_newer``, the incoming row must always be newer.
    """
    with_edit_id = (
        updates
        if "edit_id" in updates.columns
        else updates.selectExpr("*", "NULL AS edit_id")
    )
    conformed = conform_to_schema(
        with_edit_id, DIM_CUSTOMER.only(*DIM_CUSTOMER.columns[1:])
    )
    stored_version = F.struct(
        *(F.col("stored")[column].alias(column) for column in src.EDIT_ORDER)
    )
    should_update = F.struct(*src.EDIT_ORDER) > stored_version
    if not only_newer:
        should_update |= stored_version["edit_id"].isNull()
    txn.upsert(
        DIM_CUSTOMER,
        scd1_upserts(txn.read(DIM_CUSTOMER), conformed, CUSTOMERS, should_update),
    )
    return txn.read(DIM_CUSTOMER)


def get_main_office_addresses(source: Source) -> DataFrame:
    """Return one row per customer id and existing main office address, with its ``country``."""
    links = filter_main_office_links(source.read(src.CUSTOMER_ADDRESS))
    addresses = source.read(src.ADDRESS).select(
        "address_id", F.col("country_region").alias("country")
    )
    distinct_links = links.select("customer_id", "address_id").distinct()
    return lookup(
        distinct_links,
        addresses,
        "address_id",
        "inner",
        spread_by="customer_id",
        sample_from=links,
    )


def get_customers_with_main_office(source: Source) -> DataFrame:
    """Return contact details for customers that have a main office at an existing address."""
    return (
        source.read(src.CUSTOMER)
        .join(
            get_main_office_addresses(source).select("customer_id").distinct(),
            "customer_id",
            "left_semi",
        )
        .select("customer_id", "company_name", "email_address", "phone")
    )


def name_texts(customers: DataFrame) -> DataFrame:
    """Return each customer's full name, display name, and four-character code."""
    name_columns = ("title", "first_name", "middle_name", "last_name", "suffix")
    return customers.select(
        "customer_id",
        full_name("first_name", "last_name").alias("full_name"),
        display_name(*name_columns).alias("display_name"),
        pad_last_digits("customer_id", 4).alias("short_code"),
    )


def build_change_log(source: Source) -> DataFrame:
    """Return one row per field changed by a customer edit, with its old and new values."""
    history = source.states(src.CUSTOMER)
    changes = field_changes(history, "customer_id", src.EDIT_ORDER, src.CUSTOMER_TEXTS)
    changed_at = F.col("modified_date").alias("changed_at")
    return changes.select(
        "customer_id", "edit_id", "attribute", changed_at, "old_value", "new_value"
    )

"""Order system schemas: ten normalized tables and four change data capture (CDC) edit feeds.

``max_lengths`` sets the maximum length, in characters, that staging allows for each string column.
"""

from pyspark.sql.types import DecimalType

from starmart.tables import AMOUNT, BIGINT, BOOLEAN, INT, TEXT, TIMESTAMP, Table, schema

CUSTOMER_TEXTS = (
    "title",
    "first_name",
    "middle_name",
    "last_name",
    "suffix",
    "company_name",
    "email_address",
    "phone",
)
_CUSTOMER = {"customer_id": BIGINT, **dict.fromkeys(CUSTOMER_TEXTS, TEXT)}
_PRODUCT = {
    "product_id": BIGINT,
    "name": TEXT,
    "product_number": TEXT,
    "color": TEXT,
    "standard_cost": AMOUNT,
    "list_price": AMOUNT,
    "size": TEXT,
    "weight": DecimalType(8, 2),
    "category_id": BIGINT,
    "model_id": BIGINT,
    "sell_start_date": TIMESTAMP,
    "sell_end_date": TIMESTAMP,
    "modified_date": TIMESTAMP,
}

CUSTOMER = Table(
    "src_customer",
    schema(
        **_CUSTOMER, password_hash=TEXT, password_salt=TEXT, modified_date=TIMESTAMP
    ),
    max_lengths={
        "title": 8,
        "first_name": 50,
        "middle_name": 50,
        "last_name": 50,
        "suffix": 10,
        "company_name": 128,
        "email_address": 50,
        "phone": 25,
    },
)
ADDRESS = Table(
    "src_address",
    schema(
        address_id=BIGINT,
        address_line1=TEXT,
        address_line2=TEXT,
        city=TEXT,
        state_province=TEXT,
        country_region=TEXT,
        postal_code=TEXT,
        modified_date=TIMESTAMP,
    ),
    max_lengths={
        "address_line1": 60,
        "city": 30,
        "state_province": 50,
        "country_region": 50,
    },
)
CUSTOMER_ADDRESS = Table(
    "src_customer_address",
    schema(
        customer_id=BIGINT,
        address_id=BIGINT,
        address_type=TEXT,
        modified_date=TIMESTAMP,
    ),
)
PRODUCT = Table(
    "src_product",
    schema(**_PRODUCT),
    max_lengths={"name": 50, "product_number": 25, "color": 15, "size": 5},
)
CATEGORY = Table(
    "src_category", schema(category_id=BIGINT, parent_category_id=BIGINT, name=TEXT)
)
MODEL = Table("src_model", schema(model_id=BIGINT, name=TEXT))
DESCRIPTION = Table(
    "src_description",
    schema(description_id=BIGINT, description=TEXT),
    max_lengths={"description": 400},
)
MODEL_DESCRIPTION = Table(
    "src_model_description",
    schema(model_id=BIGINT, description_id=BIGINT, culture=TEXT),
)
ORDER_HEADER = Table(
    "src_order_header",
    schema(
        order_id=BIGINT,
        customer_id=BIGINT,
        order_date=TIMESTAMP,
        ship_date=TIMESTAMP,
        batch_year=INT,
        batch_month=INT,
        sub_total=AMOUNT,
        tax_amt=AMOUNT,
        freight=AMOUNT,
        total_due=AMOUNT,
        online_order_flag=BOOLEAN,
        ship_method=INT,
        territory=INT,
        order_comment=TEXT,
        modified_date=TIMESTAMP,
    ),
)
ORDER_LINE = Table(
    "src_order_line",
    schema(
        line_id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        order_qty=AMOUNT,
        unit_price=AMOUNT,
        unit_price_discount=AMOUNT,
        line_total=AMOUNT,
        modified_date=TIMESTAMP,
    ),
)

# Each edit is a full after-image of the row. ``edit_id`` is the capture sequence number.
CUSTOMER_EDITS = Table(
    "customer_edits", schema(edit_id=BIGINT, **_CUSTOMER, modified_date=TIMESTAMP)
)
PRODUCT_EDITS = Table("product_edits", schema(edit_id=BIGINT, **_PRODUCT))
EDIT_FEEDS = {CUSTOMER.name: CUSTOMER_EDITS, PRODUCT.name: PRODUCT_EDITS}

# Order edit feeds can also contain deletes. Warehouse loads do not read these feeds.
_ORDER_EDIT = {"edit_id": BIGINT, "is_deleted": BOOLEAN}
ORDER_HEADER_EDITS = Table(
    "order_header_edits", ORDER_HEADER.with_columns(**_ORDER_EDIT).schema
)
ORDER_LINE_EDITS = Table(
    "order_line_edits", ORDER_LINE.with_columns(**_ORDER_EDIT).schema
)
ORDER_EDIT_FEEDS = {
    ORDER_HEADER.name: ORDER_HEADER_EDITS,
    ORDER_LINE.name: ORDER_LINE_EDITS,
}

# Sorts a record's versions from oldest to latest. Nulls sort first, so a row without a timestamp
# is the oldest, and on a tie an edit takes precedence over the base row, which has no edit id.
EDIT_ORDER = ("modified_date", "edit_id")

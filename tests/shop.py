"""Test data builder for a small order system. All names and addresses are fictional."""

from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from starmart.queries import other_schema
from starmart.sources import order_tables as src
from starmart.sources.source import ParquetSource
from starmart.tables import Table

TABLES = [
    t for m in (src, other_schema) for t in vars(m).values() if isinstance(t, Table)
]

RUN_1, RUN_2, RUN_3, RUN_4 = (datetime(year, 1, 1) for year in range(2021, 2025))
# A timestamp inside each run's load window.
IN_1, IN_2, IN_3, IN_4 = (datetime(year, 6, 15) for year in range(2020, 2024))


def write_rows(path: Path, table: Table, rows: list[dict]) -> None:
    """Write rows to a single Parquet file, filling missing columns with null."""
    arrow_schema = to_arrow_schema(table.schema)
    decimal_columns = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]
    typed_rows = [
        row
        | {c: Decimal(str(row[c])) for c in decimal_columns if row.get(c) is not None}
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(typed_rows, arrow_schema), path)


class Shop:
    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.rows = defaultdict(list)
        self._folders = (folder / f"export{number}" for number in count())

    @classmethod
    def with_basics(cls, spark, folder: Path) -> "Shop":
        shop = cls(spark, folder)
        categories = [
            (1, None, "Tools"),
            (2, None, "Garden"),
            (11, 1, "Saws"),
            (12, 1, "Awls"),
        ]
        for category_id, parent, name in [*categories, (21, 2, "Saws")]:
            shop.add(
                src.CATEGORY,
                category_id=category_id,
                parent_category_id=parent,
                name=name,
            )
        shop.customer(1)
        shop.office(1, address_id=10, country="Norland")
        shop.product(1)
        return shop

    def add(self, table: Table, **values) -> None:
        self.rows[table.name].append(values)

    def edit(self, table: Table, row_id: int, **values) -> None:
        for row in self.rows[table.name]:
            if row[table.id_column] == row_id:
                row.update(values)

    def log_edit(
        self, table: Table, row_id: int, modified_at: datetime | None, **values
    ) -> None:
        """Append an updated copy of a row to the table's edit feed without modifying the table."""
        feed = (src.EDIT_FEEDS | src.ORDER_EDIT_FEEDS)[table.name]
        row = next(
            row for row in self.rows[table.name] if row[table.id_column] == row_id
        )
        edit_metadata = {
            "edit_id": len(self.rows[feed.name]) + 1,
            "modified_date": modified_at,
        }
        self.add(feed, **row | edit_metadata | {"is_deleted": False} | values)

    def remove(self, table: Table, row_id: int) -> None:
        self.rows[table.name] = [
            r for r in self.rows[table.name] if r[table.id_column] != row_id
        ]

    def customer(self, customer_id: int, **values) -> None:
        defaults = {"first_name": "Ann", "last_name": "Lee", "phone": "555-0100"}
        self.add(
            src.CUSTOMER,
            customer_id=customer_id,
            **defaults | {"modified_date": IN_1} | values,
        )

    def office(self, customer_id: int, address_id: int, country: str) -> None:
        self.add(src.ADDRESS, address_id=address_id, country_region=country)
        foreign_keys = {"customer_id": customer_id, "address_id": address_id}
        self.add(src.CUSTOMER_ADDRESS, **foreign_keys, address_type="Main Office")

    def product(self, product_id: int, **values) -> None:
        defaults = {
            "name": "Saw",
            "list_price": 10,
            "standard_cost": 6,
            "category_id": 11,
            "sell_start_date": IN_1,
            "modified_date": IN_1,
        }
        self.add(src.PRODUCT, product_id=product_id, **defaults | values)

    def order(self, order_id: int, day: datetime = IN_1, **values) -> None:
        """Add an order header whose order, ship and modified dates default to ``day``."""
        dates = dict.fromkeys(("order_date", "ship_date", "modified_date"), day)
        amounts = {"sub_total": 90, "tax_amt": 6, "freight": 4, "total_due": 100}
        defaults = {"customer_id": 1, "batch_year": day.year, "batch_month": day.month}
        self.add(
            src.ORDER_HEADER, order_id=order_id, **defaults | dates | amounts | values
        )

    def line(
        self, line_id: int, order_id: int | None, day: datetime = IN_1, **values
    ) -> None:
        amounts = {
            "order_qty": 1,
            "unit_price": 10,
            "unit_price_discount": 0,
            "line_total": 10,
        }
        defaults = {"product_id": 1, "modified_date": day}
        self.add(
            src.ORDER_LINE,
            line_id=line_id,
            order_id=order_id,
            **defaults | amounts | values,
        )

    def sale(
        self, sale_id: int, day: datetime = IN_1, product_id: int = 1, **header
    ) -> None:
        """Add a single-line order, using ``sale_id`` as both the order ID and the line ID."""
        self.order(sale_id, day, **header)
        self.line(sale_id, sale_id, day, product_id=product_id)

    def source(self) -> ParquetSource:
        """Return a Parquet snapshot of all tables. Later changes to the shop do not affect it."""
        folder = next(self._folders)
        for table in TABLES:
            write_rows(folder / f"{table.name}.parquet", table, self.rows[table.name])
        return ParquetSource(self.spark, str(folder))

"""Generate synthetic source tables that cover edge cases while respecting key constraints.

Values come from small pools, so ties, nulls, boundary timestamps and near-duplicate strings are
common. IDs span the 64-bit range. The data is skewed: one hot order, product, customer, address,
model and category, and the duplicates of one line, each account for about a third of related rows.
"""

import random
from datetime import datetime, timedelta

from starmart.queries import other_schema
from starmart.queries.scenario import YEARLY_RUNS
from starmart.sources import order_tables as src
from starmart.tables import Table
from tests.shop import Shop

ONE_MICROSECOND = timedelta(microseconds=1)
DAYS = [datetime(year, month, 15) for year in range(2019, 2027) for month in (3, 4, 11)]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1, 1, 1),
    datetime(1582, 10, 10),
    datetime(1900, 1, 1),
    datetime(1999, 12, 31),
    datetime(2000, 1, 1),
    datetime(2000, 12, 31),
    # The first hour of this day falls in a DST gap in the test time zone.
    datetime(2018, 11, 4),
    datetime(2018, 11, 4, 0, 30, 0, 999_999),
    datetime(2030, 12, 31),
    datetime(2030, 12, 31, 23, 59),
    datetime(2031, 1, 1),
    datetime(9999, 12, 1),
    *(
        run_time + offset * ONE_MICROSECOND
        for run_time in YEARLY_RUNS[::2]
        for offset in (-1, 0, 1)
    ),
]
TEXTS = [None, "", " ", "Ann", "ann", "Ann ", " Ann", "\tAnn", 'A, "B"', "é", "𝄞" * 26]
LONG_TEXTS = [*TEXTS, "x" * 50, "x" * 51, "𝄞" * 401]
AMOUNTS = [
    None,
    0,
    "0.0001",
    "-0.0001",
    "0.4999",
    1,
    "19.9950",
    "-7.5",
    "987654321012.3456",
]
QUANTITIES = [
    None,
    0,
    1,
    2,
    -3,
    "0.9999",
    "-1.5",
    16,
    "16.9999",
    17,
    2**31 - 1,
    2**31,
    -(2**31),
]
RATES = [None, 0, "0.05", "0.0001", "0.4999", "0.5", 1, "1.25", "-0.1"]
OFFICE_TYPES = [
    None,
    "Main Office",
    "Main Office",
    "MAIN OFFICE  ",
    " Main Office",
    "Shipping",
]
CULTURES = [None, "", "en", "en", "EN  ", " en", "en-gb", "fr"]


def populate_edge_cases(shop: Shop, seed: int) -> Shop:
    rng = random.Random(seed)
    pick = rng.choice

    def generate_ids(size: int) -> list[int]:
        boundary_ids = [0, -1, -(2**62), 2**62, 2**32, 2**32 + 1]
        return rng.sample(
            boundary_ids + rng.sample(range(1, 10 * size), size - len(boundary_ids)),
            size,
        )

    def pick_foreign_key(parent_ids: list[int], nullable: bool = True) -> int | None:
        draw = rng.random()
        if draw < 0.06:
            return pick([None, -7, -8] if nullable else [-7, -8])
        return parent_ids[0] if draw < 0.4 else pick(parent_ids)

    def pick_timestamp(default: datetime | None = None) -> datetime | None:
        return (
            pick(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.15 else default or pick(DAYS)
        )

    def add_with_duplicates(table: Table, copies: int = 0, **values) -> None:
        for _ in range(copies or pick([1, 1, 1, 2, 3])):
            shop.add(table, **values)

    categories = generate_ids(14)
    models = generate_ids(10)
    descriptions = generate_ids(16)
    customers = generate_ids(60)
    addresses = generate_ids(70)
    products = generate_ids(90)
    orders = generate_ids(150)

    for index, category_id in enumerate(categories):
        parent = pick([None, -7, pick(categories), *[categories[index - 1]] * 5])
        shop.add(
            src.CATEGORY,
            category_id=category_id,
            parent_category_id=parent,
            name=pick(TEXTS),
        )
    for model_id in models:
        shop.add(src.MODEL, model_id=model_id, name=pick(TEXTS))
    for description_id in descriptions:
        shop.add(
            src.DESCRIPTION, description_id=description_id, description=pick(LONG_TEXTS)
        )
    for _ in range(50):
        link = {
            "model_id": pick_foreign_key(models, False),
            "description_id": pick([-7, *descriptions]),
        }
        add_with_duplicates(src.MODEL_DESCRIPTION, **link, culture=pick(CULTURES))

    for address_id in addresses:
        texts = {column: pick(LONG_TEXTS) for column in src.ADDRESS.max_lengths}
        texts["country_region"] = pick([None, "", "Norland", "NORLAND", "Norland "])
        shop.add(
            src.ADDRESS, address_id=address_id, **texts, modified_date=pick_timestamp()
        )
    for _ in range(110):
        add_with_duplicates(
            src.CUSTOMER_ADDRESS,
            customer_id=pick_foreign_key(customers, False),
            address_id=pick_foreign_key(addresses, False),
            address_type=pick(OFFICE_TYPES),
            modified_date=pick_timestamp(),
        )

    def generate_customer_values() -> dict:
        return {column: pick(LONG_TEXTS) for column in src.CUSTOMER_TEXTS}

    def generate_product_values() -> dict:
        return {
            **{c: pick(LONG_TEXTS) for c in ("name", "product_number")},
            **{c: pick([None, "", "Red"]) for c in ("color", "size")},
            **{c: pick([None, 0, *AMOUNTS]) for c in ("standard_cost", "list_price")},
            "weight": pick([None, 0, "999999.99"]),
            "category_id": pick_foreign_key(categories),
            "model_id": pick_foreign_key(models),
            "sell_start_date": pick_timestamp(),
            "sell_end_date": pick(
                [None, None, None, datetime(1900, 1, 1), DAYS[0], DAYS[1]]
            ),
        }

    for table, entity_ids, values in (
        (src.CUSTOMER, customers, generate_customer_values),
        (src.PRODUCT, products, generate_product_values),
    ):
        rows = {
            entity_id: {table.id_column: entity_id, **values()}
            for entity_id in [*entity_ids, -7]
        }
        for entity_id in entity_ids:
            shop.add(
                table, **rows[entity_id], modified_date=pick_timestamp(pick(DAYS[:14]))
            )
        for edit_id in generate_ids(400):
            row = rows.get(pick_foreign_key(entity_ids, False), rows[-7])
            new_values = values()
            column = pick([*new_values, list(new_values)[-1], list(new_values)[-1]])
            edited = row | {
                column: new_values[column],
                "edit_id": edit_id,
                "modified_date": pick_timestamp(),
            }
            add_with_duplicates(src.EDIT_FEEDS[table.name], **edited)

    order_dates = {order_id: pick(DAYS) for order_id in orders}
    for order_id, day in order_dates.items():
        add_with_duplicates(
            src.ORDER_HEADER,
            copies=60 if order_id == orders[1] else 0,
            order_id=order_id,
            customer_id=pick_foreign_key(customers),
            order_date=pick_timestamp(day),
            ship_date=pick_timestamp(
                day + timedelta(days=pick([-40, -1, 0, 1, 9, 180, 181]))
            ),
            batch_year=pick([*[day.year] * 9, None, 0, -1, 1, 9999, 10_000]),
            batch_month=pick([*[day.month] * 5, None, 0, 2, 13]),
            **{
                c: pick(AMOUNTS)
                for c in ("sub_total", "tax_amt", "freight", "total_due")
            },
            online_order_flag=pick([None, True, False]),
            ship_method=pick([None, 1, 2, -5]),
            territory=pick([None, 1, 2, 2**31 - 1]),
            modified_date=pick_timestamp(day),
        )
    for index, line_id in enumerate(generate_ids(700)):
        order_id = pick_foreign_key(orders)
        add_with_duplicates(
            src.ORDER_LINE,
            copies=0 if index else 500,
            line_id=line_id,
            order_id=order_id,
            product_id=pick_foreign_key(products),
            order_qty=pick(QUANTITIES),
            unit_price=pick(AMOUNTS),
            unit_price_discount=pick(RATES),
            line_total=pick(AMOUNTS),
            modified_date=pick_timestamp(order_dates.get(order_id)),
        )

    for table in (src.ORDER_HEADER, src.ORDER_LINE):
        rows, key = list(shop.rows[table.name]), table.id_column
        for edit_id in generate_ids(len(rows) // 4):
            row = pick(rows) | (
                {key: pick([-7, -8, -9])} if rng.random() < 0.05 else {}
            )
            column, is_delete = pick([c for c in row if c != key]), rng.random() < 0.2
            edited = (
                {key: row[key]} if is_delete else row | {column: pick(rows)[column]}
            )
            version = {
                "edit_id": edit_id,
                "modified_date": pick([row["modified_date"], pick_timestamp()]),
            }
            add_with_duplicates(
                src.ORDER_EDIT_FEEDS[table.name],
                **edited | version,
                is_deleted=is_delete,
            )

    tpch_dates = [
        None,
        datetime(1994, 12, 31),
        datetime(1995, 1, 1, 0, 1),
        datetime(2003, 1, 1),
    ]
    tpch_dates += [
        datetime(1995, 1, 1),
        datetime(1999, 5, 5),
        datetime(2002, 12, 31),
    ] * 4
    numbers = [None, 0.0, -1.0, 1.0, 0.25, 1024.5]
    for key in range(3):
        shop.add(other_schema.NATION, n_nationkey=key, n_name=pick(TEXTS))
    for key in customers:
        shop.add(
            other_schema.CUSTOMER, c_custkey=key, c_nationkey=pick([None, 0, 1, 2, 3])
        )
    for key in products:
        shop.add(other_schema.PART, p_partkey=key, p_type=pick(TEXTS[:4]))
    for key in orders:
        values = [
            key,
            pick_foreign_key(customers),
            pick(numbers),
            pick(tpch_dates),
            pick(TEXTS[:5]),
        ]
        shop.add(
            other_schema.ORDERS,
            **dict(zip(other_schema.ORDERS.columns, values, strict=True)),
        )
    for _ in range(400):
        keys = [pick_foreign_key(orders, False), pick_foreign_key(products)]
        values = [
            *keys,
            *rng.choices(numbers, k=3),
            pick(tpch_dates),
            pick([None, 1, 2]),
        ]
        columns = other_schema.LINEITEM.columns
        add_with_duplicates(
            other_schema.LINEITEM, **dict(zip(columns, values, strict=True))
        )
    return shop

"""Declared schemas of the source exports, the desk-request log and the mart.

Column names come from the rental application's tables. Ids are ``long``,
timestamps carry no time zone, money is ``decimal(10,2)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
S = T.StringType()
I = T.IntegerType()
TS = T.TimestampNTZType()
B = T.BooleanType()
D = T.DateType()
MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PAYMENT_SCHEMA = _schema(
    ("payment_id", L), ("customer_id", L), ("staff_id", L), ("rental_id", L),
    ("amount", MONEY), ("payment_date", TS),
)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "country": _schema(("country_id", L), ("country", S), ("last_update", TS)),
    "city": _schema(("city_id", L), ("city", S), ("country_id", L), ("last_update", TS)),
    "category": _schema(("category_id", L), ("name", S), ("last_update", TS)),
    "address": _schema(
        ("address_id", L), ("address", S), ("address2", S), ("district", S),
        ("city_id", L), ("postal_code", S), ("phone", S), ("last_update", TS),
    ),
    "patron": _schema(
        ("customer_id", L), ("store_id", L), ("first_name", S), ("last_name", S),
        ("email", S), ("address_id", L), ("activebool", B), ("create_date", D),
        ("last_update", TS), ("active", I),
    ),
    "film": _schema(
        ("film_id", L), ("title", S), ("description", S), ("release_year", I),
        ("length", I), ("last_update", TS),
    ),
    "film_category": _schema(("film_id", L), ("category_id", L), ("last_update", TS)),
    "actor": _schema(("actor_id", L), ("first_name", S), ("last_name", S), ("last_update", TS)),
    "film_actor": _schema(("film_id", L), ("actor_id", L), ("last_update", TS)),
    "inventory": _schema(("inventory_id", L), ("film_id", L), ("store_id", L), ("last_update", TS)),
    "rental": _schema(
        ("rental_id", L), ("rental_date", TS), ("inventory_id", L), ("customer_id", L),
        ("staff_id", L), ("return_date", TS), ("last_update", TS),
    ),
    "payment": PAYMENT_SCHEMA,
    "desk_request": _schema(
        ("request_id", L), ("requested_at", TS), ("kind", S),
        ("customer_id", L), ("inventory_id", L), ("staff_id", L), ("amount", MONEY),
        ("rental_id", L), ("store_id", L), ("first_name", S), ("last_name", S),
        ("email", S), ("address", S), ("city", S), ("district", S), ("phone", S),
        ("address2", S), ("postal_code", S),
    ),
}

# Tables whose first column identifies a row. The two bridges do not.
KEYED_TABLES = {
    name: schema.fields[0].name
    for name, schema in SOURCE_SCHEMAS.items()
    if name not in ("film_category", "film_actor")
}

# The five mart tables: surrogate key first, then natural key or foreign keys.
MART_SCHEMAS: dict[str, T.StructType] = {
    "dim_place": _schema(("place_key", L), ("country", S), ("city", S), ("address", S)),
    "dim_store": _schema(("store_key", L), ("store_id", L)),
    "dim_film": _schema(("film_key", L), ("category", S), ("actors", S), ("title", S)),
    "dim_date": _schema(("date_key", L), ("year", I), ("month", I), ("day", I)),
    "fact_rental": _schema(
        ("fact_key", L), ("place_key", L), ("store_key", L), ("film_key", L),
        ("date_key", L), ("rental_count", I), ("amount", I),
    ),
}

MART_TABLES = tuple(MART_SCHEMAS)

# The fact files as written: the declared fact columns plus the rental and category
# each row comes from, by which incremental refreshes recognise facts they hold.
FACT_FILE_SCHEMA = T.StructType([*MART_SCHEMAS["fact_rental"].fields, T.StructField("rental_id", L),
                                 T.StructField("category_id", L)])

# Declared constraints of the mart (its DDL), used by the quality checks.
NOT_NULL = {
    "dim_place": ["place_key", "country", "city", "address"],
    "dim_store": ["store_key", "store_id"],
    "dim_film": ["film_key", "category", "actors", "title"],
    "dim_date": ["date_key"],
    "fact_rental": ["fact_key"],
}

# What a version must hold to be published. A film whose cast has no complete name has no cast text: the checks report
# that, but the film and its rentals belong in the mart.
NOT_NULL_TO_PUBLISH = NOT_NULL | {"dim_film": ["film_key", "category", "title"]}

UNIQUE_KEYS = {
    "dim_place": [["place_key"], ["country", "city", "address"]],
    "dim_store": [["store_key"], ["store_id"]],
    "dim_film": [["film_key"], ["category", "actors", "title"]],
    "dim_date": [["date_key"], ["year", "month", "day"]],
    "fact_rental": [["fact_key"]],
}

# (table, column, lowest, highest): inclusive range checks; None is unbounded.
RANGE_CHECKS = [
    ("dim_date", "year", 0, 10000),
    ("dim_date", "month", 1, 12),
    ("dim_date", "day", 1, 31),
    ("fact_rental", "rental_count", 1, 1),
]

# (child column, parent table, parent key) for the fact table's foreign keys.
FACT_REFERENCES = [
    ("place_key", "dim_place", "place_key"),
    ("store_key", "dim_store", "store_key"),
    ("film_key", "dim_film", "film_key"),
    ("date_key", "dim_date", "date_key"),
]

# Foreign ids between source tables: (child, column, parent, parent column).
SOURCE_REFERENCES = [
    ("city", "country_id", "country", "country_id"),
    ("address", "city_id", "city", "city_id"),
    ("patron", "address_id", "address", "address_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "patron", "customer_id"),
]

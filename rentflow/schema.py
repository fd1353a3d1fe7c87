"""Declared schemas, keys, relationships and defaults of the rental tables.

Everything the loader, the integrity checks and the write jobs need to know
about the tables is stated here once, as data.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_TS = T.TimestampType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "store": _schema(
        ("store_id", _L), ("manager_staff_id", _L), ("address_id", _L), ("last_update", _TS)
    ),
    "staff": _schema(
        ("staff_id", _L), ("first_name", _S), ("last_name", _S), ("address_id", _L),
        ("email", _S), ("store_id", _L), ("active", T.BooleanType()), ("username", _S),
        ("password", _S), ("picture", T.BinaryType()), ("last_update", _TS),
    ),
    "address": _schema(
        ("address_id", _L), ("address", _S), ("address2", _S), ("district", _S),
        ("city_id", _L), ("city", _S), ("country_id", _L), ("country", _S),
        ("postal_code", _S), ("phone", _S), ("last_update", _TS),
    ),
    "renter": _schema(
        ("customer_id", _L), ("store_id", _L), ("first_name", _S), ("last_name", _S),
        ("email", _S), ("address_id", _L), ("activebool", T.BooleanType()),
        ("create_date", T.DateType()), ("active", T.IntegerType()), ("last_update", _TS),
    ),
    "film": _schema(
        ("film_id", _L), ("title", _S), ("description", _S), ("release_year", T.IntegerType()),
        ("language_id", _L), ("original_language_id", _L), ("rental_duration", T.ShortType()),
        ("rental_rate", T.DecimalType(4, 2)), ("length", T.ShortType()),
        ("replacement_cost", T.DecimalType(5, 2)), ("rating", _S),
        ("special_features", T.ArrayType(_S)), ("last_update", _TS),
    ),
    "actor": _schema(("actor_id", _L), ("first_name", _S), ("last_name", _S), ("last_update", _TS)),
    "film_actor": _schema(("actor_id", _L), ("film_id", _L), ("last_update", _TS)),
    "film_category": _schema(
        ("film_id", _L), ("category_id", _L), ("name", _S), ("last_update", _TS)
    ),
    "inventory": _schema(
        ("inventory_id", _L), ("film_id", _L), ("store_id", _L), ("last_update", _TS)
    ),
    "rental": _schema(
        ("rental_id", _L), ("rental_date", _TS), ("inventory_id", _L), ("customer_id", _L),
        ("return_date", _TS), ("staff_id", _L), ("last_update", _TS),
    ),
    "payment": _schema(
        ("payment_id", _L), ("customer_id", _L), ("staff_id", _L), ("rental_id", _L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", _TS),
    ),
    "rental_request": _schema(
        ("request_id", _L), ("ts", _TS), ("kind", _S), ("customer_id", _L),
        ("inventory_id", _L), ("staff_id", _L), ("rental_id", _L), ("amount", T.DoubleType()),
    ),
}

RENTAL_TABLES = [
    "store", "staff", "address", "renter", "film", "actor",
    "film_actor", "film_category", "inventory", "rental", "payment",
]

RENTAL_COLUMNS = [f.name for f in SCHEMAS["rental"].fields]
PAYMENT_COLUMNS = [f.name for f in SCHEMAS["payment"].fields]

# Columns that may hold NULL; every other column of a rental table is required.
OPTIONAL_COLUMNS: dict[str, set[str]] = {
    "address": {"address2", "postal_code"},
    "renter": {"email", "active", "last_update"},
    "staff": {"email", "password", "picture"},
    "film": {
        "description", "release_year", "original_language_id", "length", "rating",
        "special_features",
    },
    "rental": {"return_date"},
    "payment": {"rental_id"},
}


def required_columns(table: str) -> list[str]:
    optional = OPTIONAL_COLUMNS.get(table, set())
    return [f.name for f in SCHEMAS[table].fields if f.name not in optional]


def first_column(table: str) -> str:
    return SCHEMAS[table].fields[0].name


# Primary keys checked on raw rows. The rental export log repeats rental_id by
# design, so rental is checked on its natural key after reduction instead.
PRIMARY_KEYS: dict[str, list[str]] = {
    "store": ["store_id"],
    "staff": ["staff_id"],
    "address": ["address_id"],
    "renter": ["customer_id"],
    "film": ["film_id"],
    "actor": ["actor_id"],
    "inventory": ["inventory_id"],
    "film_actor": ["actor_id", "film_id"],
    "film_category": ["film_id", "category_id"],
    "payment": ["payment_date", "payment_id"],
}

RENTAL_NATURAL_KEY = ["rental_date", "inventory_id", "customer_id"]

# Foreign keys: (child table, child column, parent table). The parent column is
# the parent's first column. ``cascades`` is False where the schema refuses a
# parent key change instead of carrying it to the child.
FOREIGN_KEYS: list[tuple[str, str, str]] = [
    ("renter", "address_id", "address"),
    ("staff", "address_id", "address"),
    ("store", "address_id", "address"),
    ("renter", "store_id", "store"),
    ("staff", "store_id", "store"),
    ("inventory", "store_id", "store"),
    ("inventory", "film_id", "film"),
    ("film_actor", "film_id", "film"),
    ("film_category", "film_id", "film"),
    ("film_actor", "actor_id", "actor"),
    ("rental", "inventory_id", "inventory"),
    ("rental", "customer_id", "renter"),
    ("payment", "customer_id", "renter"),
    ("rental", "staff_id", "staff"),
    ("payment", "staff_id", "staff"),
    ("payment", "rental_id", "rental"),
]

NON_CASCADING = {
    ("staff", "store_id"),
    ("payment", "customer_id"),
    ("payment", "staff_id"),
    ("payment", "rental_id"),
}

# The rating enum in its declared order.
RATINGS = ["G", "PG", "PG-13", "R", "NC-17"]
YEAR_MIN, YEAR_MAX = 1901, 2155

# Column defaults applied to omitted columns of inserted rows. "now" and
# "today" stand for the insert time.
DEFAULTS: dict[str, dict[str, object]] = {
    "film": {
        "rental_duration": 3,
        "rental_rate": "4.99",
        "replacement_cost": "19.99",
        "rating": "G",
        "last_update": "now",
    },
    "renter": {"activebool": True, "create_date": "today", "last_update": "now"},
    "staff": {"active": True, "last_update": "now"},
    "store": {"last_update": "now"},
    "address": {"last_update": "now"},
    "actor": {"last_update": "now"},
    "film_actor": {"last_update": "now"},
    "film_category": {"last_update": "now"},
    "inventory": {"last_update": "now"},
    "rental": {"last_update": "now"},
}

# Request statuses.
CREATED = "CREATED"
INVALID_REQUEST = "INVALID_REQUEST"
INVALID_KIND = "INVALID_KIND"
INVENTORY_NOT_FOUND = "INVENTORY_NOT_FOUND"
ALREADY_RENTED = "ALREADY_RENTED"
LIMIT_EXCEEDED = "LIMIT_EXCEEDED"
FK_VIOLATION = "FK_VIOLATION"
RENTAL_NOT_FOUND = "RENTAL_NOT_FOUND"
RETURNED = "RETURNED"
ALREADY_RETURNED = "ALREADY_RETURNED"
WRONG_CUSTOMER = "WRONG_CUSTOMER"
AMOUNT_OUT_OF_RANGE = "AMOUNT_OUT_OF_RANGE"

MAX_OPEN_RENTALS = 3

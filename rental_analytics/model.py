"""Declared data model of the film-rental chain.

Every base table has an explicit Spark schema, a primary key and, where they
apply, foreign keys, text length limits and column defaults.  Jobs read the
tables with these schemas and the data-quality checks enforce the rules.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
BOOL = T.BooleanType()
MONEY_4_2 = T.DecimalType(4, 2)
MONEY_5_2 = T.DecimalType(5, 2)
#: Money sums and balances are exact decimals of this type.
MONEY_SUM = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "rental": _schema(
        ("rental_id", LONG, False),
        ("rental_date", TS, False),
        ("inventory_id", LONG, False),
        ("customer_id", LONG, False),
        ("return_date", TS, True),
        ("staff_id", LONG, False),
        ("last_update", TS, False),
    ),
    "payment": _schema(
        ("payment_id", LONG, False),
        ("customer_id", LONG, False),
        ("staff_id", LONG, False),
        ("rental_id", LONG, False),
        ("amount", MONEY_5_2, True),
        ("payment_date", TS, False),
    ),
    "inventory": _schema(
        ("inventory_id", LONG, False),
        ("film_id", LONG, False),
        ("store_id", LONG, False),
        ("last_update", TS, False),
    ),
    "patron": _schema(
        ("customer_id", LONG, False),
        ("store_id", LONG, False),
        ("first_name", STR, False),
        ("last_name", STR, False),
        ("email", STR, True),
        ("address_id", LONG, False),
        ("activebool", BOOL, False),
        ("create_date", DATE, False),
        ("last_update", TS, True),
        ("active", INT, True),
    ),
    "address": _schema(
        ("address_id", LONG, False),
        ("address", STR, False),
        ("address2", STR, True),
        ("district", STR, False),
        ("city_id", LONG, False),
        ("city", STR, False),
        ("country_id", LONG, False),
        ("country", STR, False),
        ("postal_code", STR, True),
        ("phone", STR, False),
        ("last_update", TS, False),
    ),
    "store": _schema(
        ("store_id", LONG, False),
        ("manager_staff_id", LONG, False),
        ("address_id", LONG, False),
        ("last_update", TS, False),
    ),
    "staff": _schema(
        ("staff_id", LONG, False),
        ("first_name", STR, False),
        ("last_name", STR, False),
        ("address_id", LONG, False),
        ("email", STR, True),
        ("store_id", LONG, False),
        ("active", BOOL, False),
        ("username", STR, False),
        ("password", STR, True),
        ("picture", T.BinaryType(), True),
        ("last_update", TS, False),
    ),
    "film": _schema(
        ("film_id", LONG, False),
        ("title", STR, False),
        ("description", STR, True),
        ("release_year", INT, True),
        ("language_id", LONG, False),
        ("rental_duration", INT, False),
        ("rental_rate", MONEY_4_2, False),
        ("length", INT, True),
        ("replacement_cost", MONEY_5_2, False),
        ("rating", STR, True),
        ("special_features", T.ArrayType(STR, True), True),
        ("last_update", TS, False),
    ),
    "film_category": _schema(
        ("film_id", LONG, False),
        ("category_id", LONG, False),
        ("last_update", TS, False),
    ),
    "category": _schema(
        ("category_id", LONG, False),
        ("name", STR, False),
        ("last_update", TS, False),
    ),
    "film_actor": _schema(
        ("actor_id", LONG, False),
        ("film_id", LONG, False),
        ("last_update", TS, False),
    ),
    "actor": _schema(
        ("actor_id", LONG, False),
        ("first_name", STR, False),
        ("last_name", STR, False),
        ("last_update", TS, False),
    ),
}

#: Base tables in load order (dimensions first, then facts).
TABLE_NAMES: tuple[str, ...] = (
    "actor",
    "category",
    "film",
    "film_actor",
    "film_category",
    "address",
    "store",
    "staff",
    "patron",
    "inventory",
    "rental",
    "payment",
)

#: Primary keys.  The feed tables (rental, payment) repeat rows by design; the
#: key holds on their current state.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "rental": ("rental_id",),
    "payment": ("payment_id",),
    "inventory": ("inventory_id",),
    "patron": ("customer_id",),
    "address": ("address_id",),
    "store": ("store_id",),
    "staff": ("staff_id",),
    "film": ("film_id",),
    "film_category": ("film_id", "category_id"),
    "category": ("category_id",),
    "film_actor": ("actor_id", "film_id"),
    "actor": ("actor_id",),
}

#: Unique indexes besides the primary keys.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "store": (("manager_staff_id",),),
    "rental": (("rental_date", "inventory_id", "customer_id"),),
}

#: Foreign keys as (child table, column, parent table, parent column).
#: store_id columns are deliberately not foreign keys.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("rental", "customer_id", "patron", "customer_id"),
    ("payment", "customer_id", "patron", "customer_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("patron", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
)

#: Maximum text lengths in characters, per column name.
TEXT_LIMITS: dict[str, int] = {
    "title": 255,
    "first_name": 45,
    "last_name": 45,
    "email": 50,
    "address": 50,
    "address2": 50,
    "city": 50,
    "country": 50,
    "district": 20,
    "postal_code": 10,
    "phone": 20,
    "name": 25,
    "username": 16,
    "password": 40,
}

#: Tables whose text columns are checked against TEXT_LIMITS; category's
#: ``name`` is the only ``name`` column with a limit.
TEXT_LIMIT_TABLES: dict[str, tuple[str, ...]] = {
    "film": ("title",),
    "patron": ("first_name", "last_name", "email"),
    "address": ("address", "address2", "city", "country", "district", "postal_code", "phone"),
    "staff": ("first_name", "last_name", "email", "username", "password"),
    "actor": ("first_name", "last_name"),
    "category": ("name",),
}

#: Allowed film ratings (the mpaa_rating enum), in declaration order.
RATINGS: tuple[str, ...] = ("G", "PG", "PG-13", "R", "NC-17")

#: Allowed range of film.release_year (the ``year`` domain).
RELEASE_YEAR_RANGE: tuple[int, int] = (1901, 2155)

#: Declared column defaults of film; ``last_update`` defaults to the load time.
FILM_DEFAULTS: dict[str, object] = {
    "rental_duration": 3,
    "rental_rate": "4.99",
    "replacement_cost": "19.99",
    "rating": "G",
}

#: Declared constant defaults per table; ``last_update`` and ``create_date``
#: default to the load time.
COLUMN_DEFAULTS: dict[str, dict[str, object]] = {"film": FILM_DEFAULTS, "patron": {"activebool": True}}

#: Dump files whose columns differ from a base table: addresses come with city
#: and country in files of their own.
DUMP_SCHEMAS: dict[str, T.StructType] = {
    "address": _schema(
        ("address_id", LONG, False),
        ("address", STR, False),
        ("address2", STR, True),
        ("district", STR, False),
        ("city_id", LONG, False),
        ("postal_code", STR, True),
        ("phone", STR, False),
        ("last_update", TS, False),
    ),
    "city": _schema(("city_id", LONG, False), ("city", STR, False), ("country_id", LONG, False), ("last_update", TS, False)),
    "country": _schema(("country_id", LONG, False), ("country", STR, False), ("last_update", TS, False)),
    "language": _schema(("language_id", LONG, False), ("name", STR, False), ("last_update", TS, False)),
}

#: Payments per staff member and day.
TAKINGS_SCHEMA = _schema(
    ("staff_id", LONG, False), ("day", DATE, False), ("store_id", LONG, True), ("payments", LONG, False), ("takings", MONEY_SUM, False)
)

#: Lifecycle output table, with arrays as real arrays.
LIFECYCLE_SCHEMA = _schema(
    ("customer_id", LONG, False),
    ("first_30_days_revenue", T.DoubleType(), True),
    ("customer_value_tier", STR, True),
    ("first_rental", T.ArrayType(STR, True), True),
    ("last_rental", T.ArrayType(STR, True), True),
    ("last_rental_date", DATE, True),
    ("avg_days_between_rentals", INT, True),
    ("lifetime_revenue", T.DoubleType(), True),
    ("favourite_actors", T.ArrayType(STR, True), True),
    ("favourite_categories", T.ArrayType(STR, True), True),
)

#: The incremental lifecycle table keeps the last rental timestamp, which is
#: also its high-water mark.
LIFECYCLE_INCREMENTAL_SCHEMA = T.StructType(
    [
        T.StructField("last_rental_datetime", TS, True) if f.name == "last_rental_date" else f
        for f in LIFECYCLE_SCHEMA.fields
    ]
)

#: Declared lifecycle table of the SQL export, whose array columns are text.
LIFECYCLE_TEXT_SCHEMA = T.StructType(
    [
        T.StructField(f.name, STR, True) if isinstance(f.dataType, T.ArrayType) else f
        for f in LIFECYCLE_SCHEMA.fields
    ]
)

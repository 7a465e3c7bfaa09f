"""Small hand-made table sets for edge-case tests.

Rows are given as dicts; omitted columns get harmless defaults, so each test
states only what it is about.  Every value here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal
import tempfile

from rental_analytics.model import SCHEMAS, TABLE_NAMES

T0 = dt.datetime(2005, 1, 1)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def money(text: str) -> decimal.Decimal:
    return decimal.Decimal(text)


DEFAULTS = {
    "rental": {"return_date": None, "staff_id": 1, "last_update": T0},
    "payment": {"staff_id": 1, "payment_date": T0},
    "inventory": {"store_id": 1, "last_update": T0},
    "patron": {
        "store_id": 1, "first_name": "ANN", "last_name": "LEE", "email": None, "address_id": 1,
        "activebool": True, "create_date": dt.date(2005, 1, 1), "last_update": T0, "active": 1,
    },
    "address": {
        "address": "1 Main St", "address2": None, "district": "North", "city_id": 1, "city": "Springfield",
        "country_id": 1, "country": "Freedonia", "postal_code": "12345", "phone": "5550100", "last_update": T0,
    },
    "store": {"manager_staff_id": 1, "address_id": 1, "last_update": T0},
    "staff": {
        "first_name": "Ola", "last_name": "Testman", "address_id": 1, "email": None, "store_id": 1,
        "active": True, "username": "ola", "password": None, "picture": None, "last_update": T0,
    },
    "film": {
        "description": None, "release_year": 2006, "language_id": 1, "rental_duration": 3,
        "rental_rate": money("4.99"), "length": 90, "replacement_cost": money("19.99"), "rating": "G",
        "special_features": None, "last_update": T0,
    },
    "film_category": {"last_update": T0},
    "category": {"last_update": T0},
    "film_actor": {"last_update": T0},
    "actor": {"last_update": T0},
}


def write_tables(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Write every base table (empty unless given) under a new folder."""
    folder = folder or tempfile.mkdtemp(prefix="rental-analytics-tables-")
    for name in TABLE_NAMES:
        schema = SCHEMAS[name]
        rows = []
        for given in tables.get(name, []):
            row = {**DEFAULTS[name], **given}
            rows.append(tuple(row.get(f.name) for f in schema.fields))
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def catalogue(films: list[tuple[int, str]], category_of: dict[int, list[int]] | None = None) -> dict:
    """Films with categories named ``Cat<id>``."""
    category_of = category_of or {}
    cats = sorted({c for cs in category_of.values() for c in cs})
    return {
        "film": [{"film_id": f, "title": title} for f, title in films],
        "film_category": [{"film_id": f, "category_id": c} for f, cs in category_of.items() for c in cs],
        "category": [{"category_id": c, "name": f"Cat{c}"} for c in cats],
        "inventory": [{"inventory_id": f * 10, "film_id": f} for f, _ in films],
    }

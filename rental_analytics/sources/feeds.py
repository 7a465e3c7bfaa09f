"""Reducing the rental and payment feeds to their current state.

The rental feed holds one row per recorded state of a loan (an open version
and later a returned one) plus identical re-deliveries; the payment feed
repeats rows identically.  Every job starts from these reductions.

Both are single hash aggregates on the row key, so Spark pre-aggregates on the
map side and shuffles each row once.  Keys are near-unique, so there is no
skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RENTAL_COLUMNS = ("rental_id", "rental_date", "inventory_id", "customer_id", "return_date", "staff_id", "last_update")
PAYMENT_COLUMNS = ("payment_id", "customer_id", "staff_id", "rental_id", "amount", "payment_date")


def latest_versions(df: DataFrame, key: str, version: str = "last_update") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Rows equal in key and version must be identical, which makes the choice
    unique and the result independent of input order and repeats.
    """
    # One max_by per column rather than one over a struct: with fixed-width
    # columns every buffer stays fixed-width, so Spark plans a hash aggregate
    # with map-side combining instead of a sort aggregate.  All columns come
    # from the same row because the chosen version's copies are identical.
    rest = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(
        *[(F.max(c) if c == version else F.max_by(c, F.col(version))).alias(c) for c in rest]
    )


def current_rentals(rental: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Current state of every rental: its row with the latest last_update.

    ``columns`` (which must include rental_id and last_update) narrows the
    rows before the shuffle.
    """
    cols = list(columns) if columns else list(RENTAL_COLUMNS)
    return latest_versions(rental.select(*cols), "rental_id").select(*cols)


def unique_payments(payment: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per payment_id.

    A grouped aggregate, so copies collapse on the map side before the
    shuffle even if one payment is delivered a great many times.  Copies are
    identical, so any row of a group will do.  ``columns`` narrows the rows
    before the shuffle.
    """
    cols = list(columns) if columns else list(PAYMENT_COLUMNS)
    cols = ["payment_id"] + [c for c in cols if c != "payment_id"]
    return payment.select(*cols).groupBy("payment_id").agg(*[F.any_value(c).alias(c) for c in cols[1:]])

"""Relations shared by the jobs: current rentals, unique payments, the copy
catalogue and the per-rental detail.

Each builder takes the table bundle and returns a lazy DataFrame; Catalyst
inlines them into every plan that uses them, prunes unused columns and
reuses identical shuffles.  A bundle may carry an already-reduced
``current_rental`` table (the output of the rental feed upsert), in which
case the full feed is not re-reduced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_analytics.sources.feeds import current_rentals, unique_payments
from rental_analytics.sources.tables import Tables


def rentals(t: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """Current rentals, projected to ``columns`` before the reduction so the
    shuffle carries only what the caller needs."""
    cols = list(columns) if columns else None
    current = t.overrides.get("current_rental")
    if current is not None:
        return current.select(*cols) if cols else current
    feed = t.rental
    if cols:
        keep = ["rental_id", "last_update"] + [c for c in cols if c not in ("rental_id", "last_update")]
        return current_rentals(feed.select(*keep), keep).select(*cols)
    return current_rentals(feed)


def rentals_where(t: Tables, condition, columns: Sequence[str]) -> DataFrame:
    """Current rentals whose current row meets ``condition`` (a predicate on
    rental columns that ``columns`` include).

    The current row of a rental is one of its versions, so only rentals with
    some version meeting the condition are reduced: the condition filters
    the raw feed first, where it reaches the Parquet scan, and the versions
    of the matching rentals are then reduced and filtered again."""
    current = t.overrides.get("current_rental")
    if current is not None:
        return current.filter(condition).select(*columns)
    matching = t.rental.filter(condition).select("rental_id").distinct()
    versions = t.rental.join(matching, "rental_id", "left_semi")
    return rentals(t.replace(rental=versions), columns).filter(condition)


def payments(t: Tables, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per payment_id."""
    cols = list(columns) if columns else None
    pay = unique_payments(t.payment, cols)
    return pay.select(*cols) if cols else pay


def payments_where(t: Tables, condition, columns: Sequence[str]) -> DataFrame:
    """Payments that meet ``condition``, one row per payment_id.  Repeats of a
    payment are identical, so the condition filters the scan."""
    return payments(t.replace(payment=t.payment.filter(condition)), ["payment_id", *columns])


def copies(t: Tables) -> DataFrame:
    """Copies whose film exists: inventory_id, film_id, store_id, title."""
    return t.inventory.select("inventory_id", "film_id", "store_id").join(
        t.film.select("film_id", "title"), "film_id"
    )


def rental_films(t: Tables, rental: DataFrame) -> DataFrame:
    """Each rental with the film of its copy; film_id and title are NULL when
    the copy or its film is missing."""
    return rental.join(copies(t).select("inventory_id", "film_id", "title"), "inventory_id", "left")


def rental_payments(t: Tables, rental: DataFrame, payment: DataFrame | None = None) -> DataFrame:
    """Each of the ``rental`` rows once per payment, or once with a NULL
    payment_id and amount.  Payments of other rentals drop out."""
    payment = payment if payment is not None else payments(t, ["rental_id", "payment_id", "amount"])
    return rental.join(payment.select("rental_id", "payment_id", "amount"), "rental_id", "left")


def rental_detail(t: Tables, rental: DataFrame | None = None, payment: DataFrame | None = None) -> DataFrame:
    """Each current rental once per payment, or once with NULL revenue.

    customer_id is the rental's customer, not the payer.  Payments of missing
    rentals drop out.  The rental reduction is already hash partitioned on
    rental_id, so only the reduced payments are shuffled for the join.
    """
    rental = rental if rental is not None else rentals(t, ["rental_id", "rental_date", "inventory_id", "customer_id"])
    return rental_films(t, rental_payments(t, rental, payment)).select(
        "customer_id",
        "rental_id",
        "payment_id",
        F.to_date("rental_date").alias("rental_date"),
        F.col("rental_date").alias("rental_datetime"),
        F.col("amount").alias("revenue"),
        F.col("title").alias("film_name"),
    )


def rental_detail_job(spark, path: str) -> DataFrame:
    """Each current rental with its date, payments and film title."""
    from rental_analytics.sources.tables import load_tables

    return rental_detail(load_tables(spark, path))

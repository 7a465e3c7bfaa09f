"""Stock, balances and rewards, answered for every id at once.

Each function takes optional id filters instead of one id per call; filters
are plain predicates, so they reach the Parquet scans.  All of them are joins
to aggregates of the facts: the open rentals per copy, the fees and payments
per customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from rental_analytics.plans.relations import payments_where, rentals, rentals_where
from rental_analytics.plans.terms import late_fee, with_terms
from rental_analytics.sources.tables import Tables, load_tables



def _filtered_inventory(t: Tables, film_id=None, store_id=None, inventory_id=None) -> DataFrame:
    inv = t.inventory.select("inventory_id", "film_id", "store_id")
    if inventory_id is not None:
        inv = inv.filter(F.col("inventory_id") == F.lit(inventory_id))
    if film_id is not None:
        inv = inv.filter(F.col("film_id") == F.lit(film_id))
    if store_id is not None:
        inv = inv.filter(F.col("store_id") == F.lit(store_id))
    return inv


def open_rentals(t: Tables, inventory_id=None) -> DataFrame:
    """Current rentals with no return date, of every copy or of one."""
    columns = ["rental_id", "inventory_id", "customer_id", "rental_date", "return_date"]
    of_copy = F.col("inventory_id") == F.lit(inventory_id)
    current = rentals(t, columns) if inventory_id is None else rentals_where(t, of_copy, columns)
    return current.filter(F.col("return_date").isNull())


def inventory_status(t: Tables, film_id=None, store_id=None, inventory_id=None) -> DataFrame:
    """in_stock per copy (or of one): false when a current rental of it is open."""
    out_copies = open_rentals(t, inventory_id).select("inventory_id").distinct().withColumn("_out", F.lit(True))
    inv = _filtered_inventory(t, film_id, store_id, inventory_id)
    return inv.join(out_copies, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", F.col("_out").isNull().alias("in_stock")
    )


def inventory_in_stock_job(spark: SparkSession, path: str) -> DataFrame:
    """Whether each copy is in stock."""
    return inventory_status(load_tables(spark, path)).select("inventory_id", "in_stock")


def inventory_holders(t: Tables, inventory_id=None) -> DataFrame:
    """The customer holding each copy (or one): of its open rentals the one with
    the latest rental_date, then the greatest rental_id; NULL when in stock."""
    holder = open_rentals(t, inventory_id).groupBy("inventory_id").agg(
        F.max_by("customer_id", F.struct("rental_date", "rental_id")).alias("customer_id")
    )
    return _filtered_inventory(t, inventory_id=inventory_id).select("inventory_id").join(holder, "inventory_id", "left")


def inventory_held_by_customer_job(spark: SparkSession, path: str) -> DataFrame:
    """Current holder of every copy."""
    return inventory_holders(load_tables(spark, path))


def films_in_stock(t: Tables, film_id=None, store_id=None) -> DataFrame:
    """Copies available to rent, optionally of one film and/or store."""
    open_copies = open_rentals(t).select("inventory_id")
    return _filtered_inventory(t, film_id, store_id).join(open_copies, "inventory_id", "left_anti").select(
        "film_id", "store_id", "inventory_id"
    )


def films_not_in_stock(t: Tables, film_id=None, store_id=None) -> DataFrame:
    """Copies out on rental, optionally of one film and/or store."""
    open_copies = open_rentals(t).select("inventory_id")
    return _filtered_inventory(t, film_id, store_id).join(open_copies, "inventory_id", "left_semi").select(
        "film_id", "store_id", "inventory_id"
    )


def film_in_stock_job(spark: SparkSession, path: str) -> DataFrame:
    """Available copies of every film in every store."""
    return films_in_stock(load_tables(spark, path))


def film_not_in_stock_job(spark: SparkSession, path: str) -> DataFrame:
    """Copies of every film in every store that are out."""
    return films_not_in_stock(load_tables(spark, path))


def film_availability(t: Tables) -> DataFrame:
    """Per (film, store): copies, copies in stock and copies out."""
    return (
        inventory_status(t)
        .groupBy("film_id", "store_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if("in_stock").alias("in_stock"))
        .withColumn("out", F.col("copies") - F.col("in_stock"))
    )


def film_availability_by_store_job(spark: SparkSession, path: str) -> DataFrame:
    """Copies, in-stock and out counts per film and store."""
    return film_availability(load_tables(spark, path))


def customer_balances(
    t: Tables, as_of, charge_replacement: bool = False, customer_id=None, terms: DataFrame | None = None
) -> DataFrame:
    """What each customer (or only ``customer_id``) owes at ``as_of``: rental
    fees plus late fees minus payments, exact.

    Rentals count when dated up to ``as_of`` and their copy and film exist.
    The late fee is 1.00 per whole day a returned rental was kept beyond its
    rental duration (returns after ``as_of`` still count; open rentals owe
    none).  With ``charge_replacement`` a rental kept (or, if open, out at
    ``as_of``) longer than twice its duration also owes the replacement cost.
    Payments count by payer up to ``as_of``.  Customers without activity owe
    0.00.  With film ``terms`` (see ``plans.terms``), rates and durations are
    those valid when a rental began instead of the present ones.
    """
    when = F.lit(as_of).cast("timestamp_ntz")
    asked = F.lit(True) if customer_id is None else F.col("customer_id") == F.lit(customer_id)
    columns = ["rental_id", "customer_id", "inventory_id", "rental_date", "return_date"]
    rented = (
        (rentals(t, columns) if customer_id is None else rentals_where(t, asked, columns))
        .filter(F.col("rental_date") <= when)
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
    )
    charged = with_terms(rented, t, terms)
    charges = [F.col("rental_rate").cast("decimal(18,2)"), late_fee()]
    if charge_replacement:
        held = micros_between("rental_date", F.coalesce(F.col("return_date"), when))
        overdue = held > F.col("rental_duration").cast("long") * F.lit(2 * MICROS_PER_DAY)
        charges.append(F.when(overdue, F.col("replacement_cost")).otherwise(F.lit(0)).cast("decimal(18,2)"))
    owed = charged.groupBy("customer_id").agg(
        F.sum(sum(charges[1:], charges[0])).cast("decimal(18,2)").alias("owed")
    )
    paid = (
        payments_where(t, (F.col("payment_date") <= when) & asked, ["customer_id", "amount"])
        .groupBy("customer_id")
        .agg(F.sum("amount").cast("decimal(18,2)").alias("paid"))
    )
    balance = F.coalesce(F.col("owed"), F.lit(0)) - F.coalesce(F.col("paid"), F.lit(0))
    return (
        t.patron.filter(asked)
        .select("customer_id")
        .join(owed, "customer_id", "left")
        .join(paid, "customer_id", "left")
        .select("customer_id", balance.cast("decimal(18,2)").alias("balance"))
    )


def customer_balance_job(spark: SparkSession, path: str, as_of: str = "2006-01-01 00:00:00") -> DataFrame:
    """Every customer's balance at the start of 2006."""
    return customer_balances(load_tables(spark, path), as_of)


def reward_month(today: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month three months before today's."""
    month = today.month - 3
    year = today.year
    if month < 1:
        month += 12
        year -= 1
    first = dt.date(year, month, 1)
    nxt = dt.date(year + (month == 12), month % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def rewards_report(t: Tables, min_purchases: int, min_amount, today: dt.date) -> DataFrame:
    """Customer rows of those with more than ``min_purchases`` payments and
    more than ``min_amount`` paid in the month three months before today."""
    if min_purchases is None or min_purchases <= 0:
        raise ValueError("min_purchases must be greater than 0")
    if min_amount is None or float(min_amount) <= 0:
        raise ValueError("min_amount must be greater than 0")
    first, last = reward_month(today)
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (first, last + dt.timedelta(days=1)))
    in_month = payments_where(t, (F.col("payment_date") >= start) & (F.col("payment_date") < end), ["customer_id", "amount"])
    qualified = (
        in_month.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_total"))
        .filter((F.col("_n") > F.lit(min_purchases)) & (F.col("_total") > F.lit(str(min_amount)).cast("decimal(18,2)")))
    )
    return t.patron.join(qualified.select("customer_id"), "customer_id", "left_semi")


def rewards_report_job(spark: SparkSession, path: str) -> DataFrame:
    """Customers with more than 3 payments and 10.00 in March 2006."""
    return rewards_report(load_tables(spark, path), 3, "10.00", dt.date(2006, 6, 15))


def addresses_emails(t: Tables) -> DataFrame:
    """Per address, the emails of its customers joined by ', ' in byte order;
    NULL when all are NULL."""
    from rental_analytics.functions.text import group_concat

    return t.patron.groupBy("address_id").agg(group_concat("email").alias("emails"))


def group_concat_job(spark: SparkSession, path: str) -> DataFrame:
    """The customer emails of every address as one text."""
    return addresses_emails(load_tables(spark, path))


def last_day_job(spark: SparkSession, path: str) -> DataFrame:
    """Last day of the month of every current rental."""
    return rentals(load_tables(spark, path), ["rental_id", "rental_date"]).select(
        "rental_id", F.last_day("rental_date").alias("month_end")
    )


def overdue_rentals(t: Tables, as_of) -> DataFrame:
    """Copies out at ``as_of`` past their due date: rented at or before it,
    not returned by then, and held longer than the film's rental duration.
    One row per rental with its store, customer, title and whole days
    overdue (0 on the first day)."""
    when = F.lit(as_of).cast("timestamp_ntz")
    out = rentals(t, ["rental_id", "rental_date", "inventory_id", "customer_id", "return_date"]).filter(
        (F.col("rental_date") <= when) & (F.col("return_date").isNull() | (F.col("return_date") > when))
    )
    films = t.film.select("film_id", "title", "rental_duration")
    held = micros_between("rental_date", when)
    overdue = held - F.col("rental_duration").cast("long") * F.lit(MICROS_PER_DAY)
    return (
        out.join(t.inventory.select("inventory_id", "film_id", "store_id"), "inventory_id")
        .join(films, "film_id")
        .filter(overdue > 0)
        .withColumn("days_overdue", floor_div(overdue, MICROS_PER_DAY).cast("int"))
        .select("rental_id", "store_id", "customer_id", F.col("title").alias("film"), "rental_date", "days_overdue")
    )


def overdue_rentals_job(spark: SparkSession, path: str, as_of: str = "2006-01-01 00:00:00") -> DataFrame:
    """Copies overdue at the start of 2006."""
    return overdue_rentals(load_tables(spark, path), as_of)

"""Erasing the personal data of customers who have long been inactive.

Names, email and address go; the customer's id stays, so that rentals and
payments still add up.  An address is erased only when nobody else uses it.
Erasing again with the same dates gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.plans.relations import rentals
from rental_analytics.session import checkpointed, work_path
from rental_analytics.sources.storage import create_table_as
from rental_analytics.sources.tables import Tables, load_tables

#: What an erased customer's columns hold.
ERASED_CUSTOMER = {"first_name": "", "last_name": "", "email": None, "activebool": False, "active": 0}
#: Columns of an address that lead to a person; city and country stay.
ADDRESS_DETAILS = ("address", "address2", "district", "postal_code", "phone")


def inactive_customers(t: Tables, cutoff: str) -> DataFrame:
    """Ids of customers who signed up before the day of ``cutoff``, have no copy
    on loan, and neither rented, returned nor paid anything from ``cutoff`` on."""
    since = F.lit(cutoff).cast("timestamp_ntz")
    loans = rentals(t, ["rental_id", "customer_id", "rental_date", "return_date"]).filter(
        F.col("return_date").isNull() | (F.col("return_date") >= since) | (F.col("rental_date") >= since)
    )
    paid = t.payment.filter(F.col("payment_date") >= since)
    # Distinct ids, so that a busy customer is one row in the join.
    active = loans.select("customer_id").union(paid.select("customer_id")).distinct()
    return t.patron.filter(F.col("create_date") < F.to_date(since)).select("customer_id").join(active, "customer_id", "left_anti")


def _erase(df: DataFrame, key: str, chosen: DataFrame, values: dict[str, object], now: str) -> DataFrame:
    """``df`` with ``values``, and ``now`` as last update, in the rows whose ``key`` is chosen."""
    marked = df.join(chosen.select(key).distinct().withColumn("_erased", F.lit(True)), key, "left")
    new = {**values, "last_update": now}

    def column(field) -> Column:
        if field.name not in new:
            return F.col(field.name)
        value = F.lit(new[field.name]).cast(field.dataType)
        return F.when(F.col("_erased"), value).otherwise(F.col(field.name)).alias(field.name)

    return marked.select(*[column(f) for f in df.schema.fields])


def erase_customers(t: Tables, inactive: DataFrame, now: str) -> DataFrame:
    """The customer table without the personal data of ``inactive`` customers."""
    return _erase(t.patron, "customer_id", inactive, ERASED_CUSTOMER, now)


def erase_addresses(t: Tables, inactive: DataFrame, now: str) -> DataFrame:
    """The address table, emptied where only ``inactive`` customers use an
    address, and no other customer, staff member or store."""
    theirs = t.patron.join(inactive, "customer_id", "left_semi").select("address_id")
    others = t.patron.join(inactive, "customer_id", "left_anti").select("address_id")
    used = others.union(t.staff.select("address_id")).union(t.store.select("address_id"))
    return _erase(t.address, "address_id", theirs.join(used, "address_id", "left_anti"), dict.fromkeys(ADDRESS_DETAILS, ""), now)


def erase_inactive_customers(t: Tables, cutoff: str, now: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the erased customer and address tables as ``patron.parquet`` and
    ``address.parquet`` in ``folder``, unless they are there, and return both as
    stored."""
    # Both tables must agree on who is inactive, and that is found only once.
    inactive = checkpointed(inactive_customers(t, cutoff))
    return (
        create_table_as(erase_customers(t, inactive, now), f"{folder}/patron.parquet"),
        create_table_as(erase_addresses(t, inactive, now), f"{folder}/address.parquet"),
    )


def erase_inactive_customers_job(spark: SparkSession, path: str) -> DataFrame:
    """The customer table at the start of 2007, without the data of customers
    inactive for two years; both erased tables are written to a fresh folder."""
    folder = work_path(spark, "erased_customers")
    return erase_inactive_customers(load_tables(spark, path), "2005-01-01 00:00:00", "2007-01-01 00:00:00", folder)[0]

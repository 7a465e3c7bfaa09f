"""Film terms as they were: rates and loan periods with their time of validity.

A film's price and loan period change over the years, while the film table holds
the present ones only.  A terms table keeps every version from the moment it
starts, and rentals are charged by the version valid when they began.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between
from rental_analytics.model import MONEY_SUM
from rental_analytics.plans.relations import payments, rentals
from rental_analytics.sources.tables import Tables

#: The start of versions that hold from the beginning.
BEGINNING = "0001-01-01 00:00:00"


def write_film_terms(versions: DataFrame, path: str) -> DataFrame:
    """Store ``versions`` (``film_id``, ``valid_from``, ``rental_rate``,
    ``rental_duration``) with the moment each one ends, at a new ``path`` and
    return them as stored.

    A version ends when the film's next one starts; the last one has no end
    (NULL).  A NULL ``valid_from`` means from the beginning.
    """
    start = F.coalesce("valid_from", F.lit(BEGINNING).cast("timestamp_ntz"))
    following = F.lead("valid_from").over(Window.partitionBy("film_id").orderBy("valid_from"))
    dated = versions.withColumn("valid_from", start).withColumn("valid_until", following)
    dated.select("film_id", "valid_from", "valid_until", "rental_rate", "rental_duration").write.parquet(path)
    return versions.sparkSession.read.parquet(path)


def with_terms(rented: DataFrame, t: Tables, terms: DataFrame | None = None) -> DataFrame:
    """``rented`` (with ``film_id`` and ``rental_date``) with the film's
    ``rental_rate``, ``rental_duration`` and ``replacement_cost``: the present
    ones, or those of the version in ``terms`` valid at the rental date."""
    present = ["rental_rate", "rental_duration"] if terms is None else []
    films = rented.join(t.film.select("film_id", "replacement_cost", *present), "film_id")
    if terms is None:
        return films
    moment = F.col("rental_date")
    valid = (moment >= F.col("v.valid_from")) & (F.col("v.valid_until").isNull() | (moment < F.col("v.valid_until")))
    versions = terms.alias("v")
    return films.join(versions, (films["film_id"] == F.col("v.film_id")) & valid).select(
        *[films[c] for c in films.columns], "v.rental_rate", "v.rental_duration"
    )


def late_fee(start: str = "rental_date", end: str = "return_date", days: str = "rental_duration") -> Column:
    """1.00 for each whole day beyond the loan period; nothing for open rentals."""
    excess = micros_between(start, end) - F.col(days).cast("long") * F.lit(MICROS_PER_DAY)
    return F.coalesce(F.when(excess > 0, floor_div(excess, MICROS_PER_DAY)), F.lit(0)).cast(MONEY_SUM)


def charge_audit(t: Tables, terms: DataFrame) -> DataFrame:
    """Per current rental of a known copy and film: the rate and late fee it
    should have cost under the ``terms`` valid at its date, what was paid for it,
    and the difference (negative when something is owed)."""
    paid = payments(t, ["payment_id", "rental_id", "amount"]).groupBy("rental_id").agg(F.sum("amount").alias("paid"))
    rented = rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"]).join(
        t.inventory.select("inventory_id", "film_id"), "inventory_id"
    )
    charged = with_terms(rented, t, terms).join(paid, "rental_id", "left").select(
        "rental_id", F.col("rental_rate").cast(MONEY_SUM).alias("rental_rate"), late_fee().alias("late_fee"),
        F.coalesce("paid", F.lit(0)).cast(MONEY_SUM).alias("paid"),
    )
    difference = F.col("paid") - F.col("rental_rate") - F.col("late_fee")
    return charged.withColumn("difference", difference.cast(MONEY_SUM))

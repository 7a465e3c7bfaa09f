"""Sales reports: top titles per category and trimmed customer value.

Both are aggregate-then-rank plans: facts are reduced to one row per
(category, title) or per (store, month, customer) with map-side partial
aggregation, and only those small aggregates are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.ranking import percent_rank_by_histogram
from rental_analytics.operators.topk import top_k_per_group
from rental_analytics.plans.relations import payments, rental_films, rentals, rentals_where
from rental_analytics.sources.tables import Tables, load_tables

#: The first half of 2005, the period the top-titles report covers by default.
H1_2005 = ("2005-01-01 00:00:00", "2005-07-01 00:00:00")
#: Calendar year 2005, the period of the customer value report.
YEAR_2005 = ("2005-01-01 00:00:00", "2006-01-01 00:00:00")


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def top_films_by_category(t: Tables, start: str = H1_2005[0], end: str = H1_2005[1], k: int = 10) -> DataFrame:
    """The ``k`` most rented titles per category among rentals in [start, end).

    Titles are grouped by exact text, so different films with one title
    merge.  A rental with a missing copy, film or category counts under a
    NULL title and/or category.  Ties go to the smaller title, NULL last.
    """
    in_range = rentals_where(
        t, (F.col("rental_date") >= _ts(start)) & (F.col("rental_date") < _ts(end)), ["rental_id", "rental_date", "inventory_id"]
    )
    with_film = rental_films(t, in_range.select("inventory_id"))
    categories = t.film_category.select("film_id", "category_id").join(
        t.category.select("category_id", F.col("name").alias("category")), "category_id", "left"
    )
    counted = (
        with_film.join(categories, "film_id", "left")
        .groupBy("category", F.col("title").alias("film"))
        .agg(F.count(F.lit(1)).alias("number_of_rentals"))
    )
    top = top_k_per_group(
        counted, ["category"], [F.col("number_of_rentals").desc(), F.col("film").asc_nulls_last()], k
    )
    return top.select("category", "film", "number_of_rentals").orderBy(
        F.col("category").asc_nulls_last(), F.col("number_of_rentals").desc(), F.col("film").asc_nulls_last()
    )


def top_films_by_category_job(spark: SparkSession, path: str) -> DataFrame:
    """Top ten titles per category in the first half of 2005."""
    return top_films_by_category(load_tables(spark, path))


def home_store_city(t: Tables) -> DataFrame:
    """customer_id -> the city name of the customer's home store; NULL where a
    link is missing."""
    store_city = t.store.select("store_id", "address_id").join(
        t.address.select("address_id", "city"), "address_id", "left"
    )
    return t.patron.select("customer_id", "store_id").join(store_city.select("store_id", "city"), "store_id", "left")


def customer_monthly_value(t: Tables, start: str = YEAR_2005[0], end: str = YEAR_2005[1]) -> DataFrame:
    """Payments summed per home-store city, rental month and paying customer.

    Payments join the current row of their rental and drop when it is missing
    or out of range.  Payments are summed per (rental month, payer) before
    the customer and store labels are attached, so the label joins see one
    row per customer and month.
    """
    current = rentals_where(
        t, (F.col("rental_date") >= _ts(start)) & (F.col("rental_date") < _ts(end)), ["rental_id", "rental_date"]
    )
    paid = payments(t, ["rental_id", "payment_id", "customer_id", "amount"]).join(current, "rental_id")
    per_payer = paid.groupBy(F.date_format("rental_date", "yyyy-MM").alias("yearmonth"), "customer_id").agg(
        F.sum("amount").alias("total_value")
    )
    # patron holds one row per customer, so the label join keeps the grain.
    labelled = per_payer.join(home_store_city(t).select("customer_id", F.col("city").alias("store")), "customer_id", "left")
    return labelled.select("store", "yearmonth", "customer_id", F.col("total_value").cast("decimal(18,2)").alias("total_value"))


def customer_monthly_value_job(spark: SparkSession, path: str) -> DataFrame:
    """Payments per home-store city, month and paying customer for 2005."""
    return customer_monthly_value(load_tables(spark, path))


def percent_rank_trim(
    df: DataFrame, group_cols, value: str, lo: float = 0.1, hi: float = 0.9, pr: str = "pr"
) -> DataFrame:
    """Rows strictly inside (lo, hi) of the descending percent rank of
    ``value`` within each group, with the rank added.

    Ties share the lowest rank and NULL values rank first, so groups of one or
    two rows, or with all values equal, keep nothing.
    """
    ranked = percent_rank_by_histogram(df, value, group_cols, descending=True, out=pr)
    return ranked.filter((F.col(pr) > lo) & (F.col(pr) < hi))


def percent_rank_trim_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly customer value per store with the top and bottom tenth removed."""
    value = customer_monthly_value(load_tables(spark, path))
    return percent_rank_trim(value, ["store", "yearmonth"], "total_value", 0.1, 0.9).select(
        "store", "yearmonth", "customer_id", "total_value", "pr"
    )


def trimmed_customer_value(
    t: Tables, start: str = YEAR_2005[0], end: str = YEAR_2005[1], lo: float = 0.1, hi: float = 0.9
) -> DataFrame:
    """Mean customer spend per store and month without the top and bottom
    tenth of customers of each store and month."""
    kept = percent_rank_trim(customer_monthly_value(t, start, end), ["store", "yearmonth"], "total_value", lo, hi)
    return (
        kept.groupBy("store", "yearmonth")
        .agg(
            (F.sum("total_value").cast("double") / F.count("total_value")).alias("avg_customer_value"),
            F.count("total_value").alias("_kept"),
        )
        .filter(F.col("_kept") > 0)
        .select("store", "yearmonth", "avg_customer_value")
        .orderBy(F.col("store").asc_nulls_last(), "yearmonth")
    )


def trimmed_customer_value_job(spark: SparkSession, path: str) -> DataFrame:
    """Trimmed mean customer value per store and month of 2005."""
    return trimmed_customer_value(load_tables(spark, path))


def actor_popularity(t: Tables) -> DataFrame:
    """Rentals per actor and calendar month of the rental date, counting a
    rental once for each distinct actor of its film.

    Rentals are counted per (film, month) before the cast is joined, so the
    fan-out to actors multiplies only those counts, never the rental rows;
    a film rented a great many times stays one row per month."""
    per_film = (
        rentals(t, ["rental_id", "inventory_id", "rental_date"])
        .filter(F.col("rental_date").isNotNull())
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .groupBy("film_id", F.date_format("rental_date", "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("rentals"))
    )
    cast = t.film_actor.select("actor_id", "film_id").dropDuplicates()
    return (
        per_film.join(cast, "film_id")
        .groupBy("actor_id", "month")
        .agg(F.sum("rentals").alias("rentals"))
    )


def actor_popularity_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly rentals per actor."""
    return actor_popularity(load_tables(spark, path))

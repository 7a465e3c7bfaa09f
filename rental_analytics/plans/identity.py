"""Finding customers who are registered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_analytics.operators.groups import connected


def clean_name(first: str, last: str):
    """First and last name in lower case, with single spaces."""
    joined = F.concat(F.coalesce(first, F.lit("")), F.lit(" "), F.coalesce(last, F.lit("")))
    return F.trim(F.regexp_replace(F.lower(joined), " +", " "))


def same_people(registrations: DataFrame) -> DataFrame:
    """Registrations of people who have two or more: ``customer_id``,
    ``registration``, ``person_id`` (the person's smallest customer_id) and
    ``registrations``, their number.

    ``registrations`` needs ``customer_id``, ``registration``, ``name``, ``email``
    and ``city_id``.  Two match if their emails are equal, ignoring case and outer
    spaces, or if they are in one city and their names differ by at most one
    inserted, removed or replaced character; matches chain.

    Names are never compared in pairs.  Names that are equal without their n-th
    character differ in that character only, so all of them match; and a name
    that lacks one character of another equals that name without it.
    """
    email = F.nullif(F.lower(F.trim("email")), F.lit(""))
    rows = registrations.select(F.struct("customer_id", "registration").alias("node"), "name", "city_id", email.alias("email"))
    with_first = lambda keyed, keys: keyed.join(keyed.groupBy(*keys).agg(F.min("node").alias("hub")), keys).select(F.col("node").alias("a"), F.col("hub").alias("b"))
    by_email = with_first(rows.filter("email IS NOT NULL").select("email", "node"), ["email"])
    placed = rows.filter("city_id IS NOT NULL AND name IS NOT NULL").select("city_id", "name", "node")
    names = placed.groupBy("city_id", "name").agg(F.min("node").alias("node"))
    by_name = with_first(placed, ["city_id", "name"])
    without = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("i"), F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))).alias("rest")),
    )
    shorter = names.filter("name <> ''").select("city_id", "node", F.explode(without).alias("x")).select("city_id", "node", "x.i", "x.rest")
    replaced = with_first(shorter, ["city_id", "i", "rest"])
    removed = shorter.join(names.select("city_id", F.col("name").alias("rest"), F.col("node").alias("b")), ["city_id", "rest"]).select(F.col("node").alias("a"), "b")
    links = by_email.union(by_name).union(replaced).union(removed).filter("a <> b")
    people = connected(links).select(F.col("node.customer_id"), F.col("node.registration"), F.col("first").alias("person"))
    sizes = people.groupBy("person").agg(F.count(F.lit(1)).alias("registrations"))
    return people.join(sizes, "person").select("customer_id", "registration", F.col("person.customer_id").alias("person_id"), "registrations")

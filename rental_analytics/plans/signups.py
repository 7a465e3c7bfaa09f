"""Taking new customers into the customer table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rental_analytics.model import SCHEMAS
from rental_analytics.plans.maintenance import apply_defaults, assign_ids, domain_rules
from rental_analytics.session import checkpointed
from rental_analytics.sources.storage import insert_into, read_appended


def ingest_signups(signups: DataFrame, address: DataFrame, table: str, quarantine: str, now) -> DataFrame:
    """Append the valid ``signups`` to the customer table at ``table`` and
    return them, each with its ``source_id``.

    Sign-ups have a unique ``source_id`` and some columns of a customer; omitted
    ones take their defaults at ``now``.  Ids continue from the greatest one in
    the table, in order of ``source_id``.  Sign-ups with a text that is too long
    or an unknown address go to ``quarantine`` with their ``problems`` and take
    no id.
    """
    spark = signups.sparkSession
    known = address.select("address_id").distinct().withColumn("_known", F.lit(True))
    broken = [F.when(condition(), F.lit(name)) for name, condition in domain_rules("patron")]
    broken.append(F.when(F.col("_known").isNull(), F.lit("address_id:foreign_key")))
    judged = checkpointed(
        signups.join(known, "address_id", "left").withColumn("problems", F.array_compact(F.array(*broken))).drop("_known")
    )
    judged.filter(F.size("problems") > 0).write.parquet(quarantine)
    schema = SCHEMAS["patron"]
    last_id = read_appended(spark, table, schema).select(F.coalesce(F.max("customer_id"), F.lit(0))).scalar()
    valid = judged.filter(F.size("problems") == 0).drop("problems")
    numbered = assign_ids(valid, last_id, ["source_id"], "customer_id")
    # The ids are fixed before the table that they continue from grows.
    accepted = checkpointed(apply_defaults(numbered, "patron", now, keep=["source_id"]))
    insert_into(accepted, table, schema, ["customer_id"])
    return accepted

"""Jobs that follow accounts, copies and customers through time: statements
with a running balance, payback of copies, stock-outs and customer cohorts.

Running sums are taken per day first (see ``running_sums``), so the many
entries of one busy customer or film are never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_analytics.functions.dates import MICROS_PER_DAY, floor_div, micros_between, wall_micros
from rental_analytics.functions.ranking import running_sums
from rental_analytics.model import MONEY_SUM
from rental_analytics.plans.relations import payments, rentals
from rental_analytics.session import checkpointed
from rental_analytics.sources.tables import Tables, load_tables

#: Kinds of account entries, in the order they take within one moment.
ENTRY_KINDS = ("rental", "late", "payment")


def account_entries(t: Tables) -> DataFrame:
    """Every charge and payment: customer_id, moment, kind (position in
    ENTRY_KINDS), source_id and amount, payments being negative.

    Rentals cost their film's rate, and 1.00 per whole day returned late;
    those of missing copies or films cost nothing.  NULL payments are left out.
    """
    films = t.film.select("film_id", "rental_rate", "rental_duration")
    rented = (
        rentals(t, ["rental_id", "customer_id", "inventory_id", "rental_date", "return_date"])
        .join(t.inventory.select("inventory_id", "film_id"), "inventory_id")
        .join(films, "film_id")
    )
    excess = micros_between("rental_date", "return_date") - F.col("rental_duration").cast("long") * F.lit(MICROS_PER_DAY)
    late_days = floor_div(excess, MICROS_PER_DAY)

    def entry(moment: str, kind: str, amount: Column) -> Column:
        return F.struct(
            F.col(moment).alias("moment"), F.lit(ENTRY_KINDS.index(kind)).alias("kind"), amount.cast(MONEY_SUM).alias("amount")
        )

    charges = F.array(
        entry("rental_date", "rental", F.col("rental_rate")),
        F.when(late_days >= 1, entry("return_date", "late", late_days)),
    )
    charged = rented.select("customer_id", F.col("rental_id").alias("source_id"), F.explode(F.array_compact(charges)).alias("e"))
    paid = payments(t, ["payment_id", "customer_id", "amount", "payment_date"]).filter(F.col("amount").isNotNull())
    credited = paid.select(
        "customer_id", F.col("payment_id").alias("source_id"), entry("payment_date", "payment", -F.col("amount")).alias("e")
    )
    return charged.unionByName(credited).select("customer_id", "source_id", "e.*")


def customer_statement(t: Tables, customer_ids: list[int] | None = None) -> DataFrame:
    """Account statement of every customer (or only ``customer_ids``): entries
    numbered in order of moment, kind and source id, with the balance after each."""
    customers = t.patron.select("customer_id")
    if customer_ids is not None:
        asked = F.col("customer_id").isin(*customer_ids)
        customers = customers.filter(asked)
        payer = t.payment.filter(asked)
        t = t.replace(payment=payer)
    entries = account_entries(t).join(customers, "customer_id", "left_semi").withColumn("entry", F.lit(1).cast("long"))
    summed = running_sums(entries, ["customer_id"], ["moment", "kind", "source_id"], {"entry": "entry", "balance": "amount"})
    kinds = F.array(*[F.lit(k) for k in ENTRY_KINDS])
    return summed.select(
        "customer_id", "entry", "moment", F.get(kinds, F.col("kind")).alias("kind"), "source_id", "amount",
        F.col("balance").cast(MONEY_SUM).alias("balance"),
    )


def customer_statement_job(spark: SparkSession, path: str) -> DataFrame:
    """Account statement of every customer over the whole history."""
    return customer_statement(load_tables(spark, path))


def copy_payback(t: Tables, copy_ids: list[int] | None = None) -> DataFrame:
    """What each copy (or only ``copy_ids``) earned, and the first payment date
    by which it had earned its film's replacement cost (NULL if never)."""
    inventory = t.inventory.select("inventory_id", "film_id", "store_id")
    if copy_ids is not None:
        inventory = inventory.filter(F.col("inventory_id").isin(*copy_ids))
    costed = inventory.join(t.film.select("film_id", "replacement_cost"), "film_id", "left")
    paid = payments(t, ["payment_id", "rental_id", "amount", "payment_date"]).filter(F.col("amount").isNotNull())
    earned = (
        paid.join(rentals(t, ["rental_id", "inventory_id"]), "rental_id")
        .join(inventory.select("inventory_id"), "inventory_id", "left_semi")
        .groupBy("inventory_id", "payment_date")
        .agg(F.sum("amount").alias("amount"))
    )
    summed = running_sums(earned, ["inventory_id"], ["payment_date"], {"so_far": "amount"})
    reached = F.when(F.col("so_far") >= F.col("replacement_cost"), F.col("payment_date"))
    per_copy = (
        summed.join(costed.select("inventory_id", "replacement_cost"), "inventory_id")
        .groupBy("inventory_id")
        .agg(F.sum("amount").alias("earned"), F.min(reached).alias("paid_back_at"))
    )
    return costed.join(per_copy, "inventory_id", "left").select(
        "inventory_id", "film_id", "store_id", "replacement_cost",
        F.coalesce("earned", F.lit(0)).cast(MONEY_SUM).alias("earned"), "paid_back_at",
    )


def copy_payback_job(spark: SparkSession, path: str) -> DataFrame:
    """Earnings and payback date of every copy."""
    return copy_payback(load_tables(spark, path))


def film_stockouts(t: Tables, until) -> DataFrame:
    """How often and how long every copy of a film in a store was on loan at
    once, up to ``until``.

    A copy's loans may overlap or touch: the running count of its open loans
    tells when it leaves and when it is back.  The running count of absent
    copies then tells when a film runs out and when it is available again, so
    the hours are the closing moments less the opening ones.
    """
    limit = F.lit(until).cast("timestamp_ntz")
    end = F.least(F.coalesce(F.col("return_date"), limit), limit)
    loans = rentals(t, ["rental_id", "inventory_id", "rental_date", "return_date"]).filter(F.col("rental_date") < end)
    change = lambda moment, step: F.struct(moment.alias("moment"), F.lit(step).cast("long").alias("step"))
    steps = loans.select("inventory_id", F.explode(F.array(change(F.col("rental_date"), 1), change(end, -1))).alias("e"))
    open_loans = running_sums(
        steps.groupBy("inventory_id", "e.moment").agg(F.sum("e.step").alias("step")), ["inventory_id"], ["moment"], {"open": "step"}
    )
    before = F.col("open") - F.col("step")
    away = F.when((before == 0) & (F.col("open") > 0), 1).when((before > 0) & (F.col("open") == 0), -1)
    group = ["film_id", "store_id"]
    inventory = t.inventory.select("inventory_id", *group)
    absent = (
        open_loans.select("inventory_id", "moment", away.cast("long").alias("step"))
        .filter(F.col("step").isNotNull())
        .join(inventory, "inventory_id")
        .groupBy(*group, "moment")
        .agg(F.sum("step").alias("step"))
    )
    copies = inventory.groupBy(*group).agg(F.count(F.lit(1)).alias("copies"))
    levels = running_sums(absent, group, ["moment"], {"absent": "step"}).join(copies, group)
    out, was_out = F.col("absent") == F.col("copies"), F.col("absent") - F.col("step") == F.col("copies")
    sign = F.when(out & ~was_out, -1).when(was_out & ~out, 1).otherwise(0)
    periods = levels.groupBy(*group).agg(
        F.count_if(out & ~was_out).alias("stockouts"),
        # Sums of absolute moments outgrow a long.
        F.sum(sign * wall_micros("moment").cast("decimal(20,0)")).alias("micros"),
    )
    return copies.join(periods, group, "left").select(
        *group, "copies", F.coalesce("stockouts", F.lit(0)).alias("stockouts"),
        (F.coalesce("micros", F.lit(0)).cast("double") / 3.6e9).alias("hours_out"),
    )


def film_stockouts_job(spark: SparkSession, path: str, until: str = "2007-01-01 00:00:00") -> DataFrame:
    """Stock-outs of every film in every store up to the start of 2007."""
    return film_stockouts(load_tables(spark, path), until)


def customer_cohorts(t: Tables) -> DataFrame:
    """Retention and revenue per month of customers grouped by the month of
    their first rental; months without activity are listed too.

    Rentals are counted per customer and month first.  A cohort's customers all
    rent in its own month, so that month's activity is the cohort's size.
    """
    paid = payments(t, ["payment_id", "rental_id", "amount"]).groupBy("rental_id").agg(F.sum("amount").alias("amount"))
    month = (F.year("rental_date") * 12 + F.month("rental_date") - 1).alias("month")
    monthly = checkpointed(
        rentals(t, ["rental_id", "customer_id", "rental_date"])
        .join(paid, "rental_id", "left")
        .groupBy("customer_id", month)
        .agg(F.sum("amount").alias("amount"))
    )
    first = monthly.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    activity = checkpointed(
        monthly.join(first, "customer_id")
        .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("month_number"))
        .agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("revenue"))
    )
    latest = activity.agg(F.max(F.col("cohort") + F.col("month_number"))).scalar()
    months = activity.filter("month_number = 0").select(
        "cohort", F.col("active").alias("customers"), F.explode(F.sequence(F.lit(0), latest - F.col("cohort"))).alias("month_number")
    )
    active = F.coalesce("active", F.lit(0))
    return months.join(activity, ["cohort", "month_number"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort"),
        "month_number", "customers", active.alias("active"), (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"),
    )


def customer_cohorts_job(spark: SparkSession, path: str) -> DataFrame:
    """Monthly retention and revenue of every cohort."""
    return customer_cohorts(load_tables(spark, path))

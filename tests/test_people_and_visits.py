"""Duplicate registrations against all pairs; unpaid rentals over restarts."""

import os
import random
from collections import Counter

from builders import money, ts, write_tables
from rental_analytics.plans.identity import clean_name, same_people
from rental_analytics.plans.visits import customer_visits
from rental_analytics.sources.storage import read_appended
from rental_analytics.sources.tables import load_tables
from rental_analytics.streaming import feeds, unpaid
from support import assert_same_rows, data_dir, spark_rows


def _close(a, b):
    """Whether at most one inserted, removed or replaced character tells names apart."""
    if len(a) < len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(b))
    return a == b or a[same + 1 :] in (b[same:], b[same + 1 :]) and len(a) - len(b) <= 1


def test_same_people_equal_all_pairs(spark):
    rng = random.Random(21)
    # All names and addresses are made up.
    rows = [
        (c, 1 + c % 2, "".join(rng.choices("abé ", k=rng.randrange(0, 9))), rng.choice([None, "", f" M{c % 37}@x.example", f"m{c % 41}@X.example "]), rng.choice([None, 1, 2, 3, 4, 5, 6]))
        for c in range(150)
    ]
    root = list(range(len(rows)))
    for i, (_, _, name, email, city) in enumerate(rows):
        for j, (_, _, other, mail, town) in enumerate(rows[:i]):
            if ((email or "").strip() and (email or "").strip().lower() == (mail or "").strip().lower()) or (city and city == town and _close(name, other)):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    sizes = Counter(root)
    found = same_people(spark.createDataFrame(rows, "customer_id long, registration int, name string, email string, city_id long"))
    assert {tuple(r) for r in found.collect()} == {(c, 1 + c % 2, root[c], sizes[root[c]]) for c in range(150) if sizes[root[c]] > 1}
    assert same_people(spark.createDataFrame([], found.sparkSession.createDataFrame(rows[:1], "customer_id long, registration int, name string, email string, city_id long").schema)).count() == 0


def test_names_are_cleaned(spark):
    row = spark.createDataFrame([(" ANNA  Maria", "LEE ")], "a string, b string")
    assert row.select(clean_name("a", "b")).first()[0] == "anna maria lee"


def test_streamed_feeds_give_the_same_visits(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    for feed in ("rental", "payment"):  # several files, so that states and repeats arrive apart
        getattr(t, feed).repartition(3).write.parquet(f"{scratch}/{feed}")
    feeds.start_rental_state_stream(spark, f"{scratch}/rental", f"{scratch}/state", f"{scratch}/c1", files_per_batch=1).awaitTermination()
    feeds.start_payment_log_stream(spark, f"{scratch}/payment", f"{scratch}/paid", f"{scratch}/c2", files_per_batch=2).awaitTermination()
    streamed = t.replace(current_rental=feeds.current_state(spark, f"{scratch}/state"), payment=read_appended(spark, f"{scratch}/paid", t.payment.schema))
    assert_same_rows(spark_rows(customer_visits(streamed)), spark_rows(customer_visits(t)))


def test_unpaid_rentals_after_late_payments_and_a_restart(spark, scratch):
    def deliver(rentals, payments):
        loans = [{"rental_id": i, "customer_id": i, "inventory_id": 1, "rental_date": ts(day)} for i, day in rentals]
        paid = [{"payment_id": n, "rental_id": i, "customer_id": 1, "amount": money("1.00"), "payment_date": ts(day)} for n, i, day in payments]
        added = load_tables(spark, write_tables(spark, {"rental": loans, "payment": paid}))
        added.rental.write.mode("append").parquet(f"{scratch}/rental")
        added.payment.write.mode("append").parquet(f"{scratch}/payment")

    def listed():
        feeds.start_rental_state_stream(spark, f"{scratch}/rental", f"{scratch}/state", f"{scratch}/c1").awaitTermination()
        unpaid.start_first_payments_stream(spark, f"{scratch}/payment", f"{scratch}/paid", f"{scratch}/c2").awaitTermination()
        return sorted(r.rental_id for r in unpaid.unpaid_rentals(spark, f"{scratch}/state", f"{scratch}/paid").collect())

    deliver([(1, "2005-01-01"), (2, "2005-01-01"), (3, "2005-01-05")], [(1, 1, "2005-01-15"), (2, 9, "2005-01-19")])
    assert listed() == [2]  # 1 was paid on the last day; 3 still has until the end of the 19th
    deliver([(4, "2005-03-01")], [(3, 2, "2005-01-10"), (4, 3, "2005-02-10")])
    assert listed() == [3]  # 2 was paid in time, though read late; 3 was paid too late
    assert listed() == [3] and os.path.isdir(f"{scratch}/paid")

"""The incremental refresh: equal to a full build, idempotent, and the
batch tiering mode."""

import pytest
from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.model import LIFECYCLE_INCREMENTAL_SCHEMA
from rental_analytics.plans import incremental as inc
from rental_analytics.plans.lifecycle import customer_lifecycle
from rental_analytics.sources.storage import read_snapshot, versions, write_snapshot
from rental_analytics.sources.tables import load_tables
from support import assert_same_rows, data_dir, spark_rows


@pytest.fixture(scope="module")
def small(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    return t, spark_rows(customer_lifecycle(t, incremental=True))


@pytest.mark.parametrize("cutoff", ["2004-01-01 00:00:00", "2005-06-01 00:00:00", "2006-10-01 00:00:00"])
def test_refresh_after_any_split_equals_full_build(spark, small, scratch, cutoff):
    t, full = small
    table = f"{scratch}/lifecycle"
    inc.refresh_lifecycle(inc.tables_before(t, cutoff), table)
    assert_same_rows(spark_rows(inc.refresh_lifecycle(t, table)), full)
    # refreshing again with nothing new changes nothing
    assert_same_rows(spark_rows(inc.refresh_lifecycle(t, table)), full)
    assert versions(spark, table) == [1, 2, 3]


def test_missing_previous_table_gives_full_build(spark, small, scratch):
    t, full = small
    assert_same_rows(spark_rows(inc.refresh_lifecycle(t, f"{scratch}/absent")), full)


def test_empty_previous_table_gives_full_build(spark, small, scratch):
    t, full = small
    table = f"{scratch}/lifecycle"
    write_snapshot(spark.createDataFrame([], LIFECYCLE_INCREMENTAL_SCHEMA), table)
    assert_same_rows(spark_rows(inc.refresh_lifecycle(t, table)), full)


def _three_customers(extra_rental: bool):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["patron"] = [{"customer_id": c} for c in (1, 2, 3)]
    rentals = [{"rental_id": c, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": c} for c in (1, 2, 3)]
    if extra_rental:
        rentals.append({"rental_id": 4, "rental_date": ts("2005-07-01 10:00:00"), "inventory_id": 10, "customer_id": 3})
    tables["rental"] = rentals
    tables["payment"] = [{"payment_id": c, "customer_id": c, "rental_id": c, "amount": money(f"{10 * c}.00")} for c in (1, 2, 3)]
    return tables


def test_batch_tiers_rank_only_changed_customers(spark, scratch):
    before = load_tables(spark, write_tables(spark, _three_customers(False)))
    after = load_tables(spark, write_tables(spark, _three_customers(True)))
    tiers = {}
    for scope in ("all", "batch"):
        table = f"{scratch}/{scope}"
        first = inc.refresh_lifecycle(before, table, scope)
        assert {r.customer_id: r.customer_value_tier for r in first.collect()} == {1: "F", 2: "D", 3: "A"}
        tiers[scope] = {r.customer_id: r.customer_value_tier for r in inc.refresh_lifecycle(after, table, scope).collect()}
    assert tiers["all"] == {1: "F", 2: "D", 3: "A"}
    assert tiers["batch"] == {1: "F", 2: "D", 3: "F"}


def test_high_water_mark_and_changed_set(spark, scratch):
    before = load_tables(spark, write_tables(spark, _three_customers(False)))
    after = load_tables(spark, write_tables(spark, _three_customers(True)))
    table = f"{scratch}/lifecycle"
    inc.refresh_lifecycle(before, table)
    previous = read_snapshot(spark, table, LIFECYCLE_INCREMENTAL_SCHEMA)
    mark = inc.read_mark(previous)
    assert mark == ts("2005-05-01 10:00:00")
    changed = inc.changed_customers(after.rental, mark)
    assert [r.customer_id for r in changed.collect()] == [3]
    assert inc.changed_customers(after.rental, None).count() == 0
    kept = inc.drop_keys(previous, changed)
    assert sorted(r.customer_id for r in kept.collect()) == [1, 2]


def test_refresh_notices_late_rentals_payments_and_moved_rentals(spark, scratch):
    def tables(late):
        data = catalogue([(1, "ALPHA")], {1: [1]})
        data["patron"] = [{"customer_id": c} for c in (1, 2, 3, 4)]
        data["rental"] = [
            {"rental_id": c, "rental_date": ts(f"2005-05-0{c} 10:00:00"), "inventory_id": 10, "customer_id": c} for c in (1, 2, 3, 4)
        ]
        data["payment"] = [{"payment_id": 1, "customer_id": 4, "rental_id": 4, "amount": money("1.00")}]
        if late:
            data["rental"][2].update(customer_id=4, last_update=ts("2005-06-01 00:00:00"))
            data["rental"].append({"rental_id": 9, "rental_date": ts("2005-04-01 10:00:00"), "inventory_id": 10, "customer_id": 1})
            data["payment"].append({"payment_id": 2, "customer_id": 2, "rental_id": 2, "amount": money("5.00")})
        return load_tables(spark, write_tables(spark, data))

    table = f"{scratch}/lifecycle"
    inc.refresh_lifecycle(tables(False), table)
    after = tables(True)
    assert sorted(r.customer_id for r in inc.activity_changes(after, table, 2).collect()) == [1, 2, 3, 4]
    assert_same_rows(spark_rows(inc.refresh_lifecycle(after, table)), spark_rows(customer_lifecycle(after, incremental=True)))
    assert inc.activity_changes(after, table, 3).count() == 0


def test_new_files_alone_bring_the_table_up_to_date(spark, scratch):
    data = catalogue([(1, "ALPHA")], {1: [1]})
    data["patron"] = [{"customer_id": c} for c in (1, 2, 3, 4, 5)]
    data["rental"] = [{"rental_id": c, "rental_date": ts(f"2005-05-0{c} 10:00:00"), "inventory_id": 10, "customer_id": c} for c in (1, 2, 3, 4, 7)]
    data["payment"] = [{"payment_id": c, "customer_id": c, "rental_id": c, "amount": money(f"{c}.00")} for c in (1, 4, 7)]
    t, table = load_tables(spark, write_tables(spark, data)), f"{scratch}/lifecycle"
    full = lambda: spark_rows(customer_lifecycle(t.reopened(), incremental=True))
    assert_same_rows(spark_rows(inc.refresh_from_feeds(t, table)), full())
    # A moved rental, a late one, one of a customer without a row, and a payment for an old rental.
    late = {
        "rental": [
            {**data["rental"][2], "customer_id": 4, "last_update": ts("2005-06-01 00:00:00")},
            {"rental_id": 9, "rental_date": ts("2005-04-01 10:00:00"), "inventory_id": 10, "customer_id": 1},
            {"rental_id": 10, "rental_date": ts("2005-06-02 10:00:00"), "inventory_id": 10, "customer_id": 8},
        ],
        "payment": [{"payment_id": 12, "customer_id": 2, "rental_id": 2, "amount": money("5.00")}],
    }
    added = load_tables(spark, write_tables(spark, late))
    for feed in ("rental", "payment"):
        getattr(added, feed).write.mode("append").parquet(f"{t.path}/{feed}.parquet")
    assert_same_rows(spark_rows(inc.refresh_from_feeds(t.reopened(), table)), full())
    # Customer 1 leaves the customer table, 8 joins it, and no file is new.
    t.patron.filter("customer_id > 1").withColumn("customer_id", F.when(F.col("customer_id") == 5, 8).otherwise(F.col("customer_id"))).write.parquet(f"{scratch}/patron")
    t = t.reopened().replace(patron=spark.read.parquet(f"{scratch}/patron"))
    assert_same_rows(spark_rows(inc.refresh_from_feeds(t, table)), full())
    assert versions(spark, table) == [1, 2, 3]


def test_rebuilt_rows_read_the_feeds_once(spark, small):
    t, _ = small
    changed = t.rental.filter("customer_id < 20").select("customer_id").distinct()
    rows, profile = inc.rebuild_customers(t, changed)
    for frame in (rows, profile):
        assert not [f for f in frame.inputFiles() if "/rental.parquet" in f or "/payment.parquet" in f]


def test_earlier_rentals_are_reduced_once(spark, small):
    t, _ = small
    earlier = inc.tables_before(t, "2005-06-01 00:00:00")
    assert not [f for f in earlier.rental.inputFiles() if "/rental.parquet" in f]
    assert earlier.rental.count() == inc.rentals(t).filter("rental_date < '2005-06-01'").count()

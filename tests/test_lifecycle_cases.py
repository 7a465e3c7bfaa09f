"""Hand-made cases for the lifecycle stages."""

import pytest
from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.model import LIFECYCLE_SCHEMA
from rental_analytics.plans import lifecycle
from rental_analytics.sources.storage import KeyViolation, read_appended


def by_customer(df, col):
    return {r.customer_id: r[col] for r in df.collect()}


def test_early_window_is_thirty_calendar_days(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 23:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-05-30 23:59:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 3, "rental_date": ts("2005-05-31 00:00:00"), "inventory_id": 10, "customer_id": 1},
    ]
    tables["payment"] = [
        {"payment_id": i, "customer_id": 1, "rental_id": i, "amount": money(a)} for i, a in [(1, "1"), (2, "2"), (3, "4")]
    ]
    path = write_tables(spark, tables)
    assert str(by_customer(lifecycle.first_30_day_revenue_job(spark, path), "revenue")[1]) == "3.00"
    assert str(by_customer(lifecycle.lifetime_revenue_job(spark, path), "lifetime_revenue")[1]) == "7.00"


def test_mean_gap_rounds_half_days_up(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 3, "rental_date": ts("2005-05-03 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 4, "rental_date": ts("2005-05-06 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 5, "rental_date": ts("2005-05-06 10:00:00"), "inventory_id": 10, "customer_id": 2},
    ]
    path = write_tables(spark, tables)
    gaps = {r.customer_id: (r.avg_seconds, r.avg_days) for r in lifecycle.mean_rental_gap_job(spark, path).collect()}
    assert gaps == {1: (2.5 * 86400, 3), 2: (None, None)}


def test_mean_gap_is_the_same_in_any_session_time_zone(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["rental"] = [
        # the gaps span the 2005 spring and autumn clock changes of New York and Sydney
        {"rental_id": 1, "rental_date": ts("2005-03-26 12:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-04-04 12:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 3, "rental_date": ts("2005-10-29 23:59:59"), "inventory_id": 10, "customer_id": 2},
        {"rental_id": 4, "rental_date": ts("2005-10-31 00:00:01"), "inventory_id": 10, "customer_id": 2},
        # inside the hour New York skips on 2003-04-06
        {"rental_id": 5, "rental_date": ts("2003-04-06 02:30:00"), "inventory_id": 10, "customer_id": 3},
        {"rental_id": 6, "rental_date": ts("2003-04-07 02:30:00"), "inventory_id": 10, "customer_id": 3},
    ]
    path = write_tables(spark, tables)
    want = {1: (9 * 86400.0, 9), 2: (86402.0, 1), 3: (86400.0, 1)}
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "America/New_York", "Australia/Sydney"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = {r.customer_id: (r.avg_seconds, r.avg_days) for r in lifecycle.mean_rental_gap_job(spark, path).collect()}
            assert got == want, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_first_rental_lists_a_title_per_payment(spark):
    tables = catalogue([(1, "BETA"), (2, "ALPHA")], {1: [1], 2: [1]})
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 20, "customer_id": 1},
        {"rental_id": 3, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 777, "customer_id": 1},
    ]
    tables["payment"] = [
        {"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": money("1.00")},
        {"payment_id": 2, "customer_id": 1, "rental_id": 1, "amount": money("1.00")},
    ]
    path = write_tables(spark, tables)
    assert by_customer(lifecycle.first_rental_job(spark, path), "first_rental") == {1: ["ALPHA", "BETA", "BETA", None]}


def test_film_without_cast_is_a_null_favourite(spark):
    tables = catalogue([(1, "ALPHA"), (2, "BETA")], {1: [1], 2: [1]})
    tables["actor"] = [{"actor_id": 5, "first_name": "PENELOPE", "last_name": "GUINESS"}]
    tables["film_actor"] = [{"actor_id": 5, "film_id": 2}]
    tables["rental"] = [
        {"rental_id": i, "rental_date": ts(f"2005-05-0{i} 10:00:00"), "inventory_id": inv, "customer_id": 1}
        for i, inv in [(1, 10), (2, 10), (3, 20)]
    ]
    path = write_tables(spark, tables)
    assert by_customer(lifecycle.favourite_actors_job(spark, path), "favourite_actors") == {1: [None, "PENELOPE GUINESS"]}


def test_unpaid_customer_is_tier_f_and_idle_customer_is_null(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["patron"] = [{"customer_id": 1}, {"customer_id": 2}, {"customer_id": 3}]
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 10, "customer_id": 2},
    ]
    tables["payment"] = [{"payment_id": 1, "customer_id": 2, "rental_id": 2, "amount": money("5.00")}]
    path = write_tables(spark, tables)
    got = {r.customer_id: r for r in lifecycle.customer_lifecycle_job(spark, path).collect()}
    assert got[1].first_30_days_revenue is None and got[1].customer_value_tier == "F"
    assert got[2].first_30_days_revenue == 5.0
    assert all(v is None for k, v in got[3].asDict().items() if k != "customer_id")


def test_lifecycle_insert_refuses_a_repeated_key(spark, scratch):
    df = spark.createDataFrame([(1,), (1,)], "customer_id long")
    df = df.select("customer_id", *[F.lit(None).cast(f.dataType).alias(f.name) for f in LIFECYCLE_SCHEMA.fields[1:]])
    table = f"{scratch}/lifecycle"
    with pytest.raises(KeyViolation):
        lifecycle.write_lifecycle(df, table)
    assert read_appended(spark, table, LIFECYCLE_SCHEMA).count() == 0
    lifecycle.write_lifecycle(df.limit(1), table)
    with pytest.raises(KeyViolation):
        lifecycle.write_lifecycle(df.limit(1), table)
    assert read_appended(spark, table, LIFECYCLE_SCHEMA).count() == 1


def test_churn_counts_back_from_the_feed_last_date(spark):
    import datetime as dt

    tables = catalogue([(1, "ALPHA")])

    def rental(i, when, customer):
        return {"rental_id": i, "rental_date": ts(when), "inventory_id": 10, "customer_id": customer}

    tables["rental"] = [
        # the feed's last rental sets the last date for everyone
        rental(1, "2006-01-31 08:00:00", 5),
        rental(2, "2005-11-02 23:00:00", 1),  # 90 days before: kept
        rental(3, "2005-11-01 00:00:00", 2),  # 91 days before: churned
        rental(4, "2005-06-01 00:00:00", 2),
        rental(5, "2005-01-01 00:00:00", 3),  # churned, never paid
        rental(6, "2006-01-30 00:00:00", 4),  # recent
        rental(7, "2005-01-01 00:00:00", 4),
    ]
    tables["payment"] = [
        {"payment_id": 1, "customer_id": 2, "rental_id": 3, "amount": money("1.50")},
        {"payment_id": 1, "customer_id": 2, "rental_id": 3, "amount": money("1.50")},
        {"payment_id": 2, "customer_id": 2, "rental_id": 4, "amount": money("2.25")},
        {"payment_id": 3, "customer_id": 2, "rental_id": 3, "amount": money("0.25")},
        {"payment_id": 4, "customer_id": 3, "rental_id": 5, "amount": None},
    ]
    path = write_tables(spark, tables)
    got = sorted(tuple(r) for r in lifecycle.customer_churn_job(spark, path).collect())
    assert got == [
        (2, dt.date(2005, 11, 1), 91, money("4.00")),
        (3, dt.date(2005, 1, 1), 395, None),
    ]


def test_mean_gap_of_a_very_busy_customer(spark):
    from rental_analytics.operators.activity import _gap_columns

    df = spark.sql("SELECT TIMESTAMP_NTZ '2003-01-01' AS a, TIMESTAMP_NTZ '2006-12-31' AS b, explode(array(3L, 60000000L)) AS n")
    assert [r.d for r in df.select(_gap_columns("a", "b", "n")[1].alias("d")).collect()] == [730, 0]

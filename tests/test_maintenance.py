"""Planted breaches are found; ids, defaults, updates, cascades, deletes
and search tokens behave as declared."""

import datetime as dt

from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.plans import maintenance as m
from rental_analytics.sources.tables import load_tables


def _planted(spark):
    tables = catalogue([(1, "ALPHA"), (2, "B" * 256)], {1: [1], 3: [1]})
    tables["film"][1].update(rating="PG13", release_year=1800)
    tables["inventory"].append({"inventory_id": 10, "film_id": 2})
    tables["patron"] = [{"customer_id": 1, "address_id": 1, "email": "x" * 51}]
    tables["address"] = [{"address_id": 1}]
    tables["staff"] = [{"staff_id": 1}]
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-24 22:54:33.5"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-05-24 22:54:33.5"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 3, "rental_date": ts("2005-05-25 10:00:00"), "inventory_id": 10, "customer_id": 42},
    ]
    tables["payment"] = [
        {"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": None},
        {"payment_id": 1, "customer_id": 1, "rental_id": 1, "amount": None},
    ]
    return load_tables(spark, write_tables(spark, tables))


def test_planted_breaches_are_found(spark):
    t = _planted(spark)
    unique = {(r.table_name, r.key_columns, r.key_value, r.row_count) for r in m.check_unique(t).collect()}
    assert ("inventory", "inventory_id", "10", 2) in unique
    assert ("rental", "rental_date,inventory_id,customer_id", "2005-05-24 22:54:33.5|10|1", 2) in unique
    assert ("payment", "payment_id", "1", 2) in unique
    orphans = {(r.child_table, r.fk_column, r.value, r.row_count) for r in m.check_foreign_keys(t).collect()}
    assert ("rental", "customer_id", 42, 1) in orphans
    assert ("film_category", "film_id", 3, 1) in orphans
    domains = {(r.table_name, r.id): r.failed for r in m.check_domains(t).collect()}
    assert domains[("film", 2)] == ["rating:enum", "release_year:range", "title:length"]
    assert domains[("patron", 1)] == ["email:length"]
    assert domains[("payment", 1)] == ["amount:not_null"]


def test_assign_ids_is_consecutive_in_order(spark):
    rows = [(i, dt.datetime(2006, 10, 1) + dt.timedelta(minutes=(i * 37) % 5000, microseconds=i % 3)) for i in range(300)]
    new = spark.createDataFrame(rows, "rental_id long, rental_date timestamp_ntz")
    got = m.assign_ids(new, F.lit(1000), ["rental_date", "rental_id"]).collect()
    by_order = sorted(got, key=lambda r: (r.rental_date, r.rental_id))
    assert [r.new_id for r in by_order] == list(range(1001, 1301))


def test_defaults_fill_only_omitted_columns(spark):
    film = spark.createDataFrame([(1, "ALPHA", None, 1)], "film_id long, title string, description string, language_id long")
    row = m.apply_defaults(film, "film", "2007-01-01 00:00:00").first()
    assert (row.rental_duration, str(row.rental_rate), str(row.replacement_cost), row.rating) == (3, "4.99", "19.99", "G")
    assert row.description is None and row.length is None and row.last_update == dt.datetime(2007, 1, 1)


def test_updates_stamp_only_updated_rows(spark):
    # made-up emails
    df = spark.createDataFrame([(1, "A@X.ORG ", None), (2, "b@x.org", dt.datetime(2006, 1, 1))], "customer_id long, email string, last_update timestamp_ntz")
    updates = spark.createDataFrame([(1, "a@x.org")], "customer_id long, email string")
    got = {r.customer_id: (r.email, r.last_update) for r in m.apply_updates(df, updates, ["customer_id"], "2007-01-01 00:00:00").collect()}
    assert got == {1: ("a@x.org", dt.datetime(2007, 1, 1)), 2: ("b@x.org", dt.datetime(2006, 1, 1))}


def test_key_change_cascades(spark):
    t = _planted(spark)
    mapping = spark.createDataFrame([(1, 100)], "old long, new long")
    out = m.remap_keys(t, "patron", mapping)
    assert sorted(out) == ["patron", "payment", "rental"]
    assert sorted(r.customer_id for r in out["rental"].collect()) == [42, 100, 100]
    assert [r.customer_id for r in out["patron"].collect()] == [100]


def test_restricted_delete_reports_references(spark):
    t = _planted(spark)
    request = spark.createDataFrame([(1,), (2,), (5,)], "film_id long")
    report, remaining = m.restricted_delete(t, "film", request)
    got = {r.film_id: (r.blocked, r.referenced_by) for r in report.collect()}
    assert got == {1: (True, ["film_category", "inventory"]), 2: (True, ["inventory"]), 5: (False, [])}
    assert sorted(r.film_id for r in remaining.collect()) == [1, 2]


def test_search_tokens_number_words_across_fields(spark):
    film = spark.createDataFrame([(1, "Ace Goldfinger", "A Astounding Epistle of a Ace in Ancient Japan")], "film_id long, title string, description string")
    got = {r.token: r.positions for r in m.search_tokens(film).collect()}
    assert got["ace"] == [1, 8] and got["a"] == [3, 7] and got["japan"] == [11]
    assert "of" not in {r.token for r in m.search_tokens(film, stop_words=["of"]).collect()}


def test_money_is_exact(spark):
    assert str(money("0.10") + money("0.20")) == "0.30"

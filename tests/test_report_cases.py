"""Hand-made cases for the sales reports."""

from builders import catalogue, money, ts, write_tables
from rental_analytics.plans import reports


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_range_is_half_open(spark):
    tables = catalogue([(1, "ALPHA"), (2, "BETA")], {1: [1], 2: [1]})
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-01-01 00:00:00"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-07-01 00:00:00"), "inventory_id": 20, "customer_id": 1},
    ]
    path = write_tables(spark, tables)
    assert rows(reports.top_films_by_category_job(spark, path)) == [("Cat1", "ALPHA", 1)]


def test_ties_go_to_the_smaller_title(spark):
    films = [(i, f"TITLE {chr(ord('K') - i)}") for i in range(11)]
    tables = catalogue(films, {i: [1] for i in range(11)})
    tables["rental"] = [
        {"rental_id": i, "rental_date": ts("2005-02-01 10:00:00"), "inventory_id": i * 10, "customer_id": 1}
        for i in range(11)
    ]
    path = write_tables(spark, tables)
    got = [r[1] for r in rows(reports.top_films_by_category_job(spark, path))]
    assert got == sorted(t for _, t in films)[:10]


def test_stale_versions_and_missing_copies(spark):
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables["rental"] = [
        # the stale open version was recorded first and is superseded
        {"rental_id": 1, "rental_date": ts("2004-12-31 10:00:00"), "inventory_id": 10, "customer_id": 1,
         "last_update": ts("2005-01-01 00:00:00")},
        {"rental_id": 1, "rental_date": ts("2005-03-01 10:00:00"), "inventory_id": 10, "customer_id": 1,
         "last_update": ts("2005-03-05 00:00:00")},
        {"rental_id": 2, "rental_date": ts("2005-03-01 10:00:00"), "inventory_id": 999, "customer_id": 1},
    ]
    path = write_tables(spark, tables)
    assert sorted(rows(reports.top_films_by_category_job(spark, path)), key=str) == sorted(
        [("Cat1", "ALPHA", 1), (None, None, 1)], key=str
    )


def _monthly_value_tables(spends):
    rentals, pays, patrons = [], [], []
    for i, spend in enumerate(spends, start=1):
        patrons.append({"customer_id": i})
        rentals.append({"rental_id": i, "rental_date": ts("2005-05-10 12:00:00"), "inventory_id": 10, "customer_id": i})
        pays.append({"payment_id": i, "customer_id": i, "rental_id": i, "amount": money(spend)})
    tables = catalogue([(1, "ALPHA")], {1: [1]})
    tables.update(
        rental=rentals, payment=pays + pays[:1], patron=patrons,
        store=[{"store_id": 1, "address_id": 1}], address=[{"address_id": 1, "city": "Lethbridge"}],
    )
    return tables


def test_trim_keeps_the_middle(spark):
    path = write_tables(spark, _monthly_value_tables([f"{v}.00" for v in range(1, 12)]))
    assert rows(reports.trimmed_customer_value_job(spark, path)) == [("Lethbridge", "2005-05", 6.0)]


def test_tiny_or_flat_groups_vanish(spark):
    assert rows(reports.trimmed_customer_value_job(spark, write_tables(spark, _monthly_value_tables(["1.00", "2.00"])))) == []
    flat = write_tables(spark, _monthly_value_tables(["3.00"] * 6))
    assert rows(reports.trimmed_customer_value_job(spark, flat)) == []


def test_actor_popularity_counts_each_distinct_actor_per_rental(spark):
    tables = catalogue([(1, "ALPHA"), (2, "BETA"), (3, "GAMMA")])
    # film 1 lists actor 7 twice; film 3 has no cast
    tables["film_actor"] = [
        {"actor_id": 7, "film_id": 1}, {"actor_id": 7, "film_id": 1}, {"actor_id": 8, "film_id": 1},
        {"actor_id": 7, "film_id": 2},
    ]
    tables["rental"] = [
        {"rental_id": 1, "rental_date": ts("2005-05-31 23:59:59"), "inventory_id": 10, "customer_id": 1},
        {"rental_id": 2, "rental_date": ts("2005-06-01 00:00:00"), "inventory_id": 10, "customer_id": 2},
        {"rental_id": 3, "rental_date": ts("2005-06-15 12:00:00"), "inventory_id": 20, "customer_id": 1},
        {"rental_id": 4, "rental_date": ts("2005-06-15 12:00:00"), "inventory_id": 30, "customer_id": 1},
        # a copy with no inventory row
        {"rental_id": 6, "rental_date": ts("2005-06-02 00:00:00"), "inventory_id": 99, "customer_id": 1},
        # rental 3 seen twice with the same version
        {"rental_id": 3, "rental_date": ts("2005-06-15 12:00:00"), "inventory_id": 20, "customer_id": 1},
    ]
    path = write_tables(spark, tables)
    got = sorted(rows(reports.actor_popularity_job(spark, path)))
    assert got == [(7, "2005-05", 1), (7, "2005-06", 2), (8, "2005-05", 1), (8, "2005-06", 1)]

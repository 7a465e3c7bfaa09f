"""Demand forecasts, and erasing the data of inactive customers."""

import datetime as dt
import math

from pyspark.sql import functions as F

from builders import catalogue, money, ts, write_tables
from rental_analytics.plans import demand, erasure
from rental_analytics.sources.tables import load_tables
from support import data_dir, spark_rows


def test_demand_beats_repeating_the_last_period(spark):
    t = load_tables(spark, data_dir("sf0.1"))
    cutoff = "2006-10-01 00:00:00"
    rows = {(r.film_id, r.store_id): r for r in demand.film_demand(t, cutoff).collect()}
    last = {(r.film_id, r.store_id): r.actual for r in demand.film_demand(t, "2006-07-03 00:00:00").collect()}
    assert len(rows) >= 2000 and rows.keys() == last.keys()
    assert all(math.isfinite(r.forecast) and r.forecast >= 0 for r in rows.values())
    error = sum(abs(r.forecast - r.actual) for r in rows.values())
    assert error <= 0.85 * sum(abs(last[k] - r.actual) for k, r in rows.items())
    earlier = t.replace(rental=t.rental.filter(F.col("rental_date") < F.lit(cutoff).cast("timestamp_ntz")))
    again = demand.film_demand(earlier, cutoff).collect()
    assert {(r.film_id, r.store_id): r.forecast for r in again} == {k: r.forecast for k, r in rows.items()}
    assert not any(r.actual for r in again)


def test_demand_follows_shares_and_growth(spark):
    # 90-day periods before 2006-10-01 start on 2006-07-03, 2006-04-04 and 2006-01-04.
    days = [(10, "2006-04-04")] * 2 + [(10, "2006-07-03")] * 3 + [(20, "2006-09-30 23:59:59")] + [(20, "2006-10-01"), (10, "2006-12-30")]
    tables = catalogue([(1, "Heron"), (2, "Stork"), (3, "Crane")]) | {
        "rental": [{"rental_id": n, "customer_id": 5, "inventory_id": i, "rental_date": ts(d)} for n, (i, d) in enumerate(days)]
    }
    t = load_tables(spark, write_tables(spark, tables))
    rows = {r.film_id: (r.forecast, r.actual) for r in demand.film_demand(t, "2006-10-01").collect()}
    expected = 4 * (4 + 2) / 2
    heron = expected * (0.75 + 0.7 * 1) / 1.7
    assert rows == {1: (round(heron, 6), 0), 2: (round(expected - heron, 6), 1), 3: (0.0, 0)}
    assert {r.forecast for r in demand.film_demand(t, "1999-01-01").collect()} == {0.0}


def _customers(spark):
    """Made-up customers: 1 and 2 are inactive, each other one has a reason to be kept."""
    old, new = "2004-12-31 23:59:59", "2005-01-01"
    loan = lambda n, customer, out, back: {
        "rental_id": n, "customer_id": customer, "inventory_id": 10, "rental_date": ts(out), "return_date": ts(back) if back else None
    }
    early = {"create_date": dt.date(2004, 5, 1)}
    return catalogue([(1, "Heron")]) | {
        "patron": [
            {"customer_id": 1, "address_id": 1, "email": "ann@example.org", **early}, {"customer_id": 2, "address_id": 2, **early},
            {"customer_id": 3, "address_id": 2, **early}, {"customer_id": 4, "address_id": 4, **early},
            {"customer_id": 5, "address_id": 5, **early}, {"customer_id": 6, "address_id": 6},
            {"customer_id": 7, "address_id": 7, **early}, {"customer_id": 8, "address_id": 8, **early},
        ],
        "rental": [
            # Rental 1 was open when first recorded and has come back since.
            loan(1, 1, "2004-06-01", None) | {"last_update": ts("2004-06-01")},
            loan(1, 1, "2004-06-01", old) | {"last_update": ts(old)},
            loan(3, 3, "2004-06-01", None), loan(4, 4, "2004-12-30", new),
        ],
        "payment": [
            {"payment_id": 1, "customer_id": 5, "rental_id": 1, "amount": money("2.00"), "payment_date": ts(new)},
            {"payment_id": 2, "customer_id": 1, "rental_id": 1, "amount": money("2.00"), "payment_date": ts(old)},
        ],
        "address": [{"address_id": n} for n in range(1, 10)],
        "staff": [{"staff_id": 1, "address_id": 7}],
        "store": [{"store_id": 1, "address_id": 8}],
    }


def test_only_inactive_customers_are_erased(spark, scratch):
    t = load_tables(spark, write_tables(spark, _customers(spark)))
    dates = "2005-01-01 00:00:00", "2007-01-01 00:00:00"
    patron, address = erasure.erase_inactive_customers(t, *dates, f"{scratch}/first")
    erased = {r.customer_id: r for r in patron.filter("first_name = ''").collect()}
    assert sorted(erased) == [1, 2, 7, 8]
    assert tuple(erased[1])[2:] == ("", "", None, 1, False, dt.date(2004, 5, 1), ts("2007-01-01"), 0)
    kept = F.col("customer_id").isin(3, 4, 5, 6)
    assert spark_rows(patron.filter(kept)) == spark_rows(t.patron.filter(kept))
    # Customer 3 lives at address 2, a member of staff at 7, and 8 is a store.
    empty = address.filter("phone = ''").collect()
    assert [(r.address_id, r.address, r.address2, r.district, r.postal_code, r.city) for r in empty] == [(1, "", "", "", "", "Springfield")]
    assert spark_rows(address.filter("address_id > 1")) == spark_rows(t.address.filter("address_id > 1"))
    again = erasure.erase_inactive_customers(t.replace(patron=patron, address=address), *dates, f"{scratch}/second")
    assert [spark_rows(df) for df in again] == [spark_rows(patron), spark_rows(address)]

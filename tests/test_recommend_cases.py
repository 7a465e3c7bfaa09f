"""Recommendations: hand-made cases and equality with the brute-force
product on random data."""

import random

from builders import catalogue, ts, write_tables
from rental_analytics.plans import recommend
from rental_analytics.sources.tables import load_tables


def _brute_force(tables, k=10):
    """Brute force in Python: every customer x (film, category) pair, scored."""
    films = {f["film_id"] for f in tables["film"]}
    inv = {i["inventory_id"]: i["film_id"] for i in tables["inventory"]}
    cats = {}
    for fc in tables["film_category"]:
        cats.setdefault(fc["film_id"], []).append(fc["category_id"])
    pop, watched, aff = {}, set(), {}
    for r in tables["rental"]:
        f = inv.get(r["inventory_id"])
        c = r["customer_id"]
        if f is not None:
            watched.add((c, f))
        f = f if f in films else None
        if f is not None:
            pop[f] = pop.get(f, 0) + 1
        for g in cats.get(f, [None]) if f is not None else [None]:
            aff[(c, g)] = aff.get((c, g), 0) + 1
    ranks = {}
    for (c, g), n in aff.items():
        ranks[(c, g)] = 1 + sum(1 for (c2, _), n2 in aff.items() if c2 == c and n2 > n)
    out = {}
    for p in tables["patron"]:
        c = p["customer_id"]
        cands = []
        for f in films:
            for g in cats.get(f, []):
                if (c, f) in watched or (c, g) not in ranks or f not in pop:
                    continue
                cands.append((-(pop[f] // ranks[(c, g)]), -pop[f], f, g))
        for pos, (_, _, f, g) in enumerate(sorted(cands)[:k], start=1):
            out[(c, pos)] = (f, g)
    return out


def test_pruned_candidates_equal_brute_force(spark):
    rnd = random.Random(7)
    films = [(f, f"FILM {f:03d}") for f in range(1, 61)]
    category_of = {f: rnd.sample([1, 2, 3, 4], rnd.choice([0, 1, 1, 2])) for f, _ in films}
    tables = catalogue(films, category_of)
    # made-up customers and emails
    tables["patron"] = [{"customer_id": c, "email": f"c{c}@example.org"} for c in range(1, 13)]
    rentals = []
    for i in range(400):
        c = 1 if rnd.random() < 0.3 else rnd.randint(2, 14)  # customer 1 is hot; 13, 14 have no row
        f = min(60, int(rnd.expovariate(0.08)) + 1)
        rentals.append({"rental_id": i, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": f * 10, "customer_id": c})
    rentals.append({"rental_id": 999, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": 5555, "customer_id": 2})
    tables["rental"] = rentals
    path = write_tables(spark, tables)
    t = load_tables(spark, path)
    recs = recommend.film_recommendations(t).collect()
    film_of_title = {title: f for f, title in films}
    got = {(r.customer_id, r.recommendation): film_of_title[r.film] for r in recs}
    want = {key: f for key, (f, _) in _brute_force(tables).items()}
    assert got == want
    watched = {(r.customer_id, r.film_id) for r in recommend.watched_films(t).collect()}
    assert not any((c, f) in watched for (c, _), f in got.items())


def test_weight_truncates_and_categories_repeat(spark):
    tables = catalogue([(1, "A"), (2, "B"), (3, "C"), (4, "D"), (5, "E")], {1: [1], 2: [2], 3: [3], 4: [3], 5: [1, 3]})
    tables["patron"] = [{"customer_id": 1}, {"customer_id": 2}]
    rows = []
    plan = [(1, 1, 5), (1, 2, 5), (1, 3, 2), (2, 4, 7), (2, 5, 1)]
    i = 0
    for cust, film, n in plan:
        for _ in range(n):
            i += 1
            rows.append({"rental_id": i, "rental_date": ts("2005-05-01 10:00:00"), "inventory_id": film * 10, "customer_id": cust})
    tables["rental"] = rows
    path = write_tables(spark, tables)
    t = load_tables(spark, path)
    aff = {(r.customer_id, r.category_id): r.rnk for r in recommend.category_affinity(t).collect()}
    assert aff[(1, 1)] == 1 and aff[(1, 2)] == 1 and aff[(1, 3)] == 3
    scores = {(r.film_id, r.category_id): r.weight for r in recommend.recommendation_scores(t, t.patron.filter("customer_id = 1")).collect()}
    assert scores[(4, 3)] == 7 // 3
    assert scores[(5, 1)] == 1 and scores[(5, 3)] == 0

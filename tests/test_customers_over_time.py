"""Return curves, visits, category paths and subtotals against plain Python over the smallest export."""

import datetime as dt
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations, product

import pytest

from helpers import hours, most_tasks, sources
from mart_model import facts
from rentalmart.operators import visits
from rentalmart.operators.visits import category_paths, customer_visits
from rentalmart.plans import mart_jobs, rental_jobs
from rentalmart.sources.tables import Sources

AS_OF = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def rows(spark, small):
    src = Sources(spark, small)
    found = {name: [r.asDict() for r in src.table(name).distinct().collect()]
             for name in ("rental", "inventory", "film_category", "category", "payment")}
    names = {r["category_id"]: r["name"] for r in found["category"]}
    by_film = defaultdict(set)
    for r in found["film_category"]:
        by_film[r["film_id"]].add(names[r["category_id"]])
    copies = {r["inventory_id"]: r for r in found["inventory"]}
    rentals = [r | copies[r["inventory_id"]] | {"names": by_film[copies[r["inventory_id"]]["film_id"]]}
               for r in found["rental"] if r["inventory_id"] in copies and r["rental_date"]]
    return rentals, found["payment"]


def test_return_curve(spark, small, rows):
    lasted = defaultdict(list)
    for r in rows[0]:
        back = r["return_date"] is not None and r["return_date"] <= AS_OF
        if r["rental_date"] <= min(AS_OF, r["return_date"] or AS_OF):
            days = ((r["return_date"] if back else AS_OF) - r["rental_date"]).days
            for name in r["names"]:
                lasted[name].append((days, back))
    wanted = {}
    for name, own in lasted.items():
        still = 1.0
        for days in sorted({days for days, back in own if back}):
            at_risk, returned = sum(x >= days for x, _ in own), own.count((days, True))
            still *= 1 - returned / at_risk
            wanted[name, days] = (at_risk, returned, pytest.approx(still, abs=1e-9))
    found = rental_jobs.return_curve(spark, small, str(AS_OF)).collect()
    assert {(r.category, r.days): (r.at_risk, r.returned, r.still_out) for r in found} == wanted


def _visits(rentals, payments, gap):
    paid = Counter()
    for p in payments:
        paid[p["rental_id"]] += p["amount"]
    own, found = defaultdict(list), set()
    for r in rentals:
        own[r["customer_id"], r["store_id"]].append((r["rental_date"], paid[r["rental_id"]]))
    for who, starts in own.items():
        visits = []
        for at, amount in sorted(starts):
            if not visits or at - visits[-1][1] > gap:
                visits.append([at, at, 0, Decimal(0)])
            visits[-1][1:] = [at, visits[-1][2] + 1, visits[-1][3] + amount]
        found |= {(*who, *visit) for visit in visits}
    return found


def test_customer_visits(spark, small, rows):
    for gap in (6, 240):
        found = {tuple(r) for r in rental_jobs.customer_visits(spark, small, f"{gap} hours").collect()}
        assert found == _visits(*rows, dt.timedelta(hours=gap))


def test_a_rental_exactly_the_gap_later_belongs_to_the_visit(spark):
    starts = [hours(0), hours(6), hours(12), hours(18), hours(24.01), None]
    src = sources(spark, inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 2}],
                  rental=[{"rental_id": i, "rental_date": at, "inventory_id": 1, "customer_id": 1} for i, at in enumerate(starts)])
    assert sorted((r.started, r.ended, r.rentals, r.paid) for r in customer_visits(src, "6 hours").collect()) == [
        (hours(0), hours(18), 4, 0), (hours(24.01), hours(24.01), 1, 0)]


def test_category_paths(spark, small, rows):
    own = defaultdict(list)
    for r in sorted(rows[0], key=lambda r: (r["rental_date"], r["rental_id"])):
        if r["customer_id"] != 1 and r["names"]:
            own[r["customer_id"]].append(r["names"])
    followed = Counter()
    for taken in own.values():
        followed.update({path for n in (2, 3) for some in combinations(taken, n) for path in product(*some)})
    wanted = {path: (n, n / len(own)) for path, n in followed.items() if n / len(own) >= 0.3}
    found = {tuple(r.path): (r.customers, r.share) for r in rental_jobs.category_paths(spark, small, 0.3).collect()}
    assert found == wanted != {}


def test_cube(spark, small, rows):
    src = Sources(spark, small)
    totals, renters = defaultdict(lambda: [0, 0]), defaultdict(set)
    for fact in facts(src):
        for key in product((fact["store_id"], None), (fact["category"], None),
                           ((fact["year"], fact["month"]), (fact["year"], None), (None, None))):
            key = (*key[:2], *key[2])
            totals[key][0] += 1
            totals[key][1] += fact["amount"]
            renters[key].add(fact["customer_id"])
    found = {tuple(r)[:4]: tuple(r)[4:] for r in mart_jobs.mart_cube(spark, small).collect()}
    assert {key: list(values[:2]) for key, values in found.items()} == totals
    assert all(abs(values[2] - len(renters[key])) <= 0.05 * len(renters[key]) for key, values in found.items())


def test_forecast(spark, data_dir):
    folder, start = f"{data_dir}/sf0.01", dt.date(2026, 11, 3)
    found = {(r.store_id, r.day): r.expected for r in rental_jobs.rental_forecast(spark, folder, str(start)).collect()}
    src = Sources(spark, folder)
    days = Counter((r.store_id, r.day) for r in src.rental_distinct.join(src.inventory, "inventory_id").selectExpr(
        "store_id", "CAST(rental_date AS DATE) AS day").where("day IS NOT NULL").collect())
    stores = {r.store_id for r in src.inventory.select("store_id").distinct().collect()}
    ahead = [start + dt.timedelta(i) for i in range(28)]
    assert found.keys() == set(product(stores, ahead))
    errors, plain_errors = 0.0, 0.0
    for store, day in found:
        weeks = [days[store, day - dt.timedelta(7 * i)] for i in range(1, 60) if start - dt.timedelta(364) <= day - dt.timedelta(7 * i) < start]
        assert found[store, day] == pytest.approx(sum(weeks) / 52)
        plain = sum(days[store, start - dt.timedelta(i)] for i in range(1, 365)) / 364
        errors += (found[store, day] - days[store, day]) ** 2
        plain_errors += (plain - days[store, day]) ** 2
    assert errors <= 1.1 * plain_errors


def test_tasks_for_category_paths_grow_with_the_rentals(spark, small, monkeypatch):
    src = Sources(spark, small)
    monkeypatch.setattr(visits, "RENTALS_PER_TASK", 100)
    assert most_tasks(category_paths(src, 0.2)) == -(-src.rental.count() // 100)


def test_tasks_for_visits_grow_with_the_rentals(spark, small, monkeypatch):
    monkeypatch.setattr(visits, "tasks_for", lambda spark, rows: rows // 100)
    src = Sources(spark, small)
    assert most_tasks(customer_visits(src, "6 hours")) == src.rental.count() // 100

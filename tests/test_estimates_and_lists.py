"""Estimates, running totals and desk outcomes of the smallest export against plain Python."""

from collections import Counter, defaultdict

import pytest

from desk_model import apply_requests_model, register_customers_model
from mart_model import facts, summary
from rentalmart.operators.mart import dim_film
from rentalmart.plans import desk_jobs, mart_jobs, rental_jobs
from rentalmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark, small):
    return Sources(spark, small)


@pytest.fixture(scope="module")
def rows(src):
    return {name: [r.asDict() for r in src.table(name).distinct().collect()]
            for name in ("rental", "inventory", "film_category", "category", "patron", "address", "city", "country", "desk_request")}


@pytest.fixture(scope="module")
def all_facts(src):
    return facts(src)


def test_estimates_over_rentals(spark, small, rows):
    copies = {r["inventory_id"]: r for r in rows["inventory"]}
    names = {r["category_id"]: r["name"] for r in rows["category"]}
    films = defaultdict(list)
    for r in rows["film_category"]:
        films[r["film_id"]].append(names[r["category_id"]])
    renters, lengths = defaultdict(list), defaultdict(list)
    for r in rows["rental"]:
        copy, start, end = copies.get(r["inventory_id"]), r["rental_date"], r["return_date"]
        if copy and start:
            renters[copy["store_id"], start.year, start.month].append(r["customer_id"])
            if end and end >= start:
                for name in films[copy["film_id"]]:
                    lengths[name].append((end - start).total_seconds() / 3600)
    found = {tuple(r)[:3]: (r.renters, r.rentals) for r in rental_jobs.approx_renters_store_month(spark, small).collect()}
    assert found.keys() == renters.keys()
    for key, customers in renters.items():
        assert found[key] == (pytest.approx(len(set(customers)), rel=0.05), len(customers))
    quantiles = {r.category: r for r in rental_jobs.approx_rental_hours_quantiles(spark, small).collect()}
    assert {name: r.n for name, r in quantiles.items()} == {name: len(own) for name, own in lengths.items()}
    for name, own in lengths.items():
        for share, value in ((0.5, quantiles[name].p50), (0.9, quantiles[name].p90)):
            below, upto = sum(x < value - 1e-6 for x in own), sum(x <= value + 1e-6 for x in own)
            assert below - 1 <= (share + 0.01) * len(own) and upto + 1 >= (share - 0.01) * len(own)


def test_lists_and_totals_of_the_mart(spark, small, src, rows, all_facts):
    titles = defaultdict(set)
    for fact in all_facts:
        titles[fact["country"], fact["year"]].add(fact["title"])
    found = {(r.country, r.year): r.titles for r in mart_jobs.approx_distinct_titles_renting(spark, small).collect()}
    assert found == {key: pytest.approx(len(own), rel=0.05) for key, own in titles.items()}

    cities, countries = ({r[f"{name}_id"]: r for r in rows[name]} for name in ("city", "country"))
    places = {(countries[city["country_id"]]["country"], city["city"], r["address"])
              for r in rows["address"] if (city := cities.get(r["city_id"])) and city["country_id"] in countries}
    wanted = places - {(fact["country"], fact["city"], fact["address"]) for fact in all_facts}
    unused = [tuple(r) for r in mart_jobs.places_without_rentals(spark, small).collect()]
    assert len(unused) == len(wanted) > 0 and set(unused) == wanted

    running, so_far = {}, Counter()
    for (store, year, month), (_, amount) in sorted(summary(all_facts, ["store_id", "year", "month"]).items()):
        so_far[store] += amount
        running[store, year, month] = (amount, so_far[store])
    assert {tuple(r)[:3]: tuple(r)[3:] for r in mart_jobs.monthly_running_amount(spark, small).collect()} == running

    some = summary([fact for fact in all_facts if fact["year"] == 2024], ["country", "category"])
    assert {tuple(r)[:2]: tuple(r)[2:] for r in mart_jobs.summary_filtered(spark, small).collect()} == some

    named, mentions = Counter(), Counter()
    for r in dim_film(src).collect():
        actors = [x.strip(" ") for x in (r.actors or "").split(",") if x.strip(" ")]
        mentions.update(actors)
        named.update(set(actors))
    assert {r.actor: (r.film_rows, r.mentions) for r in mart_jobs.actor_names(spark, small).collect()} == {
        actor: (n, mentions[actor]) for actor, n in named.items()}


def test_outcomes_of_the_desk_log(spark, small, rows):
    log = rows["desk_request"]
    signed = register_customers_model(rows["patron"], rows["address"], rows["city"], log)
    mixed, _ = apply_requests_model(rows["rental"], {r["inventory_id"] for r in rows["inventory"]},
                                    {r["customer_id"] for r in rows["patron"]}, log)
    wanted = Counter(("signup", status) for status, _ in signed.values())
    wanted.update((kind, status) for kind, _, status in mixed.values())
    others = {(r["request_id"], r["kind"]) for r in log} - {(i, "signup") for i in signed} - {(i, x[0]) for i, x in mixed.items()}
    wanted.update((kind, "rejected") for _, kind in others)
    assert {(r.kind, r.status): r.requests for r in desk_jobs.request_outcome_summary(spark, small).collect()} == wanted

    city_ids, known, top = {}, {}, max(r["address_id"] for r in rows["address"])
    for r in sorted(rows["city"], key=lambda r: r["city_id"]):
        city_ids.setdefault(r["city"].upper(), r["city_id"])
    for r in sorted(rows["address"], key=lambda r: r["address_id"]):
        known.setdefault((r["address"].upper(), r["city_id"]), r["address_id"])
    reuse = {}
    for r in sorted({r["request_id"]: r for r in log if r["kind"] == "signup"}.values(), key=lambda r: r["request_id"]):
        status, customer = signed[r["request_id"]]
        address = reused = None
        if city := city_ids.get(r["city"].upper()):
            reused = (r["address"].upper(), city) in known
            top += not reused
            address = known.setdefault((r["address"].upper(), city), top)
        reuse[r["request_id"]] = (status, customer, *((address, reused) if status == "created" else (None, None)))
    found = desk_jobs.register_customers_reuse(spark, small).collect()
    assert {r.request_id: (r.status, r.customer_id, r.address_id, r.address_reused) for r in found} == reuse

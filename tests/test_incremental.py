"""Incremental refresh: keys of rows already published survive, new rows go above the maximum."""

import pytest

from helpers import geography, hours, sources
from rentalmart.functions.charge import DAILY_RATE
from rentalmart.plans.publish import MartStore, MartValidationError


def _rows(**changes):
    rows = geography()
    rows.update({
        "address": [{"address_id": 1, "address": "Calle 1", "city_id": 10},
                    {"address_id": 2, "address": "Calle 2", "city_id": 10},
                    {"address_id": 3, "address": "Calle 3", "city_id": 10}],
        "patron": [{"customer_id": 1, "store_id": 1, "first_name": "A", "last_name": "B", "address_id": 1},
                   {"customer_id": 2, "store_id": 2, "first_name": "C", "last_name": "D", "address_id": 2}],
        "film": [{"film_id": 1, "title": "Uno"}, {"film_id": 2, "title": "Dos"}],
        "film_category": [{"film_id": 1, "category_id": 1}, {"film_id": 2, "category_id": 2}],
        "actor": [{"actor_id": 1, "first_name": "Zoe", "last_name": "B"},
                  {"actor_id": 2, "first_name": "Ana", "last_name": "C"}],
        "film_actor": [{"film_id": 1, "actor_id": 1}, {"film_id": 2, "actor_id": 2}],
        "inventory": [{"inventory_id": 100, "film_id": 1, "store_id": 1},
                      {"inventory_id": 200, "film_id": 2, "store_id": 2}],
        "rental": [
            {"rental_id": 1, "rental_date": hours(0), "return_date": hours(30), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 2, "rental_date": hours(24), "return_date": None, "inventory_id": 200, "customer_id": 2},
            {"rental_id": 3, "rental_date": hours(48), "return_date": hours(50), "inventory_id": 200, "customer_id": 1},
        ],
    })
    rows.update(changes)
    return rows


def _by_natural(df, key, natural):
    return {tuple(r[c] for c in natural): r[key] for r in df.collect()}


def test_keys_survive_and_new_rows_go_above_the_maximum(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    first = store.refresh(sources(spark, **_rows()))
    before = store.read(first)
    old_rows = _rows()
    later = _rows(
        # Calle 3 is gone; Calle 4 is new.
        address=old_rows["address"][:2] + [{"address_id": 4, "address": "Calle 4", "city_id": 10}],
        # Dos also becomes a Drama (a new film row); Uno gets a second actor (same row, new cast text).
        film_category=old_rows["film_category"] + [{"film_id": 2, "category_id": 1}],
        film_actor=old_rows["film_actor"] + [{"film_id": 1, "actor_id": 2}],
        # Rental 2 came back (new amount), rental 3 was removed, rental 4 is new on a new day.
        rental=[old_rows["rental"][0],
                {"rental_id": 2, "rental_date": hours(24), "return_date": hours(80), "inventory_id": 200,
                 "customer_id": 2},
                {"rental_id": 4, "rental_date": hours(100), "return_date": hours(101), "inventory_id": 100,
                 "customer_id": 2}],
    )
    second = store.refresh_incremental(sources(spark, **later))
    assert store.current_version() == second
    after = store.read(second)

    places_before = _by_natural(before.dim_place, "place_key", ["address"])
    places_after = _by_natural(after.dim_place, "place_key", ["address"])
    assert places_after[("Calle 1",)] == places_before[("Calle 1",)]
    assert places_after[("Calle 2",)] == places_before[("Calle 2",)]
    assert ("Calle 3",) not in places_after
    assert places_after[("Calle 4",)] == max(places_before.values()) + 1

    films_before = _by_natural(before.dim_film, "film_key", ["category", "title"])
    films_after = {(r.category, r.title): (r.film_key, r.actors) for r in after.dim_film.collect()}
    assert films_after[("Drama", "Uno")] == (films_before[("Drama", "Uno")], "Ana C, Zoe B")
    assert films_after[("Comedy", "Dos")][0] == films_before[("Comedy", "Dos")]
    assert films_after[("Drama", "Dos")][0] == max(films_before.values()) + 1

    days_before = _by_natural(before.dim_date, "date_key", ["day"])
    days_after = _by_natural(after.dim_date, "date_key", ["day"])
    assert {k: days_after[k] for k in [(1,), (2,)]} == {(1,): days_before[(1,)], (2,): days_before[(2,)]}
    assert (3,) not in days_after and days_after[(5,)] == max(days_before.values()) + 1

    facts_before = {r.rental_id: r.fact_key for r in spark.read.parquet(store.version_path(first, "fact_rental")).collect()}
    traced = spark.read.parquet(store.version_path(second, "fact_rental"))
    facts_after = {(r.rental_id, r.film_key): (r.fact_key, r.amount) for r in traced.collect()}
    uno = films_after[("Drama", "Uno")][0]
    comedy_dos = films_after[("Comedy", "Dos")][0]
    drama_dos = films_after[("Drama", "Dos")][0]
    top = max(facts_before.values())
    assert facts_after == {
        (1, uno): (facts_before[1], DAILY_RATE),
        (2, comedy_dos): (facts_before[2], 2 * DAILY_RATE),   # returned after 56 hours
        (2, drama_dos): (top + 2, 2 * DAILY_RATE),
        (4, uno): (top + 1, DAILY_RATE),
    }


def test_failed_incremental_run_keeps_the_previous_version(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    first = store.refresh(sources(spark, **_rows()))
    # An actor with no last name gives a film row without cast text, which the mart allows.
    actors = [{"actor_id": 1, "first_name": "Zoe", "last_name": None},
              {"actor_id": 2, "first_name": "Ana", "last_name": "C"}]
    second = store.refresh_incremental(sources(spark, **_rows(actor=actors)))
    assert store.current_version() == second != first
    assert store.read().dim_film.where("actors IS NULL").count() > 0
    # It forbids a place without a country.
    broken = _rows(actor=actors, country=[{"country_id": 1, "country": None}])
    with pytest.raises(MartValidationError):
        store.refresh_incremental(sources(spark, **broken))
    assert store.current_version() == second
    assert store.read().fact_rental.count() == 3


def test_incremental_without_a_published_mart_is_a_full_refresh(spark, tmp_path):
    store = MartStore(spark, str(tmp_path / "mart"))
    version = store.refresh_incremental(sources(spark, **_rows()))
    assert sorted(r.fact_key for r in store.read(version).fact_rental.collect()) == [1, 2, 3]


def test_a_film_in_two_categories_of_one_name_has_a_fact_for_each(spark, tmp_path):
    rows = _rows(category=[{"category_id": 1, "name": "Drama"}, {"category_id": 2, "name": "Drama"}])
    rows["film_category"] = [{"film_id": 1, "category_id": 1}, {"film_id": 1, "category_id": 2}]
    store = MartStore(spark, str(tmp_path / "mart"))
    full = store.read(store.refresh(sources(spark, **rows))).fact_rental.collect()
    again = store.read(store.refresh_incremental(sources(spark, **rows))).fact_rental.collect()
    assert sorted(r.fact_key for r in full) == [1, 2] and sorted(full) == sorted(again)

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import geography, hours, sources
from rentalmart.operators import mart as M
from rentalmart.operators import reports as R
from rentalmart.plans.publish import MartStore, MartValidationError
from rentalmart.sources.tables import Sources


def _src(spark, **extra):
    rows = geography()
    rows.update({
        "address": [{"address_id": 1, "address": "Calle 1", "city_id": 10},
                    {"address_id": 2, "address": "Calle 1", "city_id": 10},
                    {"address_id": 3, "address": "Calle 3", "city_id": None}],
        "patron": [{"customer_id": 1, "store_id": 1, "first_name": "A", "last_name": "B", "address_id": 1},
                   {"customer_id": 2, "store_id": 1, "first_name": "C", "last_name": "D", "address_id": 3}],
        "film": [{"film_id": 1, "title": "Uno"}, {"film_id": 2, "title": "Uno"},
                 {"film_id": 3, "title": "Dos"}, {"film_id": 4, "title": "Tres"},
                 {"film_id": 5, "title": "Cuatro"}],
        "film_category": [{"film_id": 1, "category_id": 1}, {"film_id": 2, "category_id": 1},
                          {"film_id": 3, "category_id": 1}, {"film_id": 3, "category_id": 2},
                          {"film_id": 5, "category_id": 1}],
        "actor": [{"actor_id": 1, "first_name": "Zoe", "last_name": "B"},
                  {"actor_id": 2, "first_name": "ana", "last_name": "C"},
                  {"actor_id": 3, "first_name": "Zoe", "last_name": "A"},
                  {"actor_id": 4, "first_name": "Al", "last_name": "Roe, Jr"},
                  {"actor_id": 5, "first_name": "Nul", "last_name": None}],
        "film_actor": [{"film_id": 1, "actor_id": 1}, {"film_id": 1, "actor_id": 2},
                       {"film_id": 2, "actor_id": 3}, {"film_id": 2, "actor_id": 3},
                       {"film_id": 3, "actor_id": 4}, {"film_id": 3, "actor_id": 5},
                       {"film_id": 5, "actor_id": 5}],
        "inventory": [{"inventory_id": 100, "film_id": 1, "store_id": 2},
                      {"inventory_id": 300, "film_id": 3, "store_id": 1},
                      {"inventory_id": 400, "film_id": 4, "store_id": 1}],
        "rental": [
            {"rental_id": 1, "rental_date": hours(0), "return_date": hours(2), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 2, "rental_date": hours(0), "return_date": hours(47), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 3, "rental_date": hours(0), "return_date": hours(48), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 4, "rental_date": hours(0), "return_date": hours(-60), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 5, "rental_date": hours(0), "return_date": None, "inventory_id": 100, "customer_id": 1},
            {"rental_id": 5, "rental_date": hours(0), "return_date": None, "inventory_id": 100, "customer_id": 1},
            {"rental_id": 6, "rental_date": None, "return_date": hours(5), "inventory_id": 100, "customer_id": 1},
            {"rental_id": 7, "rental_date": hours(30), "return_date": hours(31), "inventory_id": 300, "customer_id": 1},
            {"rental_id": 8, "rental_date": hours(30), "return_date": hours(31), "inventory_id": 400, "customer_id": 1},
            {"rental_id": 9, "rental_date": hours(30), "return_date": hours(31), "inventory_id": 300, "customer_id": 2},
        ],
    })
    rows.update(extra)
    return sources(spark, **rows)


def test_dim_place_merges_same_text_and_skips_unknown_city(spark):
    rows = M.dim_place(_src(spark)).collect()
    assert [(r.country, r.city, r.address, r.place_key) for r in rows] == [("Costa Rica", "San José", "Calle 1", 1)]


def test_dim_film_groups_title_and_orders_cast(spark):
    films = {(r.category, r.title): r.actors for r in M.dim_film(_src(spark)).collect()}
    # Both films titled Uno in Drama share one row; the repeated bridge row counts once.
    assert films[("Drama", "Uno")] == "ana C, Zoe A, Zoe B"
    # A name with a null part is skipped; a film with only such names keeps a null cast.
    assert films[("Drama", "Dos")] == "Al Roe, Jr"
    assert films[("Comedy", "Dos")] == "Al Roe, Jr"
    assert films[("Drama", "Cuatro")] is None
    # Tres has no category, so it has no row.
    assert not any(t == "Tres" for _, t in films)


def test_fact_rental_grain_amounts_and_store(spark):
    src = _src(spark)
    mart = M.build_mart(src)
    facts = (mart.fact_rental.join(mart.dim_film, "film_key").join(mart.dim_store, "store_key")
             .select("title", "category", "store_id", "amount").collect())
    got = Counter((r.title, r.category, r.store_id, r.amount) for r in facts)
    # Rentals 1-5 of copy 100 (store 2, film Uno): 2h, 47h, 48h, -60h, open; the repeat of 5 counts once;
    # rental 6 has no start; 7 is film Dos in two categories; 8 has no category; 9 has no place.
    assert got == Counter({("Uno", "Drama", 2, 500): 4, ("Uno", "Drama", 2, 1000): 1,
                           ("Dos", "Drama", 1, 500): 1, ("Dos", "Comedy", 1, 500): 1})
    keys = sorted(r.fact_key for r in mart.fact_rental.collect())
    assert keys == list(range(1, 8))


def test_fact_by_actor_splits_on_commas(spark):
    mart = M.build_mart(_src(spark))
    actors = Counter(r.actor for r in M.fact_by_actor(mart.fact_rental, mart.dim_film).collect())
    assert actors == Counter({"ana C": 5, "Zoe A": 5, "Zoe B": 5, "Al Roe": 2, "Jr": 2})


def test_summaries_and_top_titles(spark):
    mart = M.build_mart(_src(spark))
    by_cat = {r.category: (r.rentals, r.amount) for r in R.summarize(mart, ["category"]).collect()}
    assert by_cat == {"Drama": (6, 3500), "Comedy": (1, 500)}
    filtered = R.summarize(mart, ["country", "actor"], "actor = 'Jr'").collect()
    assert [(r.country, r.actor, r.rentals) for r in filtered] == [("Costa Rica", "Jr", 2)]
    top = R.top_titles_by_amount(mart).collect()
    assert [(r.rank, r.category, r.title) for r in top] == [(1, "Drama", "Uno"), (2, "Comedy", "Dos"), (3, "Drama", "Dos")]


def test_publish_rejects_bad_version_and_keeps_previous(spark, tmp_path):
    root = str(tmp_path / "mart")
    store = MartStore(spark, root)
    good_src = _src(spark, actor=[{"actor_id": 5, "first_name": "Nul", "last_name": "Fixed"},
                                  {"actor_id": 1, "first_name": "Zoe", "last_name": "B"},
                                  {"actor_id": 2, "first_name": "ana", "last_name": "C"},
                                  {"actor_id": 3, "first_name": "Zoe", "last_name": "A"},
                                  {"actor_id": 4, "first_name": "Al", "last_name": "Roe, Jr"}])
    first = store.publish(M.build_mart(good_src))
    again = store.publish(M.build_mart(good_src))
    keyed = lambda v: sorted(tuple(r) for r in store.read(v).fact_rental.collect())
    assert keyed(first) == keyed(again)
    # A film whose cast has no complete name is no reason to keep the mart back.
    without_cast = store.publish(M.build_mart(_src(spark)))
    assert store.current_version() == without_cast and keyed(without_cast) == keyed(first)
    assert [r.title for r in store.read().dim_film.where("actors IS NULL").collect()] == ["Cuatro"]
    with pytest.raises(MartValidationError):
        store.publish(M.build_mart(_src(spark, country=[{"country_id": 1, "country": None}])))
    assert store.current_version() == without_cast
    counts = {r.table_name: r.row_count for r in store.counts().collect()}
    assert counts["fact_rental"] == 7 and counts["dim_film"] == 4


def test_views_show_the_newest_version_after_a_refresh(spark, small, tmp_path):
    src = Sources(spark, small)
    store = MartStore(spark, str(tmp_path / "views"))
    store.refresh(src.replace(rental=src.rental.limit(0)))
    names = store.name_views()
    assert spark.table("fact_rental").count() == spark.table("fact_by_actor").count() == 0
    version = MartStore(spark, store.root).refresh(src)
    counts = {r.table_name: r.row_count for r in store.counts(version).collect()}
    assert {name: spark.table(name).count() for name in names if name != "fact_by_actor"} == counts
    by_actor = spark.sql("SELECT count(DISTINCT fact_key) FROM fact_by_actor").first()[0]
    assert by_actor == counts["fact_rental"] > 0
    for name in names:
        spark.catalog.dropTempView(name)

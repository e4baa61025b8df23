"""Catalogue searches on a few films made for the test."""

from helpers import sources
from rentalmart.operators.search import register_search_function, search_films, search_films_batch
from rentalmart.plans.rental_jobs import search_films_sql
from rentalmart.sources.tables import Sources


def _films(spark):
    titles = {1: "Red Zone", 2: "ñandú red", 3: "Nube red", 4: "Oro", 5: None, 6: "The RED one"}
    return sources(spark, film=[{"film_id": i, "title": t, "release_year": 2000} for i, t in titles.items()],
                   category=[{"category_id": 1, "name": "Drama"}, {"category_id": 2, "name": "Comedy"}],
                   film_category=[{"film_id": 1, "category_id": 1}, {"film_id": 1, "category_id": 2},
                                  {"film_id": 2, "category_id": 1}, {"film_id": 4, "category_id": 2}])


def test_search_matches_any_case_and_sorts_in_spanish(spark):
    src = _films(spark)
    found = search_films(src, "red").collect()
    assert [r.film_id for r in found] == [3, 2, 1, 1, 6]
    assert sorted(r.category for r in found if r.film_id == 1) == ["Comedy", "Drama"]
    assert [r.category for r in found if r.film_id == 6] == [None]
    everything = search_films(src).collect()
    assert len(everything) == 7 and everything[-1].title is None


def test_sql_function_and_batch_equal_the_search(spark):
    src = _films(spark)
    name = register_search_function(spark, src, "find_films")
    for text, argument in (("red", "'red'"), (None, "null"), ("none", "'none'")):
        got = spark.sql(f"SELECT * FROM {name}({argument})").collect()
        assert sorted(map(str, got)) == sorted(map(str, search_films(src, text).collect()))
    ordered = [r.film_id for r in spark.sql(f"SELECT * FROM {name}('red')").collect()]
    assert ordered == [3, 2, 1, 1, 6]
    queries = spark.createDataFrame([("red",), ("o%o",), ("%",)], "q string")
    batch = search_films_batch(src, queries).collect()
    for q in ("red", "o%o", "%"):
        assert sorted((r.film_id, r.category or "") for r in batch if r.q == q) == sorted(
            (r.film_id, r.category or "") for r in search_films(src, q).collect())


def test_registered_sql_search_holds_both_calls(spark, small):
    found = search_films_sql(spark, small, "an").collect()
    src = Sources(spark, small)
    for asked in ("an", None):
        own = [tuple(r)[1:] for r in found if r.asked == asked]
        wanted = [tuple(r) for r in search_films(src, asked).collect()]
        assert sorted(map(str, own)) == sorted(map(str, wanted)) and wanted
        assert [r[1] for r in own] == [r[1] for r in wanted]

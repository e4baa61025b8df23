"""Every job that publishes the mart does so when a film's cast has no complete name, and so no text."""

from helpers import hours
from rentalmart.plans.desk_jobs import close_day, forget_patrons
from rentalmart.plans.publish import MartStore
from rentalmart.streaming.facts import appended_facts, stream_facts
from test_desk_day import _shop

RETURN = {"request_id": 1, "kind": "return", "rental_id": 1, "requested_at": hours(30)}


def _nameless(spark, **rows):
    return _shop(spark, actor=[{"actor_id": 1, "first_name": "Zoe", "last_name": None}], **rows)


def test_refresh(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.refresh(_nameless(spark))
    assert [r.actors for r in store.read().dim_film.collect()] == [None]
    assert store.read().fact_rental.count() == 1


def test_views(spark, tmp_path):
    store = MartStore(spark, str(tmp_path))
    store.refresh(_nameless(spark))
    names = store.name_views()
    assert (spark.table("fact_rental").count(), spark.table("fact_by_actor").count()) == (1, 0)
    for name in names:
        spark.catalog.dropTempView(name)


def test_closed_day(spark, tmp_path):
    found = close_day(_nameless(spark, desk_request=[RETURN]), str(tmp_path)).collect()
    assert [(r.category, r.rentals) for r in found] == [("Drama", 1)]


def test_forgotten_customers(spark, tmp_path):
    assert not forget_patrons(_nameless(spark), str(tmp_path), "2030-01-01").collect()
    assert MartStore(spark, f"{tmp_path}/mart").read().fact_rental.count() == 1


def test_streamed_facts(spark, tmp_path):
    src, store = _nameless(spark), MartStore(spark, f"{tmp_path}/mart")
    store.refresh(src.replace(rental=src.rental.limit(0)))
    src.rental.write.parquet(f"{tmp_path}/landing")
    stream_facts(spark, f"{tmp_path}/landing", src, store, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    assert appended_facts(spark, f"{tmp_path}/state").count() == 1

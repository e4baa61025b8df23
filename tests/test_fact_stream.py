"""Rentals arriving on a stream become facts against the published mart, once each."""

from helpers import geography, hours, sources, table
from rentalmart.functions.charge import DAILY_RATE
from rentalmart.plans.publish import MartStore
from rentalmart.streaming import facts as FA


def _rows():
    rows = geography()
    rows.update({
        "address": [{"address_id": 1, "address": "Calle 1", "city_id": 10}],
        "patron": [{"customer_id": 1, "store_id": 1, "first_name": "A", "last_name": "B", "address_id": 1}],
        "film": [{"film_id": 1, "title": "Uno"}],
        "film_category": [{"film_id": 1, "category_id": 1}],
        "actor": [{"actor_id": 1, "first_name": "Zoe", "last_name": "B"}],
        "film_actor": [{"film_id": 1, "actor_id": 1}],
        "inventory": [{"inventory_id": 100, "film_id": 1, "store_id": 1}],
        "rental": [{"rental_id": 1, "rental_date": hours(0), "return_date": hours(2), "inventory_id": 100,
                    "customer_id": 1}],
    })
    return rows


def _rental(rid, h, inventory_id=100):
    return {"rental_id": rid, "rental_date": hours(h), "return_date": None, "inventory_id": inventory_id,
            "customer_id": 1}


def test_stream_appends_facts_new_days_and_pending_rentals(spark, tmp_path):
    src = sources(spark, **_rows())
    store = MartStore(spark, str(tmp_path / "mart"))
    version = store.refresh(src)
    landing = str(tmp_path / "landing")
    batches = [
        [_rental(1, 0), _rental(2, 1), _rental(2, 1)],   # 1 is published already; 2 arrives twice
        [_rental(3, 50), _rental(4, 51, inventory_id=999)],   # a new day; an unknown copy
        [_rental(2, 1), _rental(5, 52)],                  # 2 again, in a later batch
    ]
    for rows in batches:
        table(spark, "rental", rows).coalesce(1).write.mode("append").parquet(landing)
    state = str(tmp_path / "state")
    query = FA.stream_facts(spark, landing, src, store, state, str(tmp_path / "ck"), files_per_batch=1)
    query.awaitTermination()

    facts = {r.rental_id: (r.fact_key, r.date_key, r.amount, r.version) for r in FA.appended_facts(spark, state).collect()}
    days = {(r.year, r.month, r.day): r.date_key for r in store.read(version).dim_date.collect()}
    added = {(r.year, r.month, r.day): r.date_key for r in FA.appended_dates(spark, state).collect()}
    assert days == {(2024, 3, 1): 1}
    assert added == {(2024, 3, 3): 2}
    assert facts == {2: (2, 1, DAILY_RATE, version), 3: (3, 2, DAILY_RATE, version),
                     5: (4, 2, DAILY_RATE, version)}
    assert [r.rental_id for r in FA.pending_rentals(spark, state).collect()] == [4]

    # Replaying a finished batch appends nothing.
    handler = FA.fact_batch_handler(src, store, state)
    handler(table(spark, "rental", [_rental(6, 60)]), 1)
    assert FA.appended_facts(spark, state).count() == 3

"""Closing a day, merging patrons and the use of stock, on small tables and against plain Python."""

import datetime as dt
import os
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from helpers import geography, hours, sources
from rentalmart.plans import desk_jobs, rental_jobs
from rentalmart.sources.tables import Sources


def _shop(spark, **changes):
    """A shop with made-up patrons."""
    rows = geography() | {
        "address": [{"address_id": 1, "address": "Calle 1", "city_id": 10, "district": "d", "phone": "1"}],
        "patron": [{"customer_id": 1, "store_id": 1, "first_name": "Ana", "last_name": "Mora", "email": "ana@x.cr",
                    "address_id": 1}],
        "film": [{"film_id": 1, "title": "Uno"}], "film_category": [{"film_id": 1, "category_id": 1}],
        "actor": [{"actor_id": 1, "first_name": "Zoe", "last_name": "B"}],
        "film_actor": [{"film_id": 1, "actor_id": 1}],
        "inventory": [{"inventory_id": i, "film_id": 1, "store_id": 1} for i in (100, 101)],
        "rental": [{"rental_id": 1, "rental_date": hours(0), "inventory_id": 100, "customer_id": 1, "staff_id": 1}],
        "payment": [{"payment_id": 7, "customer_id": 1, "staff_id": 1, "rental_id": 1, "amount": Decimal(5),
                     "payment_date": hours(0)}],
    }
    return sources(spark, **rows | changes)


def test_a_day_applies_sign_ups_checkouts_and_returns_in_order(spark, tmp_path):
    def checkout(copy, rental_id):
        return {"kind": "checkout", "customer_id": 2, "inventory_id": copy, "staff_id": 1, "amount": Decimal(5),
                "rental_id": rental_id}
    log = [checkout(101, 50),  # before patron 2 exists
           {"kind": "signup", "store_id": 1, "first_name": "leo", "last_name": "paz", "email": "L@x.cr",
            "address": "calle 2", "city": "san josé", "district": "d", "phone": "2"},
           checkout(101, 51), checkout(100, 52), {"kind": "return", "rental_id": 1}, checkout(100, 53),
           {"kind": "refund"}]
    log = [r | {"request_id": i, "requested_at": hours(72 + i)} for i, r in enumerate(log, 1)]
    run = str(tmp_path / "day")
    found = desk_jobs.close_day(_shop(spark, desk_request=log + log[2:3]), run).collect()
    # Rental 1 was out for 77 hours, and 51 and 53 are open.
    assert [tuple(r) for r in found] == [("Drama", 2024, 3, 3, 1500 + 2 * 500)]

    def read(name):
        return spark.read.parquet(f"{run}/{name}").collect()
    assert {r.request_id: r.status for r in read("outcomes")} == {
        1: "invalid_reference", 2: "created", 3: "rented", 4: "unavailable", 5: "returned", 6: "rented"}
    assert [(r.request_id, r.reason) for r in read("quarantine")] == [(7, "bad_kind")]
    assert sorted((r.rental_id, r.customer_id, r.return_date) for r in read("rental.parquet")) == [
        (1, 1, hours(77)), (51, 2, None), (53, 2, None)]
    assert sorted((r.payment_id, r.rental_id) for r in read("payment.parquet")) == [(7, 1), (8, 51), (9, 53)]
    assert sorted(r.customer_id for r in read("patron.parquet")) == [1, 2]
    assert sorted(r.address for r in read("address.parquet")) == ["Calle 1", "Calle 2"]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_stock_use_equals_merged_periods(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    src, as_of = Sources(spark, folder), dt.datetime(2026, 12, 1)
    store = {r.inventory_id: r.store_id for r in src.inventory.collect()}
    periods = defaultdict(list)
    for r in set(src.rental.collect()):
        if r.rental_date and r.inventory_id in store:
            periods[r.inventory_id].append((r.rental_date, min(r.return_date or as_of, as_of)))
    wanted = defaultdict(float)
    for copy, spans in periods.items():
        free_from = dt.datetime.min
        for begin, end in sorted(spans):
            begin = max(begin, free_from)
            while begin < end:
                month_end = dt.datetime(begin.year + begin.month // 12, begin.month % 12 + 1, 1)
                wanted[store[copy], begin.year, begin.month] += (min(end, month_end) - begin).total_seconds() / 3600
                begin = month_end
            free_from = max(free_from, end)
    copies = Counter(store.values())
    found = {(r.store_id, r.year, r.month): r for r in rental_jobs.stock_use(spark, folder).collect()}
    assert found.keys() == wanted.keys() and found
    for (shop, year, month), used in wanted.items():
        whole = (dt.datetime(year + month // 12, month % 12 + 1, 1) - dt.datetime(year, month, 1)).days * 24
        row = found[shop, year, month]
        assert row.hours_out == pytest.approx(used) and row.share_out == pytest.approx(used / whole / copies[shop])
        assert row.share_out <= 1

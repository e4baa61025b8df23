import os
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from desk_model import apply_requests_model
from helpers import geography, hours, sources, table
from rentalmart.operators import requests as RQ
from rentalmart.sources.tables import Sources


def _log(spark, rows):
    full = []
    for i, r in enumerate(rows, start=1):
        r = dict(r)
        r.setdefault("request_id", i)
        r.setdefault("requested_at", hours(100 + i))
        full.append(r)
    return table(spark, "desk_request", full)


def checkout(copy, rental_id, customer=1, **kw):
    return dict(kind="checkout", customer_id=customer, inventory_id=copy, staff_id=1,
                amount=Decimal("5.00"), rental_id=rental_id, **kw)


def ret(rental_id, **kw):
    return dict(kind="return", rental_id=rental_id, **kw)


def _shop(spark, rentals=()):
    rows = geography()
    rows.update({
        "address": [{"address_id": 1, "address": "Calle 1", "city_id": 10, "district": "d", "phone": "1"}],
        "patron": [{"customer_id": 1, "store_id": 1, "first_name": "Ana", "last_name": "Mora",
                    "email": "ana@x.cr", "address_id": 1}],
        "inventory": [{"inventory_id": 100, "film_id": 1, "store_id": 1},
                      {"inventory_id": 200, "film_id": 1, "store_id": 1}],
        "rental": list(rentals),
    })
    return sources(spark, **rows)


def _status(df, col="status"):
    return [r[col] for r in df.orderBy("request_id").collect()]


def test_two_checkouts_of_one_free_copy(spark):
    src = _shop(spark)
    res = RQ.register_checkouts(_log(spark, [checkout(100, 5001), checkout(100, 5002)]), src)
    assert _status(res.outcomes) == ["rented", "unavailable"]
    assert [r.rental_id for r in res.payments.collect()] == [5001]


def test_checkout_of_missing_copy_or_customer(spark):
    src = _shop(spark)
    res = RQ.register_checkouts(_log(spark, [checkout(999, 1), checkout(200, 2, customer=77),
                                             checkout(200, 3)]), src)
    assert _status(res.outcomes) == ["invalid_reference", "invalid_reference", "rented"]


def test_returns_twice_and_unknown(spark):
    src = _shop(spark, [{"rental_id": 7, "rental_date": hours(0), "inventory_id": 100, "customer_id": 1,
                         "staff_id": 1}])
    res = RQ.register_returns(_log(spark, [ret(7), ret(7), ret(8)]), src)
    assert _status(res.outcomes) == ["returned", "already_returned", "not_found"]
    assert [(r.rental_id, r.return_date) for r in res.rentals.collect()] == [(7, hours(101))]


def test_mixed_log_copy_goes_out_and_back(spark):
    src = _shop(spark)
    log = _log(spark, [checkout(100, 9001), ret(9001), checkout(100, 9002), ret(9003), checkout(100, 9003)])
    res = RQ.apply_requests(log, src, f"{spark.conf.get('spark.checkpoint.dir')}/mixed-1")
    assert _status(res.outcomes) == ["rented", "returned", "rented", "not_found", "unavailable"]
    rows = {r.rental_id: (r.return_date, r.last_update) for r in res.rentals.collect()}
    assert rows == {9001: (hours(102), hours(102)), 9002: (None, hours(103))}


def test_copy_with_two_open_rentals_stays_out(spark):
    open_rows = [{"rental_id": i, "rental_date": hours(0), "inventory_id": 100, "customer_id": 1, "staff_id": 1}
                 for i in (1, 2)]
    src = _shop(spark, open_rows)
    log = _log(spark, [ret(1), checkout(100, 9001), ret(2), checkout(100, 9002)])
    res = RQ.apply_requests(log, src, f"{spark.conf.get('spark.checkpoint.dir')}/mixed-2")
    assert _status(res.outcomes) == ["returned", "unavailable", "returned", "rented"]


def _signup(first, last, email, city="San José", store=1, **kw):
    return dict(kind="signup", store_id=store, first_name=first, last_name=last, email=email,
                address="avenida 2", city=city, district="centro", phone="555", **kw)


def _read(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_mixed_log_equals_one_at_a_time(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    want, rows = apply_requests_model(_read(folder, "rental"), {r["inventory_id"] for r in _read(folder, "inventory")},
                                      {r["customer_id"] for r in _read(folder, "patron")}, _read(folder, "desk_request"))
    src = Sources(spark, folder)
    res = RQ.apply_requests(src.desk_request, src, f"{spark.conf.get('spark.checkpoint.dir')}/model-{which}")
    got = {r.request_id: (r.kind, r.rental_id, r.status) for r in res.outcomes.collect()}
    assert got == want
    as_rows = lambda rs: Counter(tuple(sorted(r.items())) for r in rs)
    assert as_rows(r.asDict() for r in res.rentals.collect()) == as_rows(rows)


def test_validate_requests(spark):
    log = _log(spark, [checkout(100, 1), dict(kind="Checkout"), ret(None), dict(kind="return", rental_id=3)])
    ok, bad = RQ.validate_requests(log.unionByName(log))
    assert sorted((r.request_id, r.reason) for r in bad.collect()) == [(2, "bad_kind"), (3, "missing_argument")]
    assert sorted(r.request_id for r in ok.collect()) == [1, 4]

"""Forgetting customers leaves the mart's figures and everyone else's data as they were."""

import datetime as dt
from collections import defaultdict

from rentalmart.operators.reports import summarize
from rentalmart.plans import mart_jobs
from rentalmart.plans.desk_jobs import forget_patrons
from rentalmart.plans.publish import MartStore
from rentalmart.session import new_run_dir
from rentalmart.sources.tables import Sources

KEEP_FROM = dt.datetime(2026, 5, 1)


def test_forgotten_customers_and_what_stays(spark, small):
    src, run = Sources(spark, small), new_run_dir(spark, "forget-test")
    found = {r.customer_id: (r.last_seen, r.address_cleared) for r in forget_patrons(src, run, str(KEEP_FROM)).collect()}
    patrons, addresses = ({r[0]: r.asDict() for r in src.table(name).collect()} for name in ("patron", "address"))
    dates, still_out = defaultdict(list), {1}
    for r in src.rental.collect():
        dates[r.customer_id] += [r.rental_date, r.return_date]
        if r.return_date is None:
            still_out.add(r.customer_id)
    for r in src.payment.collect():
        dates[r.customer_id].append(r.payment_date)
    last = {i: max(filter(None, [dt.datetime.combine(p["create_date"], dt.time()), *dates[i]])) for i, p in patrons.items()}
    gone = {i for i in patrons if i not in still_out and last[i] < KEEP_FROM}
    kept = {p["address_id"] for i, p in patrons.items() if i not in gone}
    assert found == {i: (last[i], patrons[i]["address_id"] in addresses.keys() - kept) for i in gone} and gone

    for i in gone:
        patrons[i] |= {"first_name": "", "last_name": "", "email": None}
        if patrons[i]["address_id"] in addresses.keys() - kept:
            addresses[patrons[i]["address_id"]] |= {"address": "", "phone": "", "address2": None, "postal_code": None}
    after = {name: spark.read.parquet(f"{run}/{name}.parquet") for name in ("patron", "address")}
    for name, wanted in (("patron", patrons), ("address", addresses)):
        assert {r[0]: r.asDict() for r in after[name].collect()} == wanted
    by = ["store_id", "title", "country", "city"]
    figures = summarize(MartStore(spark, f"{run}/mart").read(), by).collect()
    assert sorted(map(str, figures)) == sorted(map(str, summarize(mart_jobs._facts(spark, small), by).collect()))

    again = new_run_dir(spark, "forget-again")
    assert {r.customer_id for r in forget_patrons(src.replace(**after), again, str(KEEP_FROM)).collect()} == gone
    for name, rows in after.items():
        assert rows.exceptAll(spark.read.parquet(f"{again}/{name}.parquet")).isEmpty()

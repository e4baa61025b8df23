"""Reports equal totals worked out one rental at a time."""

import os

import pytest

from helpers import geography, hours, sources
from mart_model import facts, summary
from rentalmart.operators.mart import build_mart
from rentalmart.operators.reports import summarize
from rentalmart.plans import mart_jobs
from rentalmart.sources.tables import Sources

JOBS = {
    "summary_category_month": ["category", "year", "month"], "summary_store": ["store_id"],
    "summary_store_month": ["store_id", "year", "month"], "summary_store_category": ["store_id", "category"],
    "summary_country": ["country"], "summary_city": ["country", "city"], "summary_film": ["category", "title"],
    "summary_day": ["year", "month", "day"], "summary_year": ["year"], "summary_actor": ["actor"],
    "summary_actor_category": ["actor", "category"], "mart_entry": ["category", "year", "month"],
}


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_summaries_equal_totals_over_single_rentals(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    rows = facts(Sources(spark, folder))
    assert rows
    for name, by in JOBS.items():
        got = {tuple(r[c] for c in by): (r.rentals, r.amount) for r in getattr(mart_jobs, name)(spark, folder).collect()}
        assert got == summary(rows, by), name
    shares = mart_jobs.category_share_by_month(spark, folder).collect()
    months = summary(rows, ["year", "month"])
    assert all(abs(r.share - r.rentals / months[r.year, r.month][0]) < 1e-9 for r in shares)
    best = sorted(summary(rows, ["category", "title"]).values(), key=lambda x: -x[1])[:10]
    assert [r.amount for r in mart_jobs.top_titles_by_amount(spark, folder).collect()] == [x[1] for x in best]


def test_a_filter_text_that_mentions_actor_does_not_count_by_actor(spark):
    src = sources(
        spark, **geography(), address=[{"address_id": 1, "address": "A", "city_id": 10}],
        patron=[{"customer_id": 1, "store_id": 1, "address_id": 1}], film=[{"film_id": 1, "title": "Uno"}],
        film_category=[{"film_id": 1, "category_id": 1}],
        actor=[{"actor_id": i, "first_name": "A", "last_name": str(i)} for i in (1, 2)],
        film_actor=[{"film_id": 1, "actor_id": i} for i in (1, 2)],
        inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
        rental=[{"rental_id": 1, "inventory_id": 1, "customer_id": 1, "rental_date": hours(0)}])
    mart = build_mart(src)
    assert [r.rentals for r in summarize(mart, ["title"], "title <> 'actor'").collect()] == [1]
    assert [r.rentals for r in summarize(mart, ["title"], "actor <> 'x'").collect()] == [2]

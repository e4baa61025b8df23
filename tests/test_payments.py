"""Monthly payments and charges equal totals worked out one row at a time."""

import os
from collections import defaultdict

import pytest

from mart_model import facts, summary
from rentalmart.plans import rental_jobs
from rentalmart.sources.tables import Sources


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_revenue_vs_payments(spark, data_dir, which):
    folder = os.path.join(data_dir, which)
    src = Sources(spark, folder)
    wanted = defaultdict(lambda: [0, 0, 0, 0])
    for month, (_, amount) in summary(facts(src), ["year", "month"]).items():
        wanted[month][0] += amount
    for r in set(src.rental.collect()):
        if r.rental_date:
            days = (r.return_date - r.rental_date).total_seconds() / 86400 if r.return_date else 0
            wanted[r.rental_date.year, r.rental_date.month][1] += 500 * max(1, int(days))
    for p in set(src.payment.collect()):
        if p.payment_date:
            wanted[p.payment_date.year, p.payment_date.month][2] += 1
            wanted[p.payment_date.year, p.payment_date.month][3] += p.amount
    found = rental_jobs.revenue_vs_payments(spark, folder).collect()
    assert {(r.year, r.month): [r.mart_amount, r.charged, r.payments, r.paid] for r in found} == wanted
    assert len(found) == len(wanted) > 0

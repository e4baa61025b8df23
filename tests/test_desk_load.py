"""Requests per store and hour from a stream, in any order and with repeats, against plain Python."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import hours, sources, table
from rentalmart.sources.schemas import SOURCE_SCHEMAS
from rentalmart.sources.tables import Sources
from rentalmart.streaming.desk_load import _batch_load, desk_load, stream_desk_load


def _loads(rentals, inventory, log):
    store = {r.inventory_id: r.store_id for r in inventory}
    copy = {}
    for r in sorted(log, key=lambda r: r.request_id):
        if r.kind == "checkout":
            copy.setdefault(r.rental_id, r.inventory_id)
    copy |= {r.rental_id: r.inventory_id for r in rentals}
    copy[None] = None
    counts = Counter()
    for r in {r.request_id: r for r in log}.values():
        if r.kind in ("checkout", "return", "signup"):
            shop = {"signup": r.store_id, "checkout": store.get(r.inventory_id),
                    "return": store.get(copy.get(r.rental_id))}[r.kind]
            counts[shop, r.requested_at.replace(minute=0, second=0, microsecond=0), r.kind] += 1
    return counts


def _stream(spark, src, run, *batches):
    """Land and count one batch after another; each call goes on where the last one stopped."""
    for rows in batches:
        spark.createDataFrame(rows, SOURCE_SCHEMAS["desk_request"]).coalesce(1).write.mode("append").parquet(f"{run}/landing")
        stream_desk_load(spark, f"{run}/landing", src, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return Counter({(r.store_id, r.hour, kind): r[name] for r in desk_load(spark, f"{run}/state").collect()
                    for name, kind in (("checkouts", "checkout"), ("returns", "return"), ("signups", "signup")) if r[name]})


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_shuffled_log_equals_plain_counts(spark, data_dir, tmp_path, which):
    src = Sources(spark, os.path.join(data_dir, which))
    log = src.desk_request.collect()
    wanted = _loads(src.rental.collect(), src.inventory.collect(), log)
    random.Random(5).shuffle(log)
    half = len(log) // 2
    assert _stream(spark, src, str(tmp_path), log[:half], log[half // 2:]) == wanted


def test_a_return_before_its_checkouts(spark, tmp_path):
    src = sources(spark, inventory=[{"inventory_id": i, "film_id": 1, "store_id": 10 * i} for i in (1, 2)])
    rows = [{"request_id": 3, "kind": "return", "rental_id": 50}, {"request_id": 2, "kind": "checkout", "rental_id": 50, "inventory_id": 2},
            {"request_id": 1, "kind": "checkout", "rental_id": 50, "inventory_id": 1}]
    batches = [table(spark, "desk_request", [r | {"requested_at": hours(0.5)}]).collect() for r in rows]
    run = str(tmp_path)
    for batch, store in zip(batches, (None, 20, 10), strict=True):
        assert _stream(spark, src, run, batch)[store, hours(0), "return"] == 1
    assert sum(_stream(spark, src, run, batches[0]).values()) == 3


def test_a_batch_reads_the_rental_table_once(spark, data_dir):
    src = Sources(spark, os.path.join(data_dir, "sf0.001"))
    requests = src.desk_request.withColumn("hour", F.col("requested_at"))
    plan = _batch_load(requests, src)._jdf.queryExecution().optimizedPlan().toString()
    assert sum("Relation" in line and "return_date" in line for line in plan.splitlines()) == 1

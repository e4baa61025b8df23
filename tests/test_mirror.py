import datetime as dt

from pyspark.sql import functions as F

from rentalmart.sources.mirror import Mirror, apply_changes, export_changes, sync_with_export
from rentalmart.sources.tables import Sources

SCHEMA = "id long, v string"
CHANGES = "op string, seq long, id long, v string"


def test_insert_update_delete_shuffled(spark):
    snap = spark.createDataFrame([(1, "a"), (2, "b")], SCHEMA)
    changes = spark.createDataFrame([
        ("delete", 30, 1, "a"), ("insert", 10, 1, "x"), ("update", 20, 1, "y"),   # key 1 ends deleted
        ("update", 5, 2, "old"), ("update", 6, 2, "new"),                        # key 2 updated
        ("insert", 1, 3, "c"), ("delete", 2, 4, "z"),                             # new key 3; key 4 never existed
    ], CHANGES).orderBy(F.rand(1))
    got = sorted(tuple(r) for r in apply_changes(snap, changes, ["id"]).collect())
    assert got == [(2, "new"), (3, "c")]


def test_sync_with_export(spark):
    mirror = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], SCHEMA)
    export = spark.createDataFrame([(2, "b"), (3, "C"), (3, "C"), (4, "d")], SCHEMA)
    new, changes = sync_with_export(mirror, export, ["id"])
    assert sorted(tuple(r) for r in new.collect()) == [(2, "b"), (3, "C"), (4, "d")]
    assert sorted(tuple(r) for r in changes.collect()) == [(1, "delete"), (3, "update"), (4, "insert")]


def test_mirror_adds_tables_without_rewriting(spark, small, tmp_path):
    mirror = Mirror(spark, str(tmp_path / "m"))
    src = Sources(spark, small)
    mirror.add(src, ["inventory"])
    before = sorted(p.name for p in (tmp_path / "m" / "inventory").iterdir())
    counts = {r.table_name: r.row_count for r in mirror.add(src, ["inventory", "film"]).collect()}
    assert counts == {"inventory": src.inventory.count(), "film": src.film.count()}
    assert sorted(p.name for p in (tmp_path / "m" / "inventory").iterdir()) == before
    assert sorted(tuple(r) for r in mirror.read("film").collect()) == sorted(tuple(r) for r in src.film.collect())

from pyspark.sql import functions as F

from rentalmart.sources.mirror import apply_changes
from rentalmart.streaming import changes as CH

SCHEMA = "id long, v string"
CHANGES = "op string, seq long, id long, v string"


def test_change_stream_equals_batch_and_ignores_replays(spark, tmp_path):
    snap = spark.createDataFrame([(1, "a"), (2, "b"), (5, "e")], SCHEMA)
    records = [("delete", 30, 1, "a"), ("insert", 10, 1, "x"), ("update", 20, 1, "y"),
               ("update", 6, 2, "new"), ("update", 5, 2, "old"), ("insert", 1, 3, "c"),
               ("insert", 40, 1, "back")]
    landing = str(tmp_path / "landing")
    # Several files, arriving out of seq order; one file is delivered again.
    for chunk in (records[:2], records[2:4], records[4:6], records[6:], records[:2]):
        spark.createDataFrame(chunk, CHANGES).coalesce(1).write.mode("append").parquet(landing)
    q = CH.stream_changes(spark, landing, spark.read.parquet(landing).schema, snap, ["id"],
                          str(tmp_path / "state"), str(tmp_path / "ck"), files_per_batch=1)
    q.awaitTermination()
    got = sorted(tuple(r) for r in CH.mirrored(CH.ChangeState(spark, str(tmp_path / "state")).read()).collect())
    want = sorted(tuple(r) for r in apply_changes(snap, spark.createDataFrame(records, CHANGES), ["id"]).collect())
    assert got == want == [(1, "back"), (2, "new"), (3, "c"), (5, "e")]
    # Replaying a finished batch changes nothing.
    handler = CH.change_batch_handler(str(tmp_path / "state"), ["id"])
    handler(spark.createDataFrame(records[:2], CHANGES), 0)
    again = sorted(tuple(r) for r in CH.mirrored(CH.ChangeState(spark, str(tmp_path / "state")).read()).collect())
    assert again == got

import random

from pyspark.sql import functions as F

from rentalmart.operators.sequencing import busy_keys, chain_members, join_spread, last_before, next_after


def _points_and_probes(spark, seed=3):
    rnd = random.Random(seed)
    points = [(g, x) for g in range(4) for x in rnd.sample(range(200), 30)]
    # Group 0 is hot: it holds most of the points.
    points += [(0, x) for x in rnd.sample(range(200, 2000), 400)]
    probes = [(rnd.randrange(5), rnd.randrange(-1, 2100), pid) for pid in range(300)]
    return points, probes


def test_asof_matches_brute_force_across_blocks(spark):
    points, probes = _points_and_probes(spark)
    p = spark.createDataFrame(points, "g long, x long")
    q = spark.createDataFrame(probes, "g long, at long, pid long")
    nxt = {r.pid: r.found for r in next_after(p, q, block=16).collect()}
    prv = {r.pid: r.found for r in last_before(p, q, block=16).collect()}
    for g, at, pid in probes:
        xs = [x for gg, x in points if gg == g]
        assert nxt[pid] == min((x for x in xs if x > at), default=None)
        assert prv[pid] == max((x for x in xs if x < at), default=None)


def test_chain_members_follows_pointers(spark, tmp_path):
    rnd = random.Random(5)
    nodes = list(range(1, 400))
    to = {n: (n + rnd.randrange(1, 6) if rnd.random() < 0.93 else None) for n in nodes}
    to = {n: (t if t is not None and t < 400 else None) for n, t in to.items()}
    heads = [1, 150, 151]
    edges = spark.createDataFrame(list(to.items()), "node long, to long")
    got = {r.node for r in chain_members(spark, edges, spark.createDataFrame([(h,) for h in heads], "node long"),
                                         str(tmp_path / "jump")).collect()}
    want = set()
    for h in heads:
        n = h
        while n is not None:
            want.add(n)
            n = to[n]
    assert got == want


def test_rows_of_a_busy_key_are_joined_in_several_tasks(spark):
    rows = spark.range(3000).select("id", F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50).alias("key"))
    others = spark.createDataFrame([(k, f"{k}{x}") for k in range(40) for x in "ab"], "key long, value string")
    busy = busy_keys(rows, "key", 100)
    assert [tuple(r) for r in busy.collect()] == [(7, 16)]
    found = join_spread(rows, others, "key", busy, len(rows.columns))
    assert sorted(map(tuple, found.select("key", "id", "value").collect())) == sorted(
        map(tuple, rows.join(others, "key").select("key", "id", "value").collect()))
    assert found.where("key = 7").select(F.spark_partition_id()).distinct().count() > 1

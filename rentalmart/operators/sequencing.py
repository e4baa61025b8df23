"""Order-dependent lookups without gathering a group in one task.

Desk logs must give the same result as handling requests one at a time, which
is a sequential walk per copy or per identity. A popular copy can carry a large
share of all requests, so these helpers never put one key's rows in one group:

* :func:`next_after` / :func:`last_before` are as-of lookups. Ids are cut
  into blocks of consecutive values; each (key, block) is scanned by a window
  of bounded size, and a small per-block summary carries the answer across
  blocks.
* :func:`running_sum` adds values up in order, with blocks and a summary in the same way.
* :func:`chain_members` follows "next" pointers from chain heads by pointer
  jumping: level k links each node to its 2^k-th successor, so a chain of n
  nodes needs log2(n) joins. Each level is written to the shared folder, which
  keeps plans small and lets a lost executor be replaced without recomputing
  earlier levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentalmart.session import tasks_for

BLOCK = 1 << 16
ROWS_PER_PART = 100_000


def _asof(points: DataFrame, probes: DataFrame, forward: bool, block: int) -> DataFrame:
    """points (g, x); probes (g, at, pid) -> (pid, found)."""
    u = (points.select("g", F.col("x"), F.lit(True).alias("is_point"), F.lit(None).cast("long").alias("pid"))
         .unionByName(probes.select("g", F.col("at").alias("x"), F.lit(False).alias("is_point"), "pid")))
    u = u.withColumn("blk", F.coalesce(F.floor(F.col("x") / F.lit(block)), F.lit(0)))
    point_x = F.when(F.col("is_point"), F.col("x"))
    if forward:
        # Points before probes at equal x, so a probe only sees points strictly after it.
        w = (Window.partitionBy("g", "blk").orderBy(F.col("x"), F.col("is_point").desc())
             .rowsBetween(1, Window.unboundedFollowing))
        local = F.min(point_x).over(w)
        summary_fn = F.min
    else:
        w = (Window.partitionBy("g", "blk").orderBy(F.col("x"), F.col("is_point").asc())
             .rowsBetween(Window.unboundedPreceding, -1))
        local = F.max(point_x).over(w)
        summary_fn = F.max
    scanned = u.withColumn("local", local)
    # The block summary is computed from the scanned rows, which are already
    # clustered by (g, blk), so it adds no shuffle of the inputs.
    blocks = scanned.groupBy("g", "blk").agg(summary_fn(point_x).alias("bx"))
    if forward:
        across = Window.partitionBy("g").orderBy("blk").rowsBetween(1, Window.unboundedFollowing)
        blocks = blocks.withColumn("other", F.min("bx").over(across))
    else:
        across = Window.partitionBy("g").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
        blocks = blocks.withColumn("other", F.max("bx").over(across))
    found = scanned.where(~F.col("is_point")).join(blocks.select("g", "blk", "other"), ["g", "blk"])
    return found.select("pid", F.coalesce("local", "other").alias("found"))


def next_after(points: DataFrame, probes: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each probe (g, at, pid): the smallest point x of the same g with x > at.

    ``points`` has columns (g, x) and ``probes`` (g, at, pid) with a unique pid;
    returns (pid, found), found null when there is none. x and at are
    non-negative integers.
    """
    return _asof(points, probes, True, block)


def last_before(points: DataFrame, probes: DataFrame, block: int = BLOCK) -> DataFrame:
    """For each probe (g, at, pid): the largest point x of the same g with x < at."""
    return _asof(points, probes, False, block)


def join_known(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """Left join on ``key`` in which rows with a null key stay where they are, instead of meeting in one task."""
    found = rows.where(F.col(key).isNotNull()).join(others, key, "left")
    return found.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def busy_keys(rows: DataFrame, key: str, most: int = ROWS_PER_PART) -> DataFrame:
    """(key, parts) for every ``key`` with more than ``most`` rows: the number of parts to deal its rows out to."""
    return (rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / most).cast("int").alias("parts"))
            .where((F.col("parts") > 1) & F.col(key).isNotNull()))


def join_spread(rows: DataFrame, others: DataFrame, key: str, busy: DataFrame, count: int) -> DataFrame:
    """Inner join of about ``count`` rows with ``others``, which has few rows for a ``key``, in tasks of bounded size.

    The rows of a ``busy`` key (see :func:`busy_keys`) go to several tasks, and its rows of ``others`` to each of them.
    """
    tasks, parts = tasks_for(rows.sparkSession, count), F.coalesce("parts", F.lit(1))
    dealt = (rows.join(F.broadcast(busy), key, "left")
             .withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts).cast("int")).drop("parts"))
    copied = (others.join(F.broadcast(busy), key, "left")
              .withColumn("_part", F.explode(F.sequence(F.lit(0), parts - 1))).drop("parts"))
    return (dealt.repartition(tasks, key, "_part").join(copied.repartition(tasks, key, "_part"), [key, "_part"])
            .drop("_part"))


def running_sum(rows: DataFrame, groups: list[str], block: str, order: str, value: str, name: str) -> DataFrame:
    """Add column ``name``: the sum of ``value`` over the rows of the same group up to this one.

    Rows go by ``block`` and then by ``order``, which is unique within a group's
    block. Only the rows of a block, and the totals of a group's blocks, come together.
    """
    within = Window.partitionBy(*groups, block).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*groups).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    scanned = rows.withColumn("_within", F.sum(value).over(within))
    totals = rows.groupBy(*groups, block).agg(F.sum(value).alias("_total")).select(
        *groups, block, F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    return (scanned.join(totals, [*groups, block])
            .withColumn(name, F.col("_within") + F.col("_before")).drop("_within", "_before"))


def chain_members(spark: SparkSession, edges: DataFrame, heads: DataFrame, work_dir: str) -> DataFrame:
    """Nodes reachable from ``heads`` (column node) along ``edges`` (node, to).

    Every node has at most one outgoing edge (to may be null) and following
    edges never returns to a node, as when ``to`` is always larger than
    ``node``. Returns one row per reachable node, heads included.
    """
    levels = []
    level = edges.select("node", "to")
    k = 0
    while True:
        path = f"{work_dir}/jump-{k}"
        level.write.parquet(path)
        level = spark.read.parquet(path)
        if level.where(F.col("to").isNotNull()).limit(1).count() == 0:
            break
        levels.append(level)
        further = level.select(F.col("node").alias("to"), F.col("to").alias("_after"))
        level = join_known(level, further, "to").select("node", F.col("_after").alias("to"))
        k += 1
    reached = heads.select("node")
    for level in reversed(levels):
        reached = (reached.join(level, "node", "left")
                   .select(F.explode(F.array("node", "to")).alias("node"))
                   .where(F.col("node").isNotNull()))
    return reached

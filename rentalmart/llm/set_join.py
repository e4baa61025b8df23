"""Group texts whose sets of word shingles overlap, exactly.

Two sets can only reach the wanted Jaccard similarity if they share a shingle
among the first quarter or so of each, in any fixed order. An index lists the
sets by these shingles, the commonest ones ordered last to keep its lists short.
Relations between sets then save most comparisons:

* Each list has a centre, one of its sets. A set is first compared with the few
  centres that it meets most often. Sets linked to one centre have its answers: they belong to
  one group and needn't be compared with one another.
* Lists whose sets are still in different groups are cut into blocks by set
  size. Pairs of blocks too different in size are skipped, as are sets at whose
  positions too few shingles are left for the overlap needed.

What remains is compared in full, so no link between groups is missed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.llm.batches import map_slices
from rentalmart.llm.components import connected_components
from rentalmart.llm.joins import broadcast_if_small
from rentalmart.llm.shingles import shingle_set
from rentalmart.llm.work import WorkFolder

SHINGLE_WORDS = 5
PERCENT = 75
SHINGLES_AT_ONCE = 4_000_000
MOST_COMMON = 500_000
LEAST_PARTS = 64  # of a common list
SETS_PER_PART = 2_000
CENTRES = (8, 40, 40)  # that a set is compared with, by turn


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _shingle_sets(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, which equal sets share."""
    def make():
        def work(rows):
            sets = [shingle_set(text, size) for text in rows["text"]]
            return {"doc_id": rows["doc_id"], "n_shingles": [len(x) for x in sets], "set_id": [_set_id(x) for x in sets]}
        return work

    return map_slices(docs.select("doc_id", "text"), "doc_id long, n_shingles long, set_id long", make)


def _common_shingles(docs: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that most texts share, at most ``MOST_COMMON``, ascending, and in how many parts to cut their lists.

    Every task counts all its texts' shingles and reports those seen more than
    once. The list only orders the index: without an entry, results stay the same.
    """
    def count(batches):
        held, seen, total = [], set(), 0

        def repeated():
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_pydict({"shingle": shingles[n > 1].view(np.int64), "n": n[n > 1]})

        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py(), size)
                if (own := _set_id(shingles)) not in seen:
                    seen.add(own)
                    held.append(shingles)
                    total += len(shingles)
                if total > SHINGLES_AT_ONCE:
                    yield repeated()
                    held, seen, total = [], set(), 0
        if held:
            yield repeated()

    counted = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = counted.filter("n > 8").orderBy(F.desc("n"), "shingle").limit(MOST_COMMON).toPandas()
    shingles = common["shingle"].to_numpy(np.int64).view(np.uint64)
    parts = np.minimum(np.maximum(common["n"].to_numpy(np.int64) // SETS_PER_PART, LEAST_PARTS), 2 ** 31 - 1)
    order = np.argsort(shingles)
    return shingles[order], parts[order].astype(np.int32)


def _index(docs: DataFrame, common: tuple[np.ndarray, np.ndarray], size: int, percent: int) -> DataFrame:
    """The shingles under which each set is listed: ``shingle``, ``parts``, ``set_id``, ``n`` and ``position``.

    ``parts`` is 0 for shingles that aren't common.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(common)

    def make():
        (last, parts_of), seen = shared.value, set()

        def work(rows):
            parts = [(np.array([], np.uint64), np.array([], np.int32), 0, 0)]
            for text in rows["text"]:
                shingles = shingle_set(text, size)
                own, n = _set_id(shingles), len(shingles)
                if own in seen or not n:
                    continue
                seen.add(own)
                at = np.minimum(np.searchsorted(last, shingles), len(last) - 1)
                is_common = last[at] == shingles if len(last) else np.zeros(n, bool)
                cut = np.where(is_common, parts_of[at], 0) if len(last) else np.zeros(n, np.int32)
                order = np.concatenate((np.flatnonzero(~is_common), np.flatnonzero(is_common)))
                order = order[:n - -(-percent * n // 100) + 1]
                parts.append((shingles[order], cut[order], own, n))
            lengths = [len(x[0]) for x in parts]
            return {"shingle": np.concatenate([x[0] for x in parts]).view(np.int64),
                    "parts": np.concatenate([x[1] for x in parts]),
                    "set_id": np.repeat(np.array([x[2] for x in parts], np.int64), lengths),
                    "n": np.repeat(np.array([x[3] for x in parts], np.int32), lengths),
                    "position": np.concatenate([np.arange(x, dtype=np.int32) for x in lengths])}
        return work

    return map_slices(docs.select("text"), "shingle long, parts int, set_id long, n int, position int", make)


def _part(turn: int) -> Window:
    """A list, or for common shingles, whose lists may hold a large share of all sets, one of its ``parts``.

    Sets are dealt out in another way for each shingle and turn, so that each meets many others.
    """
    cut = F.pmod(F.xxhash64("set_id", "shingle", F.lit(turn)), "parts")
    return Window.partitionBy("shingle", F.when(F.col("parts") > 0, cut).otherwise(0))


def _lists(index: DataFrame) -> DataFrame:
    """Entries of lists with several sets, each set its own ``group``."""
    ends = {"_first": F.min("set_id").over(_part(0)), "_last": F.max("set_id").over(_part(0))}
    return (index.withColumns(ends).filter("parts > 0 or _first < _last").drop("_first", "_last")
            .withColumn("group", F.col("set_id")))


def _still_mixed(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Entries of lists whose sets are in several groups, with their ``group``."""
    named = groups.select(F.col("u").alias("set_id"), F.col("v").alias("_group"))
    entries = lists.join(named, "set_id", "left").withColumn("group", F.coalesce("_group", "set_id")).drop("_group")
    mixed = entries.groupBy("shingle").agg(F.min("group").alias("_a"), F.max("group").alias("_b")).filter("_a < _b")
    return entries.join(mixed.select("shingle"), "shingle")


def _may_be_similar(n_a: Column, position_a: Column, n_b: Column, position_b: Column, percent: int) -> Column:
    """False if too few shingles are left from the first shared one on, by its positions in both sets."""
    needed = F.ceil(percent * (n_a + n_b) / (100 + percent))
    return F.least(n_a - position_a, n_b - position_b) >= needed


def _stars(lists: DataFrame, turn: int, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of each set and the centres that it meets in most lists, if not of its group.

    In long lists a centre of like size will do, whichever shingle two sets share first.
    """
    centre = F.col("centre")
    alike = (F.col("parts") > 0) & (100 * F.least(centre["n"], "n") >= percent * F.greatest(centre["n"], "n"))
    met = (lists.withColumn("centre", F.min(F.struct("set_id", "n", "position", "group")).over(_part(turn)))
           .filter((centre["group"] != F.col("group")) & (alike | _may_be_similar(
               centre["n"], centre["position"], F.col("n"), F.col("position"), percent))))
    most = Window.partitionBy("b").orderBy(F.desc("count"), "a")
    return (met.groupBy(centre["set_id"].alias("a"), F.col("set_id").alias("b")).count()
            .withColumn("_rank", F.row_number().over(most)).filter(F.col("_rank") <= CENTRES[turn]).select("a", "b"))


def _linked(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of set ids that are similar enough; ``texts`` has ``set_id`` and ``text``."""
    def side(name: str) -> DataFrame:
        return texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))

    def make():
        def work(rows):
            kept, known = [], {}

            def of(set_id, text):
                if set_id not in known:
                    known[set_id] = shingle_set(text, size)
                return known[set_id]

            for a, b, text_a, text_b in zip(rows["a"], rows["b"], rows["text_a"], rows["text_b"], strict=True):
                one, other = of(a, text_a), of(b, text_b)
                both = len(np.intersect1d(one, other, assume_unique=True))
                if 100 * both >= percent * (len(one) + len(other) - both):
                    kept.append((a, b))
            return {"a": [x[0] for x in kept], "b": [x[1] for x in kept]}
        return work

    return map_slices(pairs.join(side("a"), "a").join(side("b"), "b"), "a long, b long", make)


def _pairs_between_groups(lists: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets in one list and different groups that may be similar enough."""
    entries = lists.withColumn("block", F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent)))

    def side(name: str, blocks: Column) -> DataFrame:
        return entries.select("shingle", blocks.alias("block"), F.col("set_id").alias(name),
                              *[F.col(x).alias(f"{x}_{name}") for x in ("group", "n", "position")])

    near = F.explode(F.array(*[F.col("block") + i for i in (-1, 0, 1)]))
    possible = _may_be_similar(*map(F.col, ("n_a", "position_a", "n_b", "position_b")), percent)
    return (side("a", F.col("block")).join(side("b", near), ["shingle", "block"])
            .filter((F.col("a") < F.col("b")) & (F.col("group_a") != F.col("group_b")) & possible)
            .select("a", "b").distinct())


def group_similar(docs: DataFrame, size: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Group texts that links connect: ``doc_id``, ``n_shingles`` and ``component_id``.

    Two texts are linked when their sets of distinct ``size``-word shingles have
    at least ``percent`` hundredths of their union in common. A text with fewer
    words has all of them as its one shingle; a null text, or one without words,
    has none and stays alone. ``component_id`` is the smallest ``doc_id`` of the
    group. Repeated rows are returned each.

    Sets are told apart by 64-bit hashes. Of rows that repeat a ``doc_id``, the
    texts are taken as the same; rows without ``doc_id`` stay alone.

    The result is written under ``spark.checkpoint.dir``, as are intermediate
    tables, which are deleted.
    """
    with WorkFolder(docs.sparkSession, "similar") as work:
        return work.keep(_grouped(docs, size, percent, work))


def _grouped(docs: DataFrame, size: int, percent: int, work: WorkFolder) -> DataFrame:
    sets = work.write(_shingle_sets(docs, size), "sets")
    lists = work.write(_lists(_index(docs, _common_shingles(docs, size), size, percent)), "lists")
    first = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.col("a").alias("set_id")).distinct().union(pairs.select("b").distinct()).distinct()
        ids = broadcast_if_small(work.write(ids.join(first, "set_id"), "ids"))
        return work.write(docs.select("doc_id", "text").join(ids, "doc_id").dropDuplicates(["set_id"])
                          .select("set_id", "text"), "texts")

    links = docs.sparkSession.createDataFrame([], "a long, b long")

    def compare(pairs: DataFrame, name: str) -> None:
        """Add the links among these pairs."""
        nonlocal links
        pairs = work.write(pairs, "pairs")
        links = links.union(work.write(_linked(pairs, texts_of(pairs), size, percent), f"links-{name}"))
        work.drop("pairs", "ids", "texts")

    for turn in range(len(CENTRES)):
        compare(_stars(lists, turn, percent), str(turn))
        groups = connected_components(links, f"{work.path}/groups-{turn}")
        lists = work.write(_still_mixed(lists, groups), f"lists-{turn}")
        work.drop(f"lists-{turn - 1}" if turn else "lists", f"groups-{turn}")
    compare(_pairs_between_groups(lists, percent), "others")

    # With each set named by its smallest doc_id, the smallest name in a group is the group's.
    for end in ("a", "b"):
        links = links.join(first.withColumnRenamed("set_id", end), end).drop(end).withColumnRenamed("doc_id", f"{end}_doc")
    groups = connected_components(links, f"{work.path}/groups")
    named = first.join(groups.withColumnRenamed("u", "doc_id"), "doc_id", "left").select(
        "set_id", F.coalesce("v", "doc_id").alias("component_id"))
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))

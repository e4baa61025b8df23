"""Exact search for the vectors with the highest inner products, skipping blocks by their bounds.

Rows are cut into small ranges of alike vectors. From the largest and smallest
value of each component in a range follows the most that any of its rows can
score for a query. A query visits the ranges with the highest bounds first and
scores all their rows, until no bound reaches the last score it would return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rentalmart.llm.vectors import as_matrix, best, one_row_each, same_width, visit_all, whole_numbers
from rentalmart.session import new_run_dir

RANGE_ROWS = 8
FIRST_RANGES = 8
FACTOR = 1024


def _exact_types(one: np.ndarray, other: np.ndarray) -> tuple[type, type]:
    """The quickest number types in which inner products of their rows, and the bounds of ranges, are exact.

    Neither a product nor a sum on its way exceeds the product of both lengths.
    """
    lengths = [float(np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0))) for x in (one, other)]
    most = float(np.abs(one).max(initial=0)) * float(np.abs(other).max(initial=0)) * one.shape[1]
    bounds = np.float64 if most < 2 ** 52 else np.int64
    return (np.float32 if lengths[0] * lengths[1] < 2 ** 23 else bounds), bounds


def alike_order(matrix: np.ndarray) -> np.ndarray:
    """An order that brings equal rows, and many similar ones, together: by the signs of the components first."""
    return np.lexsort([*matrix.T[::-1], *(matrix > 0).T[::-1]]) if matrix.size else np.arange(len(matrix))


def search_ranges(query: np.ndarray, ranges: np.ndarray, ids: np.ndarray, open_to: np.ndarray, bounds: np.ndarray,
                  count: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``count`` best rows for ``query``; ties go to smaller ids.

    ``ranges``, ``ids`` and ``open_to`` (false for rows that may not be returned) have a range in each entry
    of the first axis; ``bounds`` has the most that a row of each can score.
    """
    order = np.argsort(-bounds, kind="stable")
    found, scores, at, size = np.array([], np.int64), np.array([], ranges.dtype), 0, FIRST_RANGES
    while at < len(order):
        turn = order[at:at + size]
        if len(scores) == count:
            turn = turn[bounds[turn] >= scores[-1]]
            if not len(turn):
                break
        new = ranges[turn] @ query
        kept = open_to[turn] if len(scores) < count else open_to[turn] & (new >= scores[-1])
        scores, found = np.concatenate((scores, new[kept])), np.concatenate((found, ids[turn][kept]))
        first = np.lexsort((found, -scores))[:count]
        scores, found = scores[first], found[first]
        at, size = at + size, size * 2
    return found, scores


def _search_block(count: int):
    def visit(queries: pa.StructArray, rows: pa.StructArray) -> dict:
        asked, held = same_width(as_matrix(queries.field("numbers")), as_matrix(rows.field("numbers")))
        order = alike_order(held)
        missing = -len(order) % RANGE_ROWS  # the last range is filled up with copies of its last row
        places = np.concatenate((order, np.repeat(order[-1:], missing))).reshape(-1, RANGE_ROWS)
        real = (np.arange(places.size) < len(order)).reshape(places.shape)
        ids = rows.field("vec_id").to_numpy()[places]
        for_scores, for_bounds = _exact_types(asked, held)
        ranges = held[places]
        high, low = (x.astype(for_bounds).T for x in (ranges.max(axis=1), ranges.min(axis=1)))
        bounds = np.maximum(asked, 0).astype(for_bounds) @ high + np.minimum(asked, 0).astype(for_bounds) @ low
        ranges, out = ranges.astype(for_scores), []
        for own, query, most in zip(queries.field("vec_id").to_numpy(), asked.astype(for_scores), bounds, strict=True):
            found, scores = search_ranges(query, ranges, ids, real & (ids != own), most, count)
            out.append((np.full(len(found), own), found, scores.astype(np.int64)))
        return dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out, strict=True)), strict=True))

    return visit


def nearest(queries: DataFrame, rows: DataFrame, count: int = 10, factor: int = FACTOR) -> DataFrame:
    """The ``count`` rows with the highest scores for every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables have ``vec_id`` and ``embedding``; other columns are ignored. Each
    component x becomes floor(``factor`` * x), and the score is the inner product
    of these whole numbers, which must fit in a long. Ties go to the smaller
    ``vec_id``. A query isn't compared with rows of its own ``vec_id``.

    A vector that is null, or holds a null or non-finite component, takes no
    part, nor does a row without ``vec_id``. Missing components at the end of a
    shorter vector count as 0. Of rows that repeat a ``vec_id``, the one with the
    smallest vector counts. A query with fewer than ``count`` others gets them all.

    The vectors are written once under ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "nearest")

    def written(df: DataFrame, name: str) -> DataFrame:
        one_row_each(whole_numbers(df.select("vec_id", "embedding"), factor)).write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    found = visit_all(written(queries, "queries"), written(rows, "rows"),
                      "query_id long, vec_id long, score long", _search_block(count))
    return best(found, ["query_id"], count).select("query_id", "rank", "vec_id", "score")

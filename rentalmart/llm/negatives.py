"""Hard negatives: rows of another label that score nearly as high for an anchor as its positives do.

Scores are exact inner products of whole numbers, worked out by table lookups.
For every eight components of an anchor, a table holds the sums of all 256
subsets of them. A row's components are taken apart into binary digits; the same
digit of eight components makes a byte, which picks the sum of those anchor
components where the digit is set. Adding these sums, and doubling from digit to
digit, gives the inner product.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.vectors import as_matrix, best, one_row_each, same_width, visit_all, whole_numbers
from rentalmart.session import new_run_dir

FACTOR = 256
POSITIVES = 5
NEGATIVES = 3
LOWEST_PERCENT, HIGHEST_PERCENT = 50, 95
ROWS_AT_ONCE = 1024
_FIELDS = "anchor_id long, positive_id long, positive_score long"


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of all subsets of each eight components: shape (groups of eight, 256, anchors).

    Bit i of a subset's number stands for component i of the group. The number of components is a multiple of 8.
    """
    parts = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(parts), 256, len(anchors)), anchors.dtype)
    for i in range(8):
        sums[:, 1 << i:2 << i] = sums[:, :1 << i] + parts[:, i:i + 1]
    return sums


def digit_bytes(rows: np.ndarray) -> np.ndarray:
    """Binary digits of the components, eight components to a byte: shape (digits, rows, groups of eight).

    The last digit is the sign's, which counts negative.
    """
    digits = 1 + max(int(rows.max(initial=0)), ~int(rows.min(initial=0))).bit_length()
    return np.stack([np.packbits(((rows >> i) & 1).astype(np.uint8), axis=1, bitorder="little") for i in range(digits)])


def table_scores(sums: np.ndarray, digits: np.ndarray) -> np.ndarray:
    """Inner products of all rows with all anchors, from ``digit_bytes`` and ``subset_sums``."""
    total = np.zeros((digits.shape[1], sums.shape[2]), sums.dtype)
    picked = np.empty_like(total)
    for i in reversed(range(len(digits))):
        total += total
        for group, own_sums in enumerate(sums):
            np.take(own_sums, digits[i, :, group], axis=0, out=picked, mode="clip")
            if i == len(digits) - 1:
                total -= picked
            else:
                total += picked
    return total


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner product of every row with every anchor: shape (anchors, rows)."""
    anchors, rows = same_width(anchors, rows)
    more = -anchors.shape[1] % 8
    anchors, rows = (np.pad(x, ((0, 0), (0, more))) for x in (anchors, rows))
    most = float(np.abs(anchors).sum(axis=1).max(initial=0)) * 4 * max(1.0, float(np.abs(rows).max(initial=0)))
    sums = subset_sums(anchors.astype(np.int32 if most < 2 ** 31 else np.int64))
    parts = [table_scores(sums, digit_bytes(rows[at:at + ROWS_AT_ONCE])) for at in range(0, len(rows), ROWS_AT_ONCE)]
    return np.concatenate([x.T for x in parts], axis=1)


def _columns(names: str, parts: list[tuple]) -> dict:
    """Columns of the given names from parts that each hold an array for every column."""
    names = [x.split()[0] for x in names.split(", ")]
    return dict(zip(names, map(np.concatenate, zip(*parts, strict=True)), strict=True)) if parts else {x: [] for x in names}


def _first(scores_: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores_) > count:
        near = np.flatnonzero(scores_ >= np.partition(scores_, -count)[-count])
        return near[np.lexsort((ids[near], -scores_[near]))][:count]
    return np.lexsort((ids, -scores_))


def _find_positives(count: int):
    def visit(anchors: pa.StructArray, rows: pa.StructArray) -> dict:
        asked, held = as_matrix(anchors.field("numbers")), as_matrix(rows.field("numbers"))
        asked_ids, ids = (x.field("vec_id").to_numpy() for x in (anchors, rows))
        asked_labels, labels = (x.field("label").to_numpy() for x in (anchors, rows))
        out = []
        for label in np.intersect1d(asked_labels, labels):
            own_anchors, own_rows = np.flatnonzero(asked_labels == label), np.flatnonzero(labels == label)
            for anchor, found in zip(asked_ids[own_anchors], scores(asked[own_anchors], held[own_rows]), strict=True):
                others = ids[own_rows] != anchor
                near, near_ids = found[others], ids[own_rows][others]
                first = _first(near, near_ids, count)
                out.append((np.full(len(first), anchor), near_ids[first], near[first].astype(np.int64)))
        return _columns(_FIELDS, out)

    return visit


def _find_negatives(count: int, lowest: int, highest: int):
    def visit(anchors: pa.StructArray, rows: pa.StructArray) -> dict:
        ids, labels = rows.field("vec_id").to_numpy(), rows.field("label").to_numpy()
        by_id = np.argsort(ids, kind="stable")
        ids, labels, held = ids[by_id], labels[by_id], as_matrix(rows.field("numbers"))[by_id]
        found_for, out = scores(as_matrix(anchors.field("numbers")), held), []
        asked = zip(*(anchors.field(x).to_pylist() for x in ("vec_id", "label", "positives")), found_for, strict=True)
        for anchor, label, positives, found in asked:
            other = np.flatnonzero(labels != label)
            order = other[np.argsort(-found[other], kind="stable")]
            rising = -found[order]
            for positive in positives:
                score = positive["score"]
                at = int(np.searchsorted(rising, -(highest * score // 100)))
                near = order[at:at + count]
                near = near[100 * found[near].astype(np.int64) >= lowest * score]
                n = len(near)
                out.append((np.full(n, anchor), np.full(n, positive["id"]), np.full(n, score), ids[near],
                            found[near].astype(np.int64)))
        return _columns(f"{_FIELDS}, negative_id long, negative_score long", out)

    return visit


def with_positives(anchors: DataFrame, found: DataFrame) -> DataFrame:
    """The anchors that have positives, with an array of these; ``found`` has a row for each positive."""
    by_anchor = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives"))
    # Vectors take far more memory than their files suggest, so none are broadcast.
    return anchors.hint("merge").join(by_anchor, "vec_id")


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   lowest: int = LOWEST_PERCENT, highest: int = HIGHEST_PERCENT, factor: int = FACTOR) -> DataFrame:
    """The hardest allowed negatives for each anchor and each of its positives.

    Both tables have ``vec_id``, ``embedding`` and a whole-number ``label``;
    other columns are ignored. Each component x becomes floor(``factor`` * x), and
    a row's score is the inner product with the anchor, which must fit in a long.
    Higher scores come first, ties by smaller ``vec_id``. An anchor's positives are
    its first ``positives`` other rows of the same label. A negative has another
    label and ``lowest`` to ``highest`` hundredths of the positive's score; the
    first ``negatives`` are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score``, ``negative_score``.

    Rows with a null label, ``vec_id`` or vector, or with a null or non-finite
    component, take no part. Missing components at the end of a shorter vector
    count as 0. Of rows that repeat a ``vec_id``, the one with the smallest label
    and vector counts. An anchor without positives, and a positive without
    negatives, give no row.

    The vectors and the positives are written under ``spark.checkpoint.dir``.
    """
    spark = rows.sparkSession
    folder = new_run_dir(spark, "negatives")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def clean(df: DataFrame) -> DataFrame:
        labelled = df.filter("label is not null").select("vec_id", F.col("label").cast("long").alias("label"), "embedding")
        return one_row_each(whole_numbers(labelled, factor))

    asked, others = written(clean(anchors), "anchors"), written(clean(rows), "rows")
    same_label = visit_all(asked, others, _FIELDS, _find_positives(positives))
    first = best(same_label, ["anchor_id"], positives, "positive_score", "positive_id")
    known = written(with_positives(asked, first), "positives")
    found = visit_all(known, others,
                      f"{_FIELDS}, negative_id long, negative_score long", _find_negatives(negatives, lowest, highest))
    return best(found, ["anchor_id", "positive_id"], negatives, "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

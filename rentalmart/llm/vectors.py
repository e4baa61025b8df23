"""Whole-number vectors in blocks, and pairing of a query set's blocks with all others.

Comparing a set of queries with every row takes one visit of each block of
queries to each block of rows. Both kinds of block have a bounded size, so a
visit fits into a task whatever the size of the tables.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BLOCK = 4096
QUERIES_PER_BLOCK = 256
MOST_TASKS = 20_000


def whole_numbers(rows: DataFrame, factor: int) -> DataFrame:
    """``rows`` with each component x of ``embedding`` as floor(factor * x), in ``numbers``.

    Rows whose ``vec_id`` or vector is null, or whose vector holds a null or
    non-finite component, are left out.
    """
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * factor))
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    return (rows.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)
            .withColumn("numbers", scaled).drop("embedding"))


def one_row_each(rows: DataFrame) -> DataFrame:
    """One row of each ``vec_id``, with the smallest values where rows differ."""
    others = [name for name in rows.columns if name != "vec_id"]
    return rows.groupBy("vec_id").agg(F.min(F.struct(others)).alias("_row")).select("vec_id", "_row.*")


def _in_blocks(rows: DataFrame, blocks: int) -> DataFrame:
    """Deal rows out to so many blocks: columns ``block``, from 0 on, and ``rows``, their array."""
    return (rows.groupBy(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
            .agg(F.collect_list(F.struct(rows.columns)).alias("rows")))


def visit_all(queries: DataFrame, rows: DataFrame, schema: str,
              visit: Callable[[pa.StructArray, pa.StructArray], dict]) -> DataFrame:
    """Call ``visit(queries, rows)`` for every block of ``queries`` with every block of ``rows``.

    Both tables have unique ``vec_id`` and should be written ones, as they are read twice. ``visit`` gets
    the rows of either block, with all their columns, and returns columns.
    """
    asked, held = (max(1, -(-table.count() // size)) for table, size in ((queries, QUERIES_PER_BLOCK), (rows, ROWS_PER_BLOCK)))
    to = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(held - 1).cast("long"))).alias("block")
    sent = _in_blocks(queries, asked).select(to, F.col("rows").alias("queries")).repartition(min(held, MOST_TASKS), "block")
    # Each block of queries is there once for every block of rows, far more than the size of the table suggests.
    pairs = sent.hint("merge").join(_in_blocks(rows, held), "block")
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, rows = batch.column("queries"), batch.column("rows")
            for i in range(batch.num_rows):
                yield pa.RecordBatch.from_pydict(visit(asked[i].values, rows[i].values), schema=target)

    return pairs.select("queries", "rows").mapInArrow(run, schema)


def as_matrix(numbers: pa.ListArray) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    lengths = np.diff(numbers.offsets.to_numpy())
    values = numbers.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=0))
    if len(lengths) and lengths.min() == width:
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def same_width(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both matrices with as many columns as the wider one, the new ones being zeros."""
    width = max(one.shape[1], other.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) if x.shape[1] < width else x for x in (one, other))


def best(found: DataFrame, per: list[str], count: int, score: str = "score", tie: str = "vec_id") -> DataFrame:
    """The first ``count`` rows of each group by falling score, ties by smaller id, with their ``rank`` from 1."""
    order: list[Column] = [F.desc(score), F.asc(tie)]
    return found.withColumn("rank", F.row_number().over(Window.partitionBy(*per).orderBy(*order))).filter(
        F.col("rank") <= count)

"""Dense surrogate keys and order-preserving ranks, computed without a global sort.

Both helpers avoid a single-partition window: rows are spread over buckets,
numbered inside each bucket, and shifted by the running count of the buckets
before them. The per-bucket counts are tiny (one row per bucket), so only that
table is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentalmart.session import ROWS_PER_TASK, key_buckets, tasks_for

_BUCKET = "_key_bucket"
_ROW = "_key_row"
_OFFSET = "_key_offset"


def _offsets(numbered: DataFrame) -> DataFrame:
    """Running count of rows in all lower buckets, one row per bucket."""
    counts = numbered.groupBy(_BUCKET).agg(F.max(_ROW).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))


def assign_keys(df: DataFrame, key: str, order_by: Sequence[str | Column],
                start: int | Column = 1, buckets: int | None = None,
                stage: str | None = None, distinct_on: Sequence[str] | None = None,
                rows: int | None = None) -> DataFrame:
    """Add ``key`` holding 1..n (or start..start+n-1), each value once.

    Rows are hashed into ``buckets`` groups on ``order_by`` and numbered inside
    each group in ``order_by`` order, so the result depends only on the row
    values: running the job twice gives the same keys. ``order_by`` should be a
    total order of the rows (a unique key); rows equal in it are numbered in any
    order. Hash buckets are evenly filled whatever the key distribution, so no
    task receives more than its share. The key goes in front of the columns.

    The numbered rows are needed twice, for the per-bucket counts and for the
    keys. With ``stage`` (a folder in shared storage) they are written there
    once and both uses scan the written table, so an expensive ``df`` (a chain
    of joins, say) is computed once instead of twice; the caller owns the
    folder.

    With ``distinct_on`` (columns among ``order_by``), rows repeating those
    columns are kept once, in the same shuffle that buckets the rows: rows are
    partitioned on their bucket, which also clusters them on ``distinct_on``,
    so dropping the repeats and numbering need one exchange between them.
    ``rows``, about how many ``df`` has, sets the number of tasks for this, so
    that a task gets no more rows as the table grows.
    """
    n = buckets or key_buckets(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    # coalesce makes the bucket non-nullable, so no null filter is inferred on
    # one branch only and both branches share the same numbered exchange.
    bucket = F.coalesce(F.pmod(F.xxhash64(*cols), F.lit(n)), F.lit(0))
    framed = df.withColumn(_BUCKET, bucket)
    if distinct_on:
        tasks = [] if rows is None else [tasks_for(df.sparkSession, rows, ROWS_PER_TASK)]
        framed = framed.repartition(*tasks, _BUCKET).dropDuplicates([_BUCKET, *distinct_on])
    numbered = framed.withColumn(
        _ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(*cols))
    )
    if stage is not None:
        numbered.write.parquet(stage)
        numbered = df.sparkSession.read.parquet(stage)
    first = start if isinstance(start, Column) else F.lit(start)
    keyed = numbered.join(F.broadcast(_offsets(numbered)), _BUCKET)
    new_key = (first + F.col(_OFFSET) + F.col(_ROW) - 1).cast("long").alias(key)
    return keyed.select(new_key, *[F.col(c) for c in df.columns])


def rank_by_id(df: DataFrame, id_col: str, rank: str, block: int = 1 << 16) -> DataFrame:
    """Add ``rank`` = 1-based position of each row in ascending ``id_col`` order.

    ``id_col`` must be a unique, non-negative integer. Ids are cut into blocks
    of ``block`` consecutive values; each block is numbered on its own (a block
    holds at most ``block`` rows however skewed the data) and shifted by the
    rows of the lower blocks.
    """
    block_of = F.coalesce(F.floor(F.col(id_col) / F.lit(block)), F.lit(-1))
    numbered = df.withColumn(_BUCKET, block_of).withColumn(
        _ROW, F.row_number().over(Window.partitionBy(_BUCKET).orderBy(id_col))
    )
    keyed = numbered.join(_offsets(numbered), _BUCKET)
    return keyed.select(*[F.col(c) for c in df.columns],
                        (F.col(_OFFSET) + F.col(_ROW)).cast("long").alias(rank))

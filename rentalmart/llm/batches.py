"""Run a Python function over the rows of a table, a few hundred rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_ROWS = 256


def map_slices(df: DataFrame, schema: str, make: Callable[[], Callable[[dict[str, list]], dict]]) -> DataFrame:
    """Apply a function to slices of ``df`` given and returned as columns.

    ``make()`` is called once per task, on the executor, and returns the
    function. Slices are short, so that long texts and what is made of them
    never fill a worker's memory.
    """
    target = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                columns = work(batch.slice(at, SLICE_ROWS).to_pydict())
                yield pa.RecordBatch.from_pydict(columns, schema=target)

    return df.mapInArrow(run, schema)

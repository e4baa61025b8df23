"""Reading the source exports under their declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from rentalmart.sources.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with the declared schema of ``name``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")


class Sources:
    """The source tables of one export folder, read lazily under declared schemas.

    Tables are exposed as attributes (``src.rental``, ``src.patron`` ...). The
    ``*_distinct`` views drop rows that were delivered twice: the export may
    repeat a rental or a request row exactly, and a bridge row may repeat.
    A table can be replaced, e.g. by a mirrored or streamed version, with
    :meth:`replace`.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.folder = folder
        self._tables: dict[str, DataFrame] = dict(tables or {})

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.folder is None:
                raise KeyError(f"no table {name!r}")
            self._tables[name] = read_table(self.spark, self.folder, name)
        return self._tables[name]

    def replace(self, **tables: DataFrame) -> "Sources":
        merged = dict(self._tables)
        merged.update(tables)
        out = Sources(self.spark, self.folder, merged)
        return out

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SOURCE_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)

    @property
    def rental_distinct(self) -> DataFrame:
        """One row per rental_id: repeated deliveries are exact copies."""
        return self.table("rental").dropDuplicates(["rental_id"])

    @property
    def film_actor_distinct(self) -> DataFrame:
        """One cast row per (film_id, actor_id)."""
        return self.table("film_actor").select("film_id", "actor_id").dropDuplicates()

    @property
    def desk_request_distinct(self) -> DataFrame:
        """One row per request_id: repeated deliveries are exact copies."""
        return self.table("desk_request").dropDuplicates(["request_id"])

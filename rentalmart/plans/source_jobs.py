"""Source loading and mirroring jobs over a folder of exports: (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalmart.session import new_run_dir
from rentalmart.sources.load import load_sources as load
from rentalmart.sources.mirror import DEFAULT_TABLES, Mirror
from rentalmart.sources.tables import Sources


def load_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Load every source table under its declared schema; counts of read, repeated, bad and kept rows."""
    return load(Sources(spark, folder), new_run_dir(spark, "load_sources"))


def mirror_tables(spark: SparkSession, folder: str, tables=DEFAULT_TABLES) -> DataFrame:
    """Snapshot the published tables into a new mirror; one row per table with its row count."""
    mirror = Mirror(spark, new_run_dir(spark, "mirror"))
    return mirror.add(Sources(spark, folder), tables).select("table_name", "row_count")

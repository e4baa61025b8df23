"""Versioned, all-or-nothing publishing of the mart.

Parquet folders support no transactions, and overwriting a folder that is being
read fails. Each refresh therefore writes the five tables into a new version
folder, checks them there, and only then writes a small marker naming the
version. Readers take the newest marked version, so they see either the old
mart or the new one, never a mix of old dimensions and new facts. A refresh
that fails leaves no marker, and the previous version stays the current one.

Layout under the mart root::

    versions/<version>/<table>/   the tables of one refresh
    published/<version>/          marker: one row per table with its row count
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentalmart.operators.incremental import incremental_dimensions, incremental_facts
from rentalmart.operators.mart import (DIM_STAGE, FACT_STAGE, Mart, build_mart_staged, fact_by_actor,
                                       write_dimensions)
from rentalmart.operators.quality import violations
from rentalmart.sources.schemas import FACT_FILE_SCHEMA, MART_SCHEMAS, MART_TABLES, NOT_NULL_TO_PUBLISH
from rentalmart.session import remove_own_folder
from rentalmart.sources.tables import Sources

NAMED_ROOT = "spark.rentalmart.namedRoot"  # session setting: root of the mart whose tables have names in SQL


class MartValidationError(RuntimeError):
    """The new version broke a declared constraint and was not published."""


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class MartStore:
    """The published versions of a mart under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, version: str, table: str) -> str:
        return f"{self.root}/versions/{version}/{table}"

    def current_version(self) -> str | None:
        """Newest version with a marker, or None when nothing was published."""
        try:
            markers = (self.spark.read.schema("version string, table_name string, row_count bigint")
                       .option("recursiveFileLookup", "true").json(f"{self.root}/published"))
            row = markers.agg(F.max("version")).first()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise
        return row[0] if row else None

    def read(self, version: str | None = None) -> Mart:
        """The mart of ``version`` (default: the current one)."""
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no published mart under {self.root}")
        tables = {t: self.spark.read.schema(MART_SCHEMAS[t]).parquet(self.version_path(version, t))
                  for t in MART_TABLES}
        return Mart(**tables)

    def name_views(self, version: str | None = None) -> list[str]:
        """Name the mart tables and ``fact_by_actor`` for SQL, all of one version (default: the current one).

        The names belong to the Spark session. They move to every version that
        the session then publishes under this root.
        """
        mart = self.read(version)
        views = mart.tables() | {"fact_by_actor": fact_by_actor(mart.fact_rental, mart.dim_film)}
        for name, rows in views.items():
            rows.createOrReplaceTempView(name)
        self.spark.conf.set(NAMED_ROOT, self.root)
        return list(views)

    def counts(self, version: str | None = None) -> DataFrame:
        """(table_name, row_count) recorded when ``version`` was published."""
        version = version or self.current_version()
        return (self.spark.read.schema("version string, table_name string, row_count bigint")
                .json(f"{self.root}/published/{version}").select("table_name", "row_count"))

    def publish(self, mart: Mart) -> str:
        """Write, check and publish ``mart``; return the new version.

        Raises :class:`MartValidationError` without publishing when a
        declared constraint fails on the written tables (but a film may lack its cast text), and ``ValueError`` when
        the facts don't say which rental and category each comes from.
        """
        if not set(FACT_FILE_SCHEMA.fieldNames()) <= set(mart.fact_rental.columns):
            raise ValueError("the fact table to publish needs its rental_id and category_id columns")
        version = new_version()
        for table, df in mart.tables().items():
            df.to(FACT_FILE_SCHEMA if table == "fact_rental" else MART_SCHEMAS[table]).write.parquet(self.version_path(version, table))
        return self._check_and_mark(version)

    def refresh(self, src: Sources) -> str:
        """Rebuild the whole mart from ``src`` and publish it; return the new version.

        The dimensions are written first and the facts are built against the
        written dimensions, so each key is computed once.
        """
        version = new_version()
        mart = build_mart_staged(src, f"{self.root}/versions/{version}", traced=True)
        mart.fact_rental.to(FACT_FILE_SCHEMA).write.parquet(self.version_path(version, "fact_rental"))
        remove_own_folder(self.spark, self.version_path(version, FACT_STAGE))
        return self._check_and_mark(version)

    def refresh_incremental(self, src: Sources) -> str:
        """Publish a new version from ``src`` keeping the keys of the current version.

        Dimension rows whose natural key is in the current version keep their
        key, new ones get keys above its maximum, vanished ones are dropped;
        facts already published keep their ``fact_key`` (see
        :mod:`rentalmart.operators.incremental`). With nothing published yet
        this is a full :meth:`refresh`. A run that fails leaves the current
        version in place.
        """
        previous = self.current_version()
        if previous is None:
            return self.refresh(src)
        old = self.read(previous)
        old_facts = self.spark.read.parquet(self.version_path(previous, "fact_rental"))
        version = new_version()
        dim_stage = self.version_path(version, DIM_STAGE)
        dims = write_dimensions(incremental_dimensions(src, old, stage=dim_stage),
                                f"{self.root}/versions/{version}")
        remove_own_folder(self.spark, dim_stage)
        stage = self.version_path(version, FACT_STAGE)
        facts = incremental_facts(src, dims, old_facts, stage=stage)
        facts.to(FACT_FILE_SCHEMA).write.parquet(self.version_path(version, "fact_rental"))
        remove_own_folder(self.spark, stage)
        return self._check_and_mark(version)

    def _check_and_mark(self, version: str) -> str:
        written = self.read(version)
        broken = violations(written.tables(), NOT_NULL_TO_PUBLISH).limit(20).collect()
        if broken:
            detail = "; ".join(f"{r.check} {r.table_name}.{r.detail}: {r.rows}" for r in broken)
            raise MartValidationError(f"version {version} not published: {detail}")
        counts = [written.tables()[t].agg(F.count(F.lit(1)).alias("row_count"))
                  .select(F.lit(version).alias("version"), F.lit(t).alias("table_name"), "row_count")
                  for t in MART_TABLES]
        marker = counts[0]
        for c in counts[1:]:
            marker = marker.unionByName(c)
        marker.coalesce(1).write.json(f"{self.root}/published/{version}")
        if self.spark.conf.get(NAMED_ROOT, None) == self.root:
            self.name_views(version)
        return version

"""Tables that a job writes for itself and deletes before it ends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentalmart.session import new_run_dir, remove_own_folder


class WorkFolder:
    """A new folder under ``spark.checkpoint.dir`` for one run of a job, deleted on leaving the ``with`` block.

    Nothing that is read from it may be used after that; see ``keep`` for results.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name
        self.path = new_run_dir(spark, f"{name}-work")

    def __enter__(self) -> WorkFolder:
        return self

    def __exit__(self, *failure) -> None:
        remove_own_folder(self.spark, self.path)

    def write(self, df: DataFrame, table: str) -> DataFrame:
        """Write a table that later steps of the job read."""
        df.write.parquet(f"{self.path}/{table}")
        return self.spark.read.parquet(f"{self.path}/{table}")

    def drop(self, *tables: str) -> None:
        """Delete tables that no further step reads."""
        for table in tables:
            remove_own_folder(self.spark, f"{self.path}/{table}")

    def keep(self, df: DataFrame) -> DataFrame:
        """Write the job's result to a folder of its own, which stays."""
        path = new_run_dir(self.spark, self.name)
        df.write.parquet(path)
        return self.spark.read.parquet(path)

"""Versioned index snapshots with commit records.

Parquet files cannot be updated in place and a job may not overwrite what it
reads, so every change to the index writes a complete new snapshot folder
``<root>/v=<n>/``.  Only after that write has finished does the job add the
commit record ``<root>/_commits/v=<n>/``; readers take the highest committed
version.  A run that fails half-way therefore leaves the previous snapshot
visible, and re-running a version rewrites only its own folder (idempotent
replays of a stream micro-batch).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def committed_versions(self) -> DataFrame:
        try:
            return self.spark.read.schema("version bigint, rows bigint").json(self._commits_path())
        except AnalysisException:
            return self.spark.createDataFrame([], "version bigint, rows bigint")

    def current_version(self) -> int | None:
        row = self.committed_versions().agg(F.max("version").alias("v")).first()
        return None if row is None or row["v"] is None else int(row["v"])

    def snapshot_path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def write(self, df: DataFrame, version: int, partition_by: list[str] | None = None,
              commit: bool = True) -> int:
        """Write ``df`` as snapshot ``version``; commit it when asked. Returns the row count."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.snapshot_path(version))
        rows = self.spark.read.parquet(self.snapshot_path(version)).count()
        if commit:
            self.commit(version, rows)
        return rows

    def write_beside(self, df: DataFrame, version: int, name: str) -> str:
        """Write a side table of run ``version`` (failures, counts) under ``<root>/<name>/v=<n>``."""
        path = f"{self.root}/{name}/v={version}"
        df.write.mode("overwrite").parquet(path)
        return path

    def commit(self, version: int, rows: int) -> None:
        """Make ``version`` visible: the record is written after the data is complete."""
        (self.spark.createDataFrame([(version, rows)], "version bigint, rows bigint")
         .coalesce(1).write.mode("overwrite").json(f"{self._commits_path()}/v={version}"))

    def read(self, version: int | None = None) -> DataFrame | None:
        """The committed snapshot (latest by default); None when nothing is committed."""
        v = self.current_version() if version is None else version
        if v is None:
            return None
        return self.spark.read.parquet(self.snapshot_path(v))

    def next_version(self) -> int:
        v = self.current_version()
        return 0 if v is None else v + 1

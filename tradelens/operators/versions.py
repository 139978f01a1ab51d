"""Merging landed batches into a persisted current table, idempotently.

Landed rows can be revised (a later landing of the same key with a new value) and can
arrive twice.  A versioned table keeps two Parquet datasets under one folder:

* ``versions``: every distinct landed row, appended to and never rewritten.  A batch
  appends only the rows not already present (a null-safe anti-join), so applying a
  batch again adds nothing.
* ``current``: one row per key, derived from ``versions`` by a caller-supplied
  reduction.  Only the partitions a batch touches are recomputed and replaced.

Because ``current`` is a function of the set of distinct rows, applying batches in any
order, or again after a failure at any point, gives the same table.  No step reads and
overwrites the same files, so a lost executor or a rerun never sees half a table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from tradelens.operators.lookup import fits_in_broadcast, rows_with_keys
from tradelens.session import shuffle_cleanup

# A batch with at most this many distinct rows is broadcast when matched against the
# rows already stored, so the stored rows are scanned but never shuffled.
BATCH_BROADCAST_ROWS = 1_000_000


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet dataset at ``path`` on any file system; no rows if nothing is there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class VersionedTable:
    """Distinct landed rows and the current table derived from them.

    ``schema`` has the landed columns, which together make a row distinct; ``partition`` is the
    landed column both datasets are partitioned by (or None for a small table);
    ``reduce`` turns a DataFrame of distinct rows into current rows, and must keep
    ``current_partition`` (the partition column under its current name).
    """

    spark: SparkSession
    root: str
    schema: StructType
    reduce: Callable[[DataFrame], DataFrame]
    partition: str | None = None
    current_partition: str | None = None
    batch_broadcast_rows: int = BATCH_BROADCAST_ROWS

    @property
    def columns(self) -> list[str]:
        return self.schema.names

    @property
    def versions_path(self) -> str:
        return f"{self.root}/versions"

    @property
    def current_path(self) -> str:
        return f"{self.root}/current"

    def versions(self) -> DataFrame:
        return read_if_present(self.spark, self.versions_path, self.schema).select(*self.columns)

    def current(self) -> DataFrame:
        empty = self.reduce(self.spark.createDataFrame([], self.schema))
        return read_if_present(self.spark, self.current_path, empty.schema)

    def merge(self, batch: DataFrame) -> None:
        """Apply one landed batch: append its new distinct rows, then refresh the current
        rows of the partitions it touches.  An empty batch changes nothing."""
        if batch.isEmpty():
            return
        rows = batch.select(*self.columns).dropDuplicates()
        if self.versions().isEmpty():
            # All rows of a first load are new and every stored partition is its own, so it
            # needs its rows only once.  As in later merges, rows without a partition value
            # have no current row.
            self._append(rows)
            stored = self.versions()
            self._refresh(stored if self.partition is None else stored.dropna(subset=[self.partition]))
            return
        # Kept while the merge reads it several times; a lost part is computed again.
        rows.persist()
        try:
            self._append(self._unseen(rows, self._touched(self.versions(), rows)))
            self._refresh(self._touched(self.versions(), rows))
        finally:
            rows.unpersist()

    def _append(self, unseen: DataFrame) -> None:
        writer = unseen.write
        if self.partition is not None:
            # Rebalance by partition value so each value is written as a few well-sized
            # files (AQE splits a hot value and merges small ones), not one per task.
            writer = unseen.hint("rebalance", self.partition).write.partitionBy(self.partition)
        # A streamed batch has a session of its own.
        with shuffle_cleanup(unseen.sparkSession):
            writer.mode("append").parquet(self.versions_path)

    def _touched(self, stored: DataFrame, rows: DataFrame) -> DataFrame:
        """Stored rows in the partitions that ``rows`` have."""
        if self.partition is None:
            return stored
        return rows_with_keys(stored, self.partition, rows.select(self.partition).distinct())

    def _unseen(self, rows: DataFrame, existing: DataFrame) -> DataFrame:
        """Batch rows not already stored, matched null-safely on every column.

        A batch proven small is broadcast: the stored rows are scanned once and only
        those equal to a batch row are kept (a semi-join building on the batch), and the
        batch is then anti-joined with that small set.  A large batch falls back to a
        shuffled anti-join.  Where nothing is stored yet, every row is new and nothing is joined.
        """
        if existing.isEmpty():
            return rows

        def same(left: DataFrame, right: DataFrame):
            cond = None
            for c in self.columns:
                part = left[c].eqNullSafe(right[c])
                cond = part if cond is None else cond & part
            return cond

        if fits_in_broadcast(rows, self.batch_broadcast_rows):
            small = F.broadcast(rows)
            seen = existing.join(small, same(existing, small), "left_semi")
            return rows.join(F.broadcast(seen), same(rows, seen), "left_anti")
        return rows.join(existing, same(rows, existing), "left_anti")

    def _refresh(self, stored: DataFrame) -> None:
        """Replace the current rows of the partitions in ``stored``, which holds them whole."""
        current = self.reduce(stored)
        with shuffle_cleanup(current.sparkSession):
            if self.current_partition is None:
                # A small unpartitioned table is rewritten whole from the versions.
                current.write.mode("overwrite").parquet(self.current_path)
                return
            (current.hint("rebalance", self.current_partition)
                    .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                    .partitionBy(self.current_partition).parquet(self.current_path))

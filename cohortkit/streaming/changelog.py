"""A keyed table kept as an append-only change log with periodic snapshots.

A streaming aggregation in update mode emits, per micro-batch, the full current value of every key
that changed. Appending those rows tagged with the batch id, and reading the table as the row of the
highest batch id per key, gives an upsert that is idempotent: a batch replayed after a failure
appends the same values again, and the read still yields them once. Nothing is rewritten or
deleted, so a crash mid-write cannot damage rows that were already committed.

Layout under ``path``:

* ``changes/_epoch=<e>/...`` - appended rows; the epoch is ``batch // epoch_batches``.
* ``snapshots/v=<b>-<id>/...`` - the whole table as of batch ``b`` (each row keeps its batch id).
* ``manifest/`` - one small row per finished snapshot: its batch and folder.

A read takes the latest snapshot in the manifest plus the changes of later batches; the epoch
folders of earlier batches are pruned from the scan, so reads stay proportional to the table and
the changes since the last snapshot, not to the whole history. A snapshot is listed in the manifest
only after it is completely written, so readers never see a partial one.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "_batch"
EPOCH_COL = "_epoch"
MANIFEST_SCHEMA = "through_batch long, folder string"


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        return spark.createDataFrame([], schema)


class KeyedChangelog:
    """Rows keyed by ``keys`` with value columns, stored under ``path``.

    ``schema`` is the DDL of the key and value columns. ``partition_by`` (a subset of the keys)
    lays changes and snapshots out in folders, so reads of some partitions open only those.
    """

    def __init__(self, path: str, keys: Sequence[str], schema: str, partition_by: Sequence[str] = (),
                 epoch_batches: int = 100):
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)
        self.partition_by = list(partition_by)
        self.epoch_batches = epoch_batches
        self.values = [f.name for f in self.schema.fields if f.name not in self.keys]

    @property
    def _cols(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _write(self, rows: DataFrame, path: str, folders: list[str]) -> None:
        if self.partition_by:
            # Cluster rows by the key columns of the layout first, so each folder gets one file per
            # write rather than one per shuffle partition.
            rows = rows.repartition(*self.partition_by)
        writer = rows.write.mode("append")
        if folders:
            writer = writer.partitionBy(*folders)
        writer.parquet(path)

    def append(self, rows: DataFrame, batch_id: int) -> None:
        out = (rows.select(*self._cols)
               .withColumn(BATCH_COL, F.lit(batch_id).cast("long"))
               .withColumn(EPOCH_COL, F.lit(batch_id // self.epoch_batches).cast("long")))
        self._write(out, f"{self.path}/changes", [EPOCH_COL, *self.partition_by])

    def _latest_snapshot(self, spark: SparkSession):
        manifest = _read(spark, f"{self.path}/manifest", StructType.fromDDL(MANIFEST_SCHEMA))
        return manifest.orderBy(F.desc("through_batch"), F.asc("folder")).limit(1).first()

    def log(self, spark: SparkSession) -> DataFrame:
        """Rows that can still hold a key's latest value: the latest snapshot and later changes."""
        with_batch = StructType(self.schema.fields + [StructField(BATCH_COL, LongType())])
        with_epoch = StructType(with_batch.fields + [StructField(EPOCH_COL, LongType())])
        changes = _read(spark, f"{self.path}/changes", with_epoch)
        snap = self._latest_snapshot(spark)
        if snap is None:
            return changes.select(*self._cols, BATCH_COL)
        since = snap["through_batch"]
        later = changes.where((F.col(EPOCH_COL) >= since // self.epoch_batches) & (F.col(BATCH_COL) > since))
        base = _read(spark, snap["folder"], with_batch)
        return base.select(*self._cols, BATCH_COL).unionByName(later.select(*self._cols, BATCH_COL))

    def _latest(self, spark: SparkSession) -> DataFrame:
        latest = (self.log(spark).groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*self.values, BATCH_COL), F.col(BATCH_COL)).alias("_v")))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in [*self.values, BATCH_COL]])

    def current(self, spark: SparkSession) -> DataFrame:
        """One row per key: the values of its latest batch."""
        return self._latest(spark).select(*self._cols)

    def compact(self, spark: SparkSession, through_batch: int) -> None:
        """Write the table as of ``through_batch`` as a snapshot and list it in the manifest."""
        folder = f"{self.path}/snapshots/v={through_batch}-{uuid.uuid4().hex[:12]}"
        latest = self._latest(spark).where(F.col(BATCH_COL) <= through_batch)
        self._write(latest, folder, self.partition_by)
        entry = spark.createDataFrame([(through_batch, folder)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{self.path}/manifest")

    def append_and_compact(self, rows: DataFrame, batch_id: int, every: int) -> None:
        """:meth:`append`, then a snapshot every ``every`` batches (0 never)."""
        self.append(rows, batch_id)
        if every and batch_id > 0 and batch_id % every == 0:
            self.compact(rows.sparkSession, batch_id)

"""An append-only Parquet table that takes whole load batches exactly once.

Plain Parquet has no transactions, so the table keeps its own commit record:

* data is partitioned by load date and then by batch, so every batch owns its
  folders;
* a batch is written with *dynamic* partition overwrite, which replaces exactly
  the folders of the batches being written - a retry after a crash replaces a
  partly written batch instead of adding to it;
* after the data is in place, one small row per batch is appended to
  ``_batches`` (hidden from Parquet readers by its leading underscore);
* readers keep only committed batches, so a partly written batch is never
  visible, and writers skip batches that are already committed.

The commit record also holds the table's schema, so an append whose columns
or types differ is refused before anything is written. One writer per table
is assumed.

Small files can be rewritten into fewer (:meth:`BatchTable.compact`) and columns
added or widened (:meth:`BatchTable.change_schema`). Both take effect through one
row of the commit record with the next version number, so whoever reads meanwhile,
or after a crash, sees the table either before or after.
"""

from __future__ import annotations

import uuid

import datetime as dt
import json
import re
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException

from loadgate.sources.erasure import erase_from_folder
from loadgate.sources.metrics import observed
from loadgate.sources.missing import is_missing

COMMITS = "_batches"
COMMIT_SCHEMA = "batch_id string, rows bigint, schema_json string, committed_at timestamp, version int, folder string"

#: Types that a column may change to, since files written before still read as the new type.
WIDER = {"tinyint": ("smallint", "int", "bigint"), "smallint": ("int", "bigint"), "int": ("bigint", "double"),
         "float": ("double",)}


class SchemaMismatchError(ValueError):
    """An append's columns or types differ from the table's."""


def _schema_key(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


class Version(NamedTuple):
    """A table's schema, and the folder of its rows since they were last rewritten (None before)."""

    number: int
    folder: str | None
    schema: StructType


class BatchTable:
    """A folder of Parquet data appended one batch at a time."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch_column: str = "batch_id",
        partition_by: Sequence[str] = ("part_date", "batch_id"),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.batch_column = batch_column
        self.partition_by = list(partition_by)

    @property
    def commits_path(self) -> str:
        return f"{self.path}/{COMMITS}"

    def _stored(self, path: str, schema: StructType | str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return None

    def _stored_commits(self) -> DataFrame | None:
        return self._stored(self.commits_path, COMMIT_SCHEMA)

    def _version(self) -> Version | None:
        """The newest version (None before the first commit)."""
        stored = self._stored_commits()
        row = stored.orderBy(F.desc("version")).select("version", "folder", "schema_json").first() if stored is not None else None
        return row and Version(row["version"], row["folder"], StructType.fromJson(json.loads(row["schema_json"])))

    def _appended_path(self, version: Version) -> str:
        return f"{self.path}/{version.folder}/appended" if version.folder else self.path

    def commits(self) -> DataFrame:
        """One row per committed batch (empty before the first append)."""
        stored = self._stored_commits()
        return stored if stored is not None else self.spark.createDataFrame([], COMMIT_SCHEMA)

    def schema(self) -> StructType | None:
        """The table's schema (None before the first commit)."""
        version = self._version()
        return version and version.schema

    def without_committed(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose batch is not committed yet (all of them before
        the first commit, with no join)."""
        if self._stored_commits() is None:
            return df
        pending = df.join(self.committed_batches(), self.batch_column, "left_anti")
        return pending.select(*[F.col(f"`{n}`") for n in df.columns])

    def committed_batches(self) -> DataFrame:
        return (self.commits().where(F.col("batch_id").isNotNull())
                .select(F.col("batch_id").alias(self.batch_column)).distinct())

    def read(self) -> DataFrame:
        """Rows of committed batches only, columns in the table's order."""
        version = self._version()
        if version is None:
            raise LookupError(f"{self.path} has never been written")
        schema = version.schema
        columns = [F.col(f"`{n}`") for n in schema.names]
        data = self._stored(self._appended_path(version), schema)
        parts = [] if data is None else [data.join(self.committed_batches(), self.batch_column, "left_semi")]
        if version.folder:
            parts.append(self.spark.read.schema(schema).parquet(f"{self.path}/{version.folder}/compacted"))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.union, [part.select(*columns) for part in parts])

    def compact(self, fold: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Rewrite the committed rows into few files, partitioned by all but the last partition column.

        ``fold`` may drop rows that later ones replace; by default the rows stay as
        they are. The commit record stays, so committed batches are still skipped.
        Rows go to a new folder, which counts once it is complete. Earlier files
        are left for readers that are still at work; no later reader needs them.
        """
        version = self._version()
        if version is None:
            return
        rows, folder, by = self.read(), f"_data-{uuid.uuid4().hex}", self.partition_by[:-1]
        kept = (fold(rows) if fold else rows).select(*[F.col(f"`{n}`") for n in version.schema.names])
        kept.hint("rebalance", *by).write.partitionBy(*by).parquet(f"{self.path}/{folder}/compacted")
        self._record([(None, 0)], Version(version.number + 1, folder, version.schema))

    def change_schema(self, schema: StructType) -> None:
        """Take later appends with added or widened columns (see :data:`WIDER`); nothing stored is rewritten.

        Rows from before read as the new types, with NULL in added columns.
        """
        version = self._version()
        if version is None:
            raise LookupError(f"{self.path} has never been written")
        after = dict(_schema_key(schema))
        for name, before in _schema_key(version.schema):
            fixed = name in self.partition_by or after.get(name) not in WIDER.get(before, ())
            if after.get(name) != before and fixed:
                raise SchemaMismatchError(f"column {name} of {self.path} cannot change from {before} to {after.get(name)}")
        self._record([(None, 0)], Version(version.number + 1, version.folder, schema))

    def erase(self, requested: DataFrame, key: str) -> None:
        """Remove the rows of requested keys from all files, those of earlier versions and unfinished appends included.

        The commit record stays, so erased batches are not loaded again.
        """
        schema = self.schema()
        folders = [r[0] for r in self.commits().select("folder").distinct().collect()]
        for folder in folders:
            parts = [(self.path, self.partition_by)] if folder is None else [
                (f"{self.path}/{folder}/appended", self.partition_by), (f"{self.path}/{folder}/compacted", self.partition_by[:-1])]
            for path, partition_by in parts:
                if self._stored(path, schema) is not None:
                    erase_from_folder(self.spark, path, requested, key, partition_by, schema)

    def check_schema(self, df: DataFrame) -> Version:
        """The version that ``df`` may be appended to; raises if its columns or types differ."""
        version = self._version() or Version(0, None, df.schema)
        if _schema_key(version.schema) != _schema_key(df.schema):
            raise SchemaMismatchError(
                f"append to {self.path} refused: columns {_schema_key(df.schema)} "
                f"differ from the table's {_schema_key(version.schema)}"
            )
        return version

    def append(self, df: DataFrame, now: dt.datetime | None = None) -> dict[str, int]:
        """Append every batch of ``df`` that is not yet committed and return the
        rows written per batch. Committed batches are skipped, so a retry adds
        nothing; a batch left half-written by a crash is replaced.

        The batch ids are observed while the data is written (one pass), and the
        rows of a single batch with them. The row counts of several batches are
        then read from the new partition folders alone; that lists all folders of
        the table, which a load of many single batches could not afford.
        """
        version = self.check_schema(df)
        path = self._appended_path(version)
        pending = self.without_committed(df)
        seen = Observation(f"loadgate_batches_{uuid.uuid4().hex}")
        (
            # observed where rows are written, as a repeated shuffle task would count its rows twice
            pending.hint("rebalance", *self.partition_by)
            .observe(seen, F.collect_set(F.col(self.batch_column).cast("string")).alias("ids"),
                     F.count(self.batch_column).alias("rows"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(path)
        )
        ids = list(observed(seen, "ids", []))
        if not ids:
            if self.schema() is None:
                # nothing to write yet, but record the schema so the empty
                # table reads back with its real columns
                self._record([(None, 0)], version, now)
            return {}
        if len(ids) == 1:
            per_batch = {ids[0]: int(observed(seen, "rows", 0))}
        else:
            written = (
                self.spark.read.schema(df.schema).parquet(path)
                .where(F.col(self.batch_column).cast("string").isin(ids))
                .groupBy(F.col(self.batch_column).cast("string")).count().collect()
            )
            per_batch = {r[0]: r[1] for r in written}
        self._record([(b, per_batch.get(b, 0)) for b in sorted(ids)], version, now)
        return per_batch

    def append_grouped(self, batch_id: str, df: DataFrame) -> None:
        """Append ``df``, which lacks the batch column, as one batch, unless that is committed already.

        For rows that were just grouped, and so are spread evenly: they go straight
        to the batch's folder, without another shuffle or sort. The table must be
        partitioned by batch alone.
        """
        if self.partition_by != [self.batch_column] or not re.fullmatch(r"[\w-]+", batch_id):
            raise ValueError(f"batch {batch_id!r} has no folder of its own in {self.path}")
        version = self.check_schema(df.withColumn(self.batch_column, F.lit(batch_id)))
        if not self.committed_batches().where(F.col(self.batch_column) == batch_id).isEmpty():
            return
        seen = Observation(f"loadgate_batch_{uuid.uuid4().hex}")
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
            f"{self._appended_path(version)}/{self.batch_column}={batch_id}")
        self._record([(batch_id, int(observed(seen, "rows", 0)))], version)

    def _record(self, batches: list[tuple], version: Version, now: dt.datetime | None = None) -> None:
        stamp = now or dt.datetime.now(dt.timezone.utc)
        schema_json = json.dumps(version.schema.jsonValue())
        self.spark.createDataFrame(
            [(b, n, schema_json, stamp, version.number, version.folder) for b, n in batches], COMMIT_SCHEMA
        ).coalesce(1).write.mode("append").parquet(self.commits_path)

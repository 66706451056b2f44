"""Tables stored as append-only Parquet folders, so write cost is proportional to the size of the change.

Each write creates a new numbered folder and is committed once Spark adds the ``_SUCCESS`` marker, so an interrupted
write leaves the table unchanged. Readers merge the changes into the latest snapshot. Nothing is deleted, so existing
DataFrames stay valid. Each table supports only one writer at a time.
"""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod
from pyspark.sql.types import StructType

from barloom.session import estimate_size_bytes
from barloom.sources.filesystem import Folder
from barloom.sources.reports import no_rows

# Compact at MAX_CHANGES: into a snapshot if the changes reach SNAPSHOT_SHARE of its size, else into one change set.
MAX_CHANGES = 32
SNAPSHOT_SHARE = 0.25

ColumnNames = Sequence[str]


class _NumberedFolders:
    """Subfolders named ``NUMBER-KIND-LABEL`` that share one schema."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self._folder = Folder(spark, path)
        self._schema = schema
        self._fields = StructType.fromDDL(schema)

    def _finished(self, prefix: str = "") -> Iterator[str]:
        """Return the names of committed subfolders, newest first."""
        names = reversed(self._folder.names())
        return (
            name
            for name in names
            if name.startswith(prefix) and self._folder.exists(f"{name}/_SUCCESS")
        )

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        paths = [f"{self._folder.path}/{name}" for name in names]
        spark = self._folder.spark
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else no_rows(spark, schema)
        )

    def _typed(self, df: DataFrame, *extra_exprs: str) -> DataFrame:
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._fields
        ]
        return df.selectExpr(*casts, *extra_exprs)


class BatchLog(_NumberedFolders):
    """Append-only log of numbered batches. Writes are idempotent: a replay leaves the original batch unchanged."""

    def add(self, batch_id: int, build_batch: Callable[[], DataFrame]) -> None:
        """Write a batch unless it is already committed."""
        if not any(self._finished(f"{batch_id:010d}-")):
            self._typed(build_batch()).write.parquet(
                f"{self._folder.path}/{batch_id:010d}-batch-{uuid.uuid4().hex[:12]}"
            )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read one batch, or all batches if ``batch_id`` is None."""
        return self._scan(
            list(self._finished("" if batch_id is None else f"{batch_id:010d}-")),
            self._schema,
        )

    def last_number(self) -> int | None:
        """Return the ID of the latest committed batch, if any."""
        return next((int(name[:10]) for name in self._finished()), None)


class _MergeOnReadTable(_NumberedFolders, ABC):
    """A snapshot plus subsequent change sets. Files are sorted by ``keys`` and ``sort_by`` to enable data skipping.

    A snapshot can also be hash-partitioned into ``buckets`` on the first key, so a lookup lists only one partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: ColumnNames,
        sort_by: ColumnNames = (),
        buckets: int = 1,
    ) -> None:
        super().__init__(spark, path, schema)
        self._keys = list(keys)
        self._order = [*keys, *sort_by]
        self._buckets = buckets

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._finished())

    def label(self) -> str | None:
        """Return the label of the current snapshot, if any."""
        return next((name.split("-", 2)[2] for name in self._live()[0]), None)

    def read(self, key_value: str | None = None) -> DataFrame:
        """Read current rows, optionally filtered on the first key. Small changes merge without a snapshot shuffle."""
        snapshot_names, change_names = self._live()
        snapshot_df, changes_df = self._scan(
            snapshot_names, f"{self._schema}, bucket int"
        ), self._changes(change_names)
        if key_value is not None:
            snapshot_df = snapshot_df.filter(
                isnull("bucket") | (col("bucket") == self._bucket(lit(key_value)))
            )
            snapshot_df, changes_df = (
                df.filter(col(self._keys[0]) == key_value)
                for df in (snapshot_df, changes_df)
            )
        snapshot_df = snapshot_df.drop("bucket")
        if not change_names:
            return snapshot_df
        updated_df = self._current(snapshot_df, changes_df).select(self._fields.names)
        return updated_df.unionByName(
            snapshot_df.join(self._changed_keys(changes_df), self._keys, "left_anti")
        )

    def replace(self, df: DataFrame, label: str = "") -> None:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        self._write(self._typed(df), "snapshot", label)

    def superseded_folders(self) -> list[str]:
        """List folders that the current state no longer uses, so the operator's retention policy can expire them."""
        active = [name for names in self._live() for name in names]
        superseded = [
            name
            for name in self._folder.names()
            if name < max(active, default="") and name not in active
        ]
        return [f"{self._folder.path}/{name}" for name in superseded]

    @abstractmethod
    def _changed_keys(self, changes_df: DataFrame) -> DataFrame:
        """Return the keys affected by ``changes_df``."""

    @abstractmethod
    def _current(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Return the current rows for the changed keys."""

    @abstractmethod
    def _condensed(self, changes_df: DataFrame) -> DataFrame:
        """Compact the changes into a single equivalent change set."""

    def _append(self, df: DataFrame) -> None:
        self._write(self._typed(df, "is_marker"), "change")
        snapshot_names, change_names = self._live()
        if len(change_names) < MAX_CHANGES:
            return
        changes_df = self._changes(change_names)
        if estimate_size_bytes(changes_df) >= SNAPSHOT_SHARE * estimate_size_bytes(
            self._scan(snapshot_names, self._schema)
        ):
            self.replace(self.read(), self.label() or "")
        else:
            self._write(
                self._typed(self._condensed(changes_df), "is_marker"), "condensed"
            )

    def _live(self) -> tuple[list[str], list[str]]:
        """Return the folder names of the latest snapshot, if any, and of later changes not superseded by compaction."""
        change_names, is_superseded = [], False
        for name in self._finished():
            kind = name.split("-")[1]
            if kind == "snapshot":
                return [name], change_names
            if not is_superseded:
                change_names.append(name)
            is_superseded |= kind == "condensed"
        return [], change_names

    def _bucket(self, key: Column) -> Column:
        return pmod(F.hash(key), lit(self._buckets))

    def _changes(self, names: Sequence[str]) -> DataFrame:
        return self._scan(
            names, f"{self._schema}, is_marker boolean, generation bigint"
        )

    def _write(self, df: DataFrame, kind: str, label: str = "") -> None:
        generation = 1 + max(
            (int(name[:10]) for name in self._folder.names() if name[:10].isdigit()),
            default=0,
        )
        partitions = (
            {"bucket": self._bucket(col(self._keys[0]))}
            if kind == "snapshot" and self._buckets > 1
            else {}
        )
        sort_by = [*partitions, *self._order]
        output_df = df.withColumns(
            {"generation": lit(generation).cast("long"), **partitions}
        )
        # Rebalance to avoid small files and split skewed keys.
        writer = (
            output_df.hint("rebalance", sort_by[0])
            .sortWithinPartitions(*sort_by)
            .write.partitionBy(*partitions)
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self._folder.path}/{generation:010d}-{kind}-{label}"
        )


class KeyedTable(_MergeOnReadTable):
    """Table in which an upsert atomically replaces all rows for a key. Keys must not be null."""

    def upsert(self, df: DataFrame, keys_df: DataFrame) -> None:
        """Replace all rows for the keys in ``keys_df`` with ``df``. Keys with no rows in ``df`` are deleted."""
        if not self.exists():
            self.replace(df)
            return
        markers_df = keys_df.select(*self._keys).withColumn("is_marker", lit(True))
        self._append(
            self._typed(df, "false AS is_marker").unionByName(
                markers_df, allowMissingColumns=True
            )
        )

    def _changed_keys(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter("is_marker").select(*self._keys)

    def _current(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return self._condensed(changes_df).filter("NOT is_marker")

    def _condensed(self, changes_df: DataFrame) -> DataFrame:
        latest_df = (
            changes_df.filter("is_marker")
            .groupBy(*self._keys)
            .agg(F.max("generation").alias("generation"))
        )
        return changes_df.join(latest_df, latest_df.columns, "left_semi")


class VersionedTable(_MergeOnReadTable):
    """Table in which ``resolve`` selects the versions to keep for each key, regardless of arrival order."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame],
    ) -> None:
        super().__init__(spark, path, schema, keys)
        self._resolve = resolve

    def add(self, versions_df: DataFrame) -> None:
        """Append record versions. This operation is idempotent."""
        self._append(self._resolve(versions_df).withColumn("is_marker", lit(False)))

    def _changed_keys(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.select(*self._keys)

    def _current(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        matched_df = snapshot_df.join(
            self._changed_keys(changes_df), self._keys, "left_semi"
        )
        return self._resolve(
            changes_df.select(self._fields.names).unionByName(matched_df)
        )

    def _condensed(self, changes_df: DataFrame) -> DataFrame:
        return self._resolve(changes_df.select(self._fields.names)).withColumn(
            "is_marker", lit(False)
        )

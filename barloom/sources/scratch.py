"""Scratch storage for intermediate results that are computed once and survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from barloom.sources.filesystem import TemporaryFolder

_roots: dict[tuple[str, str], str] = {}
_roots_lock = threading.Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint folder, cleaned up when the current scope or application ends."""
    return f"{_scope.get() or _get_application_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete everything materialized in this context on exit, so long-running streams do not leak scratch files."""
    folder = TemporaryFolder(spark, _get_application_root(spark))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.discard()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Truncate lineage by writing to Parquet and reading back with the same session, or with ``reader`` if given.

    Unlike a checkpoint, Parquet allows downstream column pruning and gives the planner the actual size when it
    decides whether to broadcast one side of a join.
    """
    path = scratch_path(rows.sparkSession, "table")
    # Dictionary encoding helps for symbols and actions; for prices and IDs the writer would build one, then fall back.
    encoding_options = {
        f"parquet.enable.dictionary#{name}": True
        for name, dtype in rows.dtypes
        if dtype == "string"
    }
    rows.write.option("parquet.enable.dictionary", False).options(
        **encoding_options
    ).parquet(path)
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def collect_as_local_df(df: DataFrame) -> DataFrame:
    """Collect a DataFrame to the driver once for reuse in later plans. Use only when its size is inherently bounded."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for an iterative step and unpersist it on exit. Lost blocks are recomputed."""
    rows = rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


class IterationCheckpoint(AbstractContextManager):
    """State of an iterative job, exposed as ``rows``: written to Parquet to truncate lineage, and cached for reuse.

    Each version is deleted once the next is written, and the last on exit. Files hold at most ``rows_per_file`` rows
    and are read into at most ``max_tasks`` partitions, each sorted by ``sort_by``.
    """

    def __init__(
        self,
        rows: DataFrame,
        max_tasks: int,
        rows_per_file: int,
        sort_by: Sequence[str] = (),
    ) -> None:
        self._held = ExitStack()
        self._max_tasks = max_tasks
        self._rows_per_file = rows_per_file
        self._order = sort_by
        self.replace(rows)

    def replace(self, rows: DataFrame) -> None:
        """Write a new version, which may be derived from the current one."""
        folder = TemporaryFolder(
            rows.sparkSession, _get_application_root(rows.sparkSession)
        )
        spark = rows.sparkSession
        writer = rows.write.option("parquet.enable.dictionary", False).option(
            "maxRecordsPerFile", self._rows_per_file
        )
        writer.parquet(f"{folder.path}/rows")
        self._held.close()
        self._held.callback(folder.discard)
        checkpoint_df = (
            spark.read.schema(rows.schema)
            .parquet(f"{folder.path}/rows")
            .coalesce(self._max_tasks)
        )
        sorted_df = (
            checkpoint_df.sortWithinPartitions(*self._order)
            if self._order
            else checkpoint_df
        )
        self.rows = self._held.enter_context(cached(sorted_df))

    def __exit__(self, *exc_info: object) -> None:
        self._held.close()


def _get_application_root(spark: SparkSession) -> str:
    shared_folder = _get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_folder)
    with _roots_lock:
        if key not in _roots:
            _roots[key] = TemporaryFolder(spark, shared_folder).path
        return _roots[key]


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()

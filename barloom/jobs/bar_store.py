"""Persistent bar storage, updated by replacing whole series or upserting individual bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from barloom.operators.bars import (
    BAR_KEY,
    BAR_VERSION_ORDERING,
    union_bar_versions,
    session_bars,
    nullify_non_finite,
)
from barloom.sources.appended import KeyedTable, VersionedTable
from barloom.sources.tables import BAR_FIELDS, OHLCV_COLUMNS, SERIES_KEY, VERSION_FIELDS

# A single-symbol lookup reads only one bucket's files. The layout of existing stores depends on this value.
SYMBOL_BUCKETS = 16


class SeriesStore:
    """Bars sorted by series and time. Rows have the ``bars`` columns, an ``origin`` and a nullable ``frame_id``.

    For a downloaded series, ``bar_id`` is the bar's position in the series, which is sufficient for ordering.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"bar_id bigint, {BAR_FIELDS}, origin string, frame_id bigint"
        self._table = KeyedTable(
            spark, path, schema, SERIES_KEY, ["bar_ts"], SYMBOL_BUCKETS
        )

    def read(self, symbol: str | None = None) -> DataFrame:
        """Read all bars, or those of one symbol (case-insensitive) by scanning only its partition."""
        return self._table.read(symbol and symbol.upper())

    def seed(self, bars: DataFrame) -> None:
        """Initialise the store with a copy of ``bars``, unless it already exists."""
        if not self._table.exists():
            self._table.replace(
                nullify_non_finite(bars).selectExpr(
                    "*", "'stored' AS origin", "NULL AS frame_id"
                )
            )

    def replace_series(self, series: DataFrame, downloaded: DataFrame) -> None:
        """Replace the listed ``series`` with ``downloaded``, clearing any it omits. Other series are not rewritten."""
        new_bars = downloaded.withColumnRenamed("seq", "bar_id").withColumn(
            "origin", lit("download")
        )
        self._table.upsert(new_bars, series)


def upsert_feed(bars: DataFrame, feed: DataFrame, out: str) -> DataFrame:
    """Keep ``out/merged_bars`` at one bar per series and instant, the newest version winning, and return it.

    The first run merges the stored bars in; later runs write only their deliveries.
    ``change_type`` compares with the stored bars: 'inserted', 'updated' or 'kept'.
    """
    table = VersionedTable(
        bars.sparkSession,
        f"{out}/merged_bars",
        VERSION_FIELDS,
        BAR_KEY,
        _get_latest_versions,
    )
    if table.exists():
        table.add(session_bars(feed).withColumn("bar_id", lit(None).cast("long")))
    else:
        table.replace(
            _get_latest_versions(union_bar_versions(bars, session_bars(feed)))
        )
    change_type_sql = "CASE WHEN delivery_id IS NULL THEN 'kept' WHEN bar_id IS NULL THEN 'inserted' ELSE 'updated' END"
    return table.read().selectExpr(
        *BAR_KEY, *OHLCV_COLUMNS, f"{change_type_sql} AS change_type"
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    latest_version = F.max(
        struct(*BAR_VERSION_ORDERING.order, *OHLCV_COLUMNS)
    ).dropFields("bar_id")
    # Retain the stored bar_id even when its bar is superseded, to distinguish updates from inserts.
    grouped = versions.groupBy(*BAR_KEY).agg(
        latest_version.alias("winner"), F.max("bar_id").alias("bar_id")
    )
    return grouped.select(*BAR_KEY, "winner.*", "bar_id")

"""Live tables that depend only on the bar feed: clean bars, latest quotes and feed quality metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from barloom.functions.times import outside_market_hours
from barloom.operators.bars import (
    BAR_KEY,
    DELIVERY_VERSION_ORDERING,
    is_complete,
    get_latest_bars,
    session_bars,
)
from barloom.operators.ordered import last_row
from barloom.operators.quotes import to_quotes, get_last_two_bars
from barloom.sources.appended import KeyedTable, VersionedTable
from barloom.sources.tables import OHLCV_COLUMNS, SCHEMAS, SERIES_KEY
from barloom.streaming.runner import LiveTable


class CleanBars(LiveTable):
    """The latest complete, in-session version of each delivered bar. Each batch writes only the bars it contains."""

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        keep_latest = partial(last_row, ordering=DELIVERY_VERSION_ORDERING)
        self._bars = VersionedTable(
            spark, f"{out}/clean_bars", SCHEMAS["bar_feed"], BAR_KEY, keep_latest
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return session_bars(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._bars.add(batch_df)

    def read(self) -> DataFrame:
        return self._bars.read().select(
            *BAR_KEY, "delivery_id", "sent_at", *OHLCV_COLUMNS
        )


class QuoteBoard(LiveTable):
    """Last price, volume and change per series.

    Only the latest two bars per series are kept as state. Bars can be corrected but are never deleted, so an older
    bar can never become one of the latest two again.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        self._board = VersionedTable(
            spark, f"{out}/quotes", SCHEMAS["bar_feed"], SERIES_KEY, self._newest_two
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return session_bars(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._board.add(batch_df)

    def read(self) -> DataFrame:
        return to_quotes(
            get_last_two_bars(
                self._board.read().withColumnRenamed("delivery_id", "bar_id")
            )
        )

    @staticmethod
    def _newest_two(versions_df: DataFrame) -> DataFrame:
        return get_latest_bars(last_row(versions_df, DELIVERY_VERSION_ORDERING), 2)


class FeedQuality(LiveTable):
    """Running data quality metrics per series, kept in Spark's state store.

    Duplicates can arrive arbitrarily late, so delivery IDs and bar timestamps are retained indefinitely. Deduplication
    state is keyed by delivery ID or bar key, which distributes a hot series across all tasks.
    """

    def __init__(self, spark: SparkSession, out: str) -> None:
        super().__init__(spark, out)
        schema = (
            "symbol string, bar_interval string, total_bars bigint, complete_bars bigint, "
            "duplicate_timestamps bigint, outside_market_hours bigint, newest_ts timestamp_ntz"
        )
        self._report = KeyedTable(spark, f"{out}/feed_quality", schema, SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = stream_df.dropDuplicates(["delivery_id"]).select(
            *BAR_KEY,
            "delivery_id",
            is_complete().alias("is_complete"),
            outside_market_hours(col("bar_ts")).alias("is_outside"),
        )
        distinct_keys_df = stream_df.select(*BAR_KEY).dropDuplicates()
        return (
            deliveries_df.unionByName(distinct_keys_df, allowMissingColumns=True)
            .groupBy(*SERIES_KEY)
            .agg(
                count("delivery_id").alias("total_bars"),
                count_if("is_complete").alias("complete_bars"),
                (count("delivery_id") - count_if(col("delivery_id").isNull())).alias(
                    "duplicate_timestamps"
                ),
                count_if("is_outside").alias("outside_market_hours"),
                F.max("bar_ts").alias("newest_ts"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._report.upsert(batch_df, batch_df)

    def read(self) -> DataFrame:
        return self._report.read()

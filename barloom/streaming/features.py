"""Incrementally compute indicators for delivered bars, using the stored history for lookback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from barloom.operators import bars as bar_ops
from barloom.operators.bars import BAR_KEY
from barloom.operators.datasets import feature_rows
from barloom.operators.joins import broadcast_if_small
from barloom.operators.ordered import last_row
from barloom.params import FEATURES, FeatureParams
from barloom.sources.appended import KeyedTable, VersionedTable
from barloom.sources.scratch import materialize
from barloom.sources.tables import SERIES_KEY, VERSION_FIELDS
from barloom.streaming.runner import LiveTable

_SERIES_FIELDS = "symbol string, bar_interval string"


class BarFeatures(LiveTable):
    """Features for each series, starting at its earliest delivered bar.

    A late or corrected bar triggers recomputation for all later bars. To avoid copying or rescanning the stored history
    on every batch, a working set holds each delivered series from one lookback window before its earliest delivered
    bar. The stored history is read only when a batch needs older data.
    """

    def __init__(
        self, stored_df: DataFrame, out: str, params: FeatureParams = FeatureParams()
    ) -> None:
        spark = stored_df.sparkSession
        super().__init__(spark, out)
        self._stored, self._params = stored_df, params
        schema = f"{_SERIES_FIELDS}, bar_ts timestamp_ntz, " + ", ".join(
            f"{name} double" for name in FEATURES
        )
        self._features = KeyedTable(spark, f"{out}/features", schema, BAR_KEY)
        self._working = VersionedTable(
            spark,
            f"{out}/working_bars",
            VERSION_FIELDS,
            BAR_KEY,
            bar_ops.winning_versions,
        )
        coverage_schema = f"{_SERIES_FIELDS}, covered_since timestamp_ntz"
        self._covered = KeyedTable(spark, f"{out}/covered", coverage_schema, SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return bar_ops.session_bars(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = batch_df.groupBy(*SERIES_KEY).agg(F.min("bar_ts").alias("since"))
        changed_df = broadcast_if_small(
            changed_df.join(self._covered.read(), list(SERIES_KEY), "left")
        )
        self._absorb(
            batch_df,
            changed_df.filter("covered_since IS NULL OR since < covered_since").drop(
                "covered_since"
            ),
        )
        bars_df = self._needed(self._working.read().join(changed_df, list(SERIES_KEY)))
        updates_df = (
            feature_rows(materialize(bars_df), self._params)
            .filter("bar_ts >= since")
            .select(*BAR_KEY, *FEATURES)
        )
        updates_df = materialize(updates_df)
        self._features.upsert(updates_df, updates_df)

    def read(self) -> DataFrame:
        return self._features.read()

    def _absorb(self, batch_df: DataFrame, uncovered_df: DataFrame) -> None:
        """Merge the batch into the working set and backfill stored bars for the series in ``uncovered_df``."""
        if uncovered_df.isEmpty():
            self._working.add(batch_df.withColumn("bar_id", lit(None).cast("long")))
            return
        stored_df = last_row(
            bar_ops.filter_complete_bars(self._stored).join(
                uncovered_df, list(SERIES_KEY)
            ),
            bar_ops.STORED_VERSION_ORDERING,
        )
        self._working.add(
            bar_ops.union_bar_versions(self._needed(stored_df).drop("since"), batch_df)
        )
        self._covered.upsert(
            uncovered_df.withColumnRenamed("since", "covered_since"), uncovered_df
        )

    def _needed(self, deduplicated_df: DataFrame) -> DataFrame:
        """Return each series' bars at or after ``since``, plus the preceding lookback window."""
        lookback_df = bar_ops.get_latest_bars(
            deduplicated_df.filter("bar_ts < since"), self._params.lookback
        )
        return lookback_df.unionByName(deduplicated_df.filter("bar_ts >= since"))

"""Index weights updated from a stream of holdings pages."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from barloom.operators.ordered import last_row
from barloom.operators.weights import (
    PAGE_VERSION_ORDERING,
    get_latest_holdings,
    explode_holdings,
)
from barloom.sources.appended import VersionedTable
from barloom.streaming.runner import LiveTable

_HOLDINGS_FIELDS = (
    "index_id bigint, fetched_at timestamp_ntz, page_id bigint, source string, "
    "holdings array<struct<line_no: bigint, symbol: string, weight: double>>"
)


class IndexWeights(LiveTable):
    """The holdings from the latest page received for each index.

    Each index is stored as one row, so it is replaced atomically and retains its page metadata even with no holdings.
    """

    source = "holdings_pages"

    def __init__(self, fallback_df: DataFrame, out: str) -> None:
        super().__init__(fallback_df.sparkSession, out)
        self._fallback = fallback_df
        keep_latest = partial(last_row, ordering=PAGE_VERSION_ORDERING)
        self._holdings = VersionedTable(
            self.spark,
            f"{out}/holdings",
            _HOLDINGS_FIELDS,
            PAGE_VERSION_ORDERING.keys,
            keep_latest,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._holdings.add(get_latest_holdings(batch_df))

    def read(self) -> DataFrame:
        return explode_holdings(self._holdings.read(), self._fallback)

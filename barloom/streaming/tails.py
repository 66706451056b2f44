"""Maintain each symbol's latest bars (its tail) as keyed state in Spark's state store.

Bars can be corrected but are never deleted, so the latest N bars overall can be computed from the latest N of each
partition. This reduction runs twice: map-side, to limit the rows shuffled for a hot symbol, and again when merging into
the symbol's state. A batch loads and writes state only for the symbols it contains, and Spark rolls that state back
when it replays a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, arrays_zip, inline, least, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from barloom.operators import bars as bar_ops
from barloom.operators.ordered import last_row
from barloom.sources.filesystem import Folder, TemporaryFolder
from barloom.sources.tables import OHLCV_COLUMNS

# Enough to score with windows of up to 55 rows.
TAIL_BARS = 64

# Sort key for bar versions. Encoded as non-null integers because pandas does not round-trip nulls or timestamps exactly.
_ORDER_COLUMNS = ["instant", "issued", "version_id"]
_COLUMN_TYPES = dict.fromkeys(_ORDER_COLUMNS, "bigint") | dict.fromkeys(
    OHLCV_COLUMNS, "double"
)
_PACKED_FIELDS = ", ".join(
    ["symbol string", *[f"{name} {dtype}" for name, dtype in _COLUMN_TYPES.items()]]
)
_STATE_SCHEMA = ", ".join(
    f"{name} array<{dtype}>" for name, dtype in _COLUMN_TYPES.items()
)
# The ``issued`` value for stored bars, chosen to sort before any delivery.
_STORED_ISSUED_SENTINEL = -(2**62)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_SEED, _SETTINGS = "seed", "tails.json"


class SymbolTails:
    """Track the current versions of each symbol's latest ``length`` bars, stored or delivered, for one interval.

    The state is seeded from ``stored_df``, whose tails are written under ``out`` and loaded with the first batch.
    The tail length is fixed at that point; a different ``length`` is ignored on restart.
    """

    def __init__(
        self, stored_df: DataFrame, interval: str, out: str, length: int = TAIL_BARS
    ) -> None:
        if length < 1:
            raise ValueError("A tail holds at least one bar")
        self._stored = bar_ops.filter_by_interval(stored_df, interval)
        self._interval = interval
        self._spark = stored_df.sparkSession
        self._folder = Folder(stored_df.sparkSession, out)
        self.length = (
            self._folder.read_json(_SETTINGS)["length"]
            if self._folder.exists(_SETTINGS)
            else length
        )

    def updates(self, deliveries_df: DataFrame) -> DataFrame:
        """Return a stream with the full updated tail of each symbol in a stream of accepted deliveries."""
        self._write_seed()
        seed_df = self._spark.readStream.schema(_PACKED_FIELDS).parquet(
            f"{self._folder.path}/{_SEED}"
        )
        packed_df = _pack_versions(
            deliveries_df,
            f"coalesce({_timestamp_to_micros('sent_at')}, {_STORED_ISSUED_SENTINEL + 1}L)",
            "delivery_id",
        )
        trimmed_df = packed_df.mapInPandas(
            partial(_trim_chunks, length=self.length), _PACKED_FIELDS
        )
        tails_df = (
            trimmed_df.union(seed_df)
            .groupBy("symbol")
            .applyInPandasWithState(
                partial(_update_tail_state, length=self.length),
                _PACKED_FIELDS,
                _STATE_SCHEMA,
                "update",
                GroupStateTimeout.NoTimeout,
            )
        )
        return self._unpacked(tails_df)

    def before_batch(
        self, batch_id: int, checkpoint: str, needed: int | None = None
    ) -> DataFrame:
        """Read the tails of all symbols as of the start of a batch from the stateful query's ``checkpoint``.

        If ``needed`` is set, bars older than the latest ``needed`` in each tail may be omitted.
        """
        if batch_id == 0:
            self._write_seed()
            return self._unpacked(
                self._spark.read.schema(_PACKED_FIELDS).parquet(
                    f"{self._folder.path}/{_SEED}"
                )
            )
        state_df = self._spark.read.load(checkpoint, "statestore", batchId=batch_id - 1)
        arrays_df = state_df.select("key.symbol", "value.groupState.*")
        n_bars = least(array_size("instant"), lit(needed or self.length))
        return self._unpacked(
            arrays_df.select(
                "symbol", inline(F.slice(arrays_zip(*_COLUMN_TYPES), -n_bars, n_bars))
            )
        )

    def _write_seed(self) -> None:
        if not self._folder.exists(_SETTINGS):
            self._folder.publish_json(_SETTINGS, {"length": self.length})
        if not self._folder.exists(_SEED):
            deduplicated_df = last_row(
                bar_ops.filter_complete_bars(self._stored),
                bar_ops.STORED_VERSION_ORDERING,
            )
            tails_df = _pack_versions(
                bar_ops.get_latest_bars(deduplicated_df, self.length),
                f"{_STORED_ISSUED_SENTINEL}L",
                "bar_id",
            )
            staging_dir = TemporaryFolder(self._spark, self._folder.path)
            tails_df.write.parquet(f"{staging_dir.path}/{_SEED}")
            staging_dir.hand_over(_SEED, self._folder, _SEED)
            staging_dir.discard()

    def _unpacked(self, packed_df: DataFrame) -> DataFrame:
        return packed_df.withColumn("bar_interval", lit(self._interval)).selectExpr(
            f"if(issued = {_STORED_ISSUED_SENTINEL}L, version_id, NULL) AS bar_id",
            f"if(issued > {_STORED_ISSUED_SENTINEL}L, version_id, NULL) AS delivery_id",
            f"if(issued > {_STORED_ISSUED_SENTINEL + 1}L, {_micros_to_timestamp('issued')}, NULL) AS sent_at",
            "symbol",
            "bar_interval",
            f"{_micros_to_timestamp('instant')} AS bar_ts",
            *OHLCV_COLUMNS,
        )


def _update_tail_state(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState, length: int
) -> Iterator[pd.DataFrame]:
    """Merge a symbol's incoming rows into its tail chunk by chunk, and emit the tail if any row was a delivery.

    This runs once per symbol on a few rows, where NumPy arrays have far less overhead than pandas DataFrames.
    """
    state_values = state.get if state.exists else [()] * len(_COLUMN_TYPES)
    tail = {
        name: np.array(values, np.int64 if name in _ORDER_COLUMNS else float)
        for name, values in zip(_COLUMN_TYPES, state_values)
    }
    has_deliveries = False
    for chunk in arrivals:
        incoming = {name: chunk[name].to_numpy() for name in _COLUMN_TYPES}
        has_deliveries |= bool((incoming["issued"] > _STORED_ISSUED_SENTINEL).any())
        merged = {
            name: np.concatenate([values, incoming[name]])
            for name, values in tail.items()
        }
        order = np.lexsort([merged[name] for name in reversed(_ORDER_COLUMNS)])
        latest_indices = np.append(
            order[:-1][np.diff(merged["instant"][order]) != 0], order[-1:]
        )
        tail = {
            name: values[latest_indices[-length:]] for name, values in merged.items()
        }
    state.update(tuple(values.tolist() for values in tail.values()))
    if has_deliveries:
        yield pd.DataFrame({"symbol": key[0], **tail})


def _trim_chunks(chunks: Iterator[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    return (_get_latest_versions(chunk, length) for chunk in chunks)


def _get_latest_versions(versions_pdf: pd.DataFrame, length: int) -> pd.DataFrame:
    deduplicated_pdf = versions_pdf.sort_values(_ORDER_COLUMNS).drop_duplicates(
        ["symbol", "instant"], keep="last"
    )
    return deduplicated_pdf.groupby("symbol", sort=False, dropna=False).tail(length)


def _pack_versions(
    versions_df: DataFrame, issued_expr: str, version_id_expr: str
) -> DataFrame:
    order_exprs = [
        f"{expr} AS {name}"
        for expr, name in zip(
            (_timestamp_to_micros("bar_ts"), issued_expr, version_id_expr),
            _ORDER_COLUMNS,
        )
    ]
    return versions_df.selectExpr("symbol", *order_exprs, *OHLCV_COLUMNS)


def _timestamp_to_micros(timestamp_expr: str) -> str:
    return f"bigint(CAST({timestamp_expr} - {_EPOCH} AS decimal(19, 6)) * 1000000)"


def _micros_to_timestamp(micros_expr: str) -> str:
    return f"{_EPOCH} + {micros_expr} * INTERVAL '0.000001' SECOND"

"""Index signals updated from the bar feed, with an audit trail of every refresh."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.streaming import StreamingQuery

from barloom.models.bundle import ModelBundle
from barloom.models.linear import row_to_bundle
from barloom.operators import bars as bar_ops
from barloom.operators.datasets import scoring_tail_length
from barloom.operators.joins import lookup_join
from barloom.operators.scoring import predict_per_symbol
from barloom.operators.signals import index_signals
from barloom.params import HOURLY, SignalParams
from barloom.session import run_concurrently
from barloom.sources.appended import BatchLog
from barloom.sources.scratch import materialize, scratch_scope
from barloom.streaming.bars import CleanBars
from barloom.streaming.runner import LiveTable
from barloom.streaming.tails import TAIL_BARS, SymbolTails

_CALL_FIELDS = (
    "symbol string, bar_ts timestamp_ntz, action string, confidence double, newest_ts timestamp_ntz, "
    "model_version bigint, scored_in bigint"
)
_SIGNAL_FIELDS = (
    "refresh_no bigint, index_id bigint, wss double, signal string, n bigint, data_as_of timestamp_ntz, "
    "model_version bigint, previous_signal string"
)


class IndexSignals(LiveTable):
    """Maintain each index's signal from the stored bars and the feed, without retraining.

    The merged history combines stored and delivered bars, with deliveries taking precedence. Spark's state store holds
    each symbol's tail (its latest ``tail_bars`` bars), so a batch rescores only the affected symbols, using only their
    tails. The full history is read if a symbol's tail has no labelled bar or the model's windows exceed the tail length.

    ``get_weights`` and ``get_model`` are called on every refresh, so new weights and model promotions take effect
    immediately. A change of model version rescores all symbols. Each refresh logs the per-symbol predictions and the
    signals aggregated from them. Refresh 0 uses only the stored bars, and refresh n + 1 follows batch n.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        get_weights: Callable[[], DataFrame],
        get_model: Callable[[], ModelBundle],
        out: str,
        interval: str = HOURLY,
        signal_params: SignalParams = SignalParams(),
        tail_bars: int = TAIL_BARS,
    ) -> None:
        spark = stored_df.sparkSession
        super().__init__(spark, out)
        self._stored = bar_ops.filter_by_interval(stored_df, interval)
        self._current_lines = get_weights
        self._current_model = get_model
        self._interval = interval
        self._bounds = signal_params
        self._delivered = CleanBars(spark, out)
        self._tails = SymbolTails(stored_df, interval, out, tail_bars)
        self._calls = BatchLog(spark, f"{out}/calls", _CALL_FIELDS)
        self._log = BatchLog(spark, f"{out}/signals", _SIGNAL_FIELDS)

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if self._log.last_number() is None:
            model = self._current_model()
            empty_df = self._delivered.read()
            with scratch_scope(self.spark):
                self._refresh(
                    0,
                    model,
                    lambda: self._scored(0, model, self._all_tails(0, model), empty_df),
                )
        return super().start(stream_df, trigger_interval)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        deliveries_df = self._delivered.prepare(
            bar_ops.filter_by_interval(stream_df, self._interval)
        )
        tails_df = self._tails.updates(deliveries_df).withColumn("in_tail", lit(True))
        return tails_df.unionByName(
            deliveries_df.withColumn("in_tail", lit(False)), allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        tails_df = batch_df.filter("in_tail").drop("in_tail")
        deliveries_df = batch_df.filter("NOT in_tail").drop("in_tail", "bar_id")
        model = self._model_for(deliveries_df, batch_id)
        all_deliveries_df = self._delivered.read().unionByName(deliveries_df)
        run_concurrently(
            self.spark,
            lambda: self._delivered.apply(deliveries_df, batch_id),
            lambda: self._refresh(
                batch_id + 1,
                model,
                lambda: self._calls_after(batch_id, model, tails_df, all_deliveries_df),
            ),
        )

    def read(self) -> DataFrame:
        return self._log.read(self._log.last_number()).select(
            "index_id", "wss", "signal", "n", "data_as_of"
        )

    def history(self) -> DataFrame:
        """Return one row per refresh and index, with the model version and whether the signal ``changed``."""
        return self._log.read().withColumn(
            "changed", expr("coalesce(signal != previous_signal, false)")
        )

    def calls(self, refresh_no: int | None = None) -> DataFrame:
        """Return the prediction for each symbol that has bars, as of the given refresh (the latest by default).

        ``bar_ts``, ``action`` and ``confidence`` are null if the symbol has no labelled bar. ``scored_in`` is the
        refresh that computed the row.
        """
        return self._calls.read(
            self._log.last_number() if refresh_no is None else refresh_no
        )

    def _model_for(self, deliveries_df: DataFrame, batch_id: int) -> ModelBundle:
        return self._current_model()

    def _refresh(
        self,
        refresh_no: int,
        model: ModelBundle,
        build_predictions: Callable[[], DataFrame],
    ) -> None:
        """Log predictions and signals. A replay reuses existing predictions and their version, even if the model changed."""
        is_replay = self._calls.last_number() == refresh_no
        version = self._version_of(refresh_no, model) if is_replay else model.version
        self._calls.add(refresh_no, build_predictions)
        self._log.add(
            refresh_no,
            lambda: self._signals(refresh_no).withColumn("model_version", lit(version)),
        )

    def _version_of(self, refresh_no: int, model: ModelBundle) -> int:
        """Return the model version of a refresh's predictions, falling back to ``model.version`` if there are none."""
        prediction = self._calls.read(refresh_no).select("model_version").first()
        return prediction.model_version if prediction else model.version

    def _calls_after(
        self,
        batch_id: int,
        model: ModelBundle,
        tails_df: DataFrame,
        all_deliveries_df: DataFrame,
    ) -> DataFrame:
        updated_symbols_df = tails_df.select("symbol").distinct()
        if self._version_of(batch_id, model) == model.version:
            unchanged_df = self._calls.read(batch_id).join(
                updated_symbols_df, "symbol", "left_anti"
            )
            return unchanged_df.unionByName(
                self._scored(batch_id + 1, model, tails_df, all_deliveries_df)
            ).hint("rebalance")
        unchanged_tails_df = self._all_tails(batch_id, model).join(
            updated_symbols_df, "symbol", "left_anti"
        )
        return self._scored(
            batch_id + 1,
            model,
            materialize(tails_df.unionByName(unchanged_tails_df)),
            all_deliveries_df,
        )

    def _all_tails(self, batch_id: int, model: ModelBundle) -> DataFrame:
        return self._tails.before_batch(
            batch_id, self.checkpoint, scoring_tail_length(model.feature_params)
        )

    def _scored(
        self,
        refresh_no: int,
        model: ModelBundle,
        tails_df: DataFrame,
        all_deliveries_df: DataFrame,
    ) -> DataFrame:
        latest_ts_df = tails_df.groupBy("symbol").agg(
            F.max("bar_ts").alias("newest_ts")
        )
        versions_df = bar_ops.union_bar_versions(self._stored, all_deliveries_df).join(
            latest_ts_df.select("symbol"), "symbol", "left_semi"
        )
        recent_df = (
            tails_df
            if scoring_tail_length(model.feature_params) <= self._tails.length
            else None
        )
        predictions_df = predict_per_symbol(
            bar_ops.winning_versions(versions_df), model, recent_df
        )
        audit_columns = {
            "model_version": lit(model.version),
            "scored_in": lit(refresh_no),
        }
        actions_df = predictions_df.select("symbol", "bar_ts", "action", "confidence")
        return latest_ts_df.join(actions_df, "symbol", "left").withColumns(
            audit_columns
        )

    def _signals(self, refresh_no: int) -> DataFrame:
        predictions_df = self._calls.read(refresh_no)
        weights_df = self._current_lines()
        freshness_df = (
            lookup_join(weights_df, predictions_df, "symbol")
            .groupBy("index_id")
            .agg(F.max("newest_ts").alias("data_as_of"))
        )
        previous_signals_df = self._log.read(refresh_no - 1).selectExpr(
            "index_id", "signal AS previous_signal"
        )
        return (
            index_signals(predictions_df, weights_df, self._bounds)
            .join(freshness_df, "index_id", "left")
            .join(previous_signals_df, "index_id", "left")
            .withColumn("refresh_no", lit(refresh_no))
        )


class ReleasedSignals(IndexSignals):
    """Index signals for a replayed feed. Each refresh uses the model that was active when its latest bar was sent.

    ``releases_df`` is the log of promotions and rollbacks. ``initial_model`` is used before the first release.
    """

    def __init__(
        self,
        stored_df: DataFrame,
        get_weights: Callable[[], DataFrame],
        initial_model: ModelBundle,
        releases_df: DataFrame,
        out: str,
    ) -> None:
        super().__init__(stored_df, get_weights, lambda: initial_model, out)
        self._releases = releases_df
        self._clock = BatchLog(self.spark, f"{out}/clock", "sent_at timestamp_ntz")

    def _model_for(self, deliveries_df: DataFrame, batch_id: int) -> ModelBundle:
        sent_at_df = deliveries_df.select("sent_at").union(
            self._clock.read(batch_id - 1)
        )
        self._clock.add(
            batch_id, lambda: sent_at_df.selectExpr("max(sent_at) AS sent_at")
        )
        max_sent_at = bar_ops.collect_timestamp_literal(
            self._clock.read(batch_id), F.max("sent_at")
        )
        released_df = self._releases.filter(col("released_at") <= max_sent_at)
        active_release = released_df.orderBy(
            desc("released_at"), desc("release_id")
        ).first()
        return (
            row_to_bundle(active_release)
            if active_release
            else super()._model_for(deliveries_df, batch_id)
        )

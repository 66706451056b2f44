"""Score bar requests as they arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from barloom.functions.times import hour_start
from barloom.models.bundle import ModelBundle
from barloom.operators.scoring import PROBABILITY_COLUMNS
from barloom.operators.serving import answer_bar_requests, once_each
from barloom.sources.appended import BatchLog
from barloom.streaming.runner import LiveTable

_RESPONSE_SCHEMA = (
    "batch_id bigint, request_id bigint, received_at timestamp_ntz, model_version bigint, status string, "
    "symbol string, n_bars int, scored_bar_no int, action string, confidence double, "
) + ", ".join(f"{name} double" for name in PROBABILITY_COLUMNS)
_HOURLY_COUNTS_SCHEMA = "batch_id bigint, hour_start timestamp_ntz, outcome string, n_requests bigint, total_confidence double"


class RequestScoring(LiveTable):
    """Write one response per request, along with hourly counts by outcome.

    Requests are deduplicated in Spark's state store, however late a duplicate arrives. ``get_model`` is called for
    every batch, so a model promotion takes effect immediately. A replayed batch does not overwrite existing responses.
    """

    source = "bar_requests"

    def __init__(
        self, spark: SparkSession, get_model: Callable[[], ModelBundle], out: str
    ) -> None:
        super().__init__(spark, out)
        self._current_model = get_model
        self._answers = BatchLog(spark, f"{out}/answers", _RESPONSE_SCHEMA)
        self._tallies = BatchLog(spark, f"{out}/hourly_outcomes", _HOURLY_COUNTS_SCHEMA)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return once_each(stream_df)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        def build_responses() -> DataFrame:
            model = self._current_model()
            audit_columns = {
                "batch_id": lit(batch_id),
                "model_version": lit(model.version),
            }
            return answer_bar_requests(batch_df, model).withColumns(audit_columns)

        def build_hourly_counts() -> DataFrame:
            return (
                self._answers.read(batch_id)
                .withColumns(
                    {
                        "hour_start": hour_start("received_at"),
                        "outcome": coalesce("action", "status"),
                    }
                )
                .groupBy("batch_id", "hour_start", "outcome")
                .agg(
                    count("*").alias("n_requests"),
                    F.sum("confidence").alias("total_confidence"),
                )
            )

        self._answers.add(batch_id, build_responses)
        self._tallies.add(batch_id, build_hourly_counts)

    def answers(self) -> DataFrame:
        """Return all responses written so far."""
        return self._answers.read()

    def read(self) -> DataFrame:
        request_count = F.sum("n_requests")
        hourly_groups = self._tallies.read().groupBy("hour_start", "outcome")
        return hourly_groups.agg(
            request_count.alias("n_requests"),
            (F.sum("total_confidence") / request_count).alias("mean_confidence"),
        )

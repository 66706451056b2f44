"""Persistent daily feature histograms, used to compute drift bounds for any week without reading the bars."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, to_date, xxhash64

from barloom.functions.times import following_sunday, sundays_covering
from barloom.operators.drift import segment_histograms, windowed_bounds
from barloom.operators.joins import broadcast_if_small
from barloom.params import FEATURES
from barloom.sources.appended import KeyedTable
from barloom.sources.scratch import materialize

_HISTOGRAM_FIELDS = "day date, digest decimal(38, 0), feature_no int, bin_no bigint, n bigint, low double, high double"


class DailyHistograms:
    """One histogram per UTC day and feature. Fixed bins cap the storage per day regardless of the bar count."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._bins = KeyedTable(
            spark, path, _HISTOGRAM_FIELDS, ["day"], ["feature_no", "bin_no"]
        )

    def update(self, dataset: DataFrame, since: date | None = None) -> DataFrame:
        """Upsert histograms for the new or changed days of a single-interval ``dataset``, and return those days.

        A per-day digest detects late or corrected bars. Days absent from the dataset are kept, so histograms remain
        after their bars expire. Pass ``since`` to avoid overwriting days whose bars have partially expired.
        """
        features = dataset.select(to_date("bar_ts").alias("day"), *FEATURES).filter(
            "day IS NOT NULL"
        )
        features = materialize(
            features.filter(col("day") >= since) if since else features
        )
        digests = features.groupBy("day").agg(
            F.sum(xxhash64(*FEATURES).cast("decimal(28, 0)")).alias("digest")
        )
        stored_digests = self._bins.read().select(*digests.columns).distinct()
        changed_days = broadcast_if_small(
            digests.join(stored_digests, digests.columns, "left_anti")
        )
        if not changed_days.isEmpty():
            self._bins.upsert(
                segment_histograms(
                    features.join(changed_days, "day"), changed_days.columns
                ),
                changed_days,
            )
        return changed_days.select("day")

    def weekly_bounds(self, days: int = 60) -> DataFrame:
        """Compare each week that has data (ending on Sunday) with the rest of the trailing ``days``.

        Returns, per ``run_date`` and ``feature``, the sample sizes ``n_ref`` and ``n_cur`` and guaranteed bounds
        ``ks_at_least`` and ``ks_at_most`` on the exact KS statistic. Both bounds are null if there is no earlier day.
        """
        bins = self._bins.read()
        stored_days = broadcast_if_small(bins.select("day").distinct())
        window_days = stored_days.withColumn(
            "run_date", explode(sundays_covering("day", "day", days))
        )
        window_days = window_days.join(
            stored_days.select(following_sunday("day").alias("run_date")),
            "run_date",
            "left_semi",
        )
        windows = window_days.withColumn(
            "is_reference", following_sunday("day") < col("run_date")
        )
        return windowed_bounds(bins, broadcast_if_small(windows), ["run_date"])

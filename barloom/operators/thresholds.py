"""Label thresholds derived from return quantiles to keep the five action classes roughly balanced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, expr, floor, percentile_approx, when

from barloom.operators.ordered import select_rows_at_ranks
from barloom.operators.slices import Ordering
from barloom.params import LabelParams, TrainingParams

# Minimum sample size for reliable thresholds; smaller groups use the defaults.
MIN_RETURNS = 10
SKETCH_ACCURACY = 10_000
_THRESHOLD_COLUMNS = ("t1", "t2")


def compute_exact_thresholds(
    returns: DataFrame,
    quantiles: tuple[float, float] = TrainingParams.quantiles,
    by: str = "bar_interval",
) -> DataFrame:
    """Compute ``n_returns`` and the linearly interpolated absolute-return quantiles ``t1`` and ``t2`` per group.

    Groups with no returns are omitted. Selects only the four values needed for interpolation, because Spark's
    ``percentile`` would collect every distinct value in one task.
    """

    def get_bounding_ranks(group_size: Column, quantile: float) -> list[Column]:
        position = (group_size - 1) * quantile
        return [floor(position) + 1, ceil(position) + 1]

    def interpolate_quantile(quantile: float) -> Column:
        low, high = (
            F.max(when(col("rank") == rank, col("move")))
            for rank in get_bounding_ranks(count, quantile)
        )
        return low + ((count - 1) * quantile % 1) * (high - low)

    count = col("n_returns")
    abs_returns = returns.filter(col("r_next").isNotNull()).select(
        by, F.abs("r_next").alias("move"), "bar_id"
    )
    bounding_rows = select_rows_at_ranks(
        abs_returns,
        Ordering((by,), ("move", "bar_id")),
        lambda group_size: [
            rank
            for quantile in quantiles
            for rank in get_bounding_ranks(group_size, quantile)
        ],
    ).withColumnRenamed("group_size", "n_returns")
    thresholds = [
        interpolate_quantile(quantile).alias(name)
        for name, quantile in zip(_THRESHOLD_COLUMNS, quantiles)
    ]
    return _with_fallbacks(bounding_rows.groupBy(by, "n_returns").agg(*thresholds), by)


def compute_approx_thresholds(
    returns: DataFrame, quantiles: tuple[float, float] = TrainingParams.quantiles
) -> DataFrame:
    """Approximate ``compute_exact_thresholds`` in a single pass, with a rank error of about 1 in 10,000."""
    approx_quantiles = percentile_approx(
        F.abs("r_next"), list(quantiles), SKETCH_ACCURACY
    )
    estimates = [
        approx_quantiles[i].alias(name) for i, name in enumerate(_THRESHOLD_COLUMNS)
    ]
    return _with_fallbacks(
        returns.groupBy("bar_interval").agg(
            F.count("r_next").alias("n_returns"), *estimates
        )
    )


def fill_missing_intervals(thresholds: DataFrame, bars: DataFrame) -> DataFrame:
    """Add default thresholds for intervals in ``bars`` with no returns, and flag valid thresholds as ``usable``."""
    intervals = bars.select("bar_interval").distinct()
    filled = _with_fallbacks(
        intervals.join(thresholds, "bar_interval", "left").fillna(0, "n_returns")
    )
    return filled.withColumn("usable", expr("0 < t1 AND t1 < t2"))


def _with_fallbacks(thresholds: DataFrame, by: str = "bar_interval") -> DataFrame:
    """Use the default thresholds for groups with too few returns, and set t2 to 2 * t1 where t2 <= t1."""
    t1 = col("t1")
    t2 = col("t2")
    is_small_sample = col("n_returns") < MIN_RETURNS
    defaults = LabelParams()
    return thresholds.select(
        by,
        "n_returns",
        when(is_small_sample, defaults.threshold_t1).otherwise(t1).alias("t1"),
        when(is_small_sample, defaults.threshold_t2)
        .when(t2 <= t1, 2 * t1)
        .otherwise(t2)
        .alias("t2"),
    )

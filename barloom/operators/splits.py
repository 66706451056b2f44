"""Time-based train/test splits of pooled rows. A random split would leak future data into training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    percentile_approx,
    struct,
    when,
)

from barloom.operators.bars import filter_by_interval
from barloom.operators.datasets import (
    ROW_COLUMNS,
    feature_rows,
    is_labelled,
    with_labels,
)
from barloom.operators.joins import broadcast_if_small
from barloom.operators.ordered import numbered, select_rows_at_ranks
from barloom.operators.slices import Ordering
from barloom.operators.thresholds import SKETCH_ACCURACY, compute_exact_thresholds
from barloom.params import HOURLY, FeatureParams, LabelParams, TrainingParams
from barloom.session import run_concurrently
from barloom.sources.scratch import materialize

POOLED_ORDERING = Ordering(("bar_interval",), ("bar_ts", "symbol", "bar_id"))
TRAIN_FRACTION = 1 - TrainingParams.test_share


def split_by_fraction(
    df: DataFrame, fraction: float, flag_col: str, ordering: Ordering = POOLED_ORDERING
) -> DataFrame:
    """Add a boolean column ``flag_col`` that is true for the first floor(n * fraction) rows of each group.

    Compares every row with its group's boundary row to avoid a full sort.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}")

    def get_boundary_rank(group_size: Column) -> list[Column]:
        return [floor(group_size * float(fraction))]

    sort_key = struct(*ordering.order)
    boundary = select_rows_at_ranks(
        df.select(*ordering.keys, *ordering.order), ordering, get_boundary_rank
    )
    boundary = broadcast_if_small(
        boundary.select(*ordering.keys, sort_key.alias("_boundary"))
    )
    joined = df.join(boundary, list(ordering.keys), "left")
    return joined.withColumn(
        flag_col, coalesce(sort_key <= col("_boundary"), lit(False))
    ).drop("_boundary")


def compute_approx_cutoff(df: DataFrame, fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Return each interval's approximate ``fraction`` quantile of ``bar_ts``, with exact train and test row counts."""
    timestamps = materialize(df.select("bar_interval", "bar_ts"))
    cutoffs = timestamps.groupBy("bar_interval").agg(
        count("*").alias("n_rows"),
        percentile_approx("bar_ts", fraction, SKETCH_ACCURACY).alias("cutoff_ts"),
    )
    is_train = col("bar_ts") <= col("cutoff_ts")
    return (
        timestamps.join(broadcast_if_small(cutoffs), "bar_interval")
        .groupBy(*cutoffs.columns)
        .agg(count_if(is_train).alias("n_train"), count_if(~is_train).alias("n_test"))
    )


@dataclass(frozen=True)
class TrainingSet:
    """Rows for all symbols at one interval, with ``action`` and ``is_train``, and the parameters used to build them."""

    rows: DataFrame
    interval: str
    feature_params: FeatureParams
    label_params: LabelParams

    @classmethod
    def from_bars(
        cls,
        bars: DataFrame,
        interval: str = HOURLY,
        params: FeatureParams = FeatureParams(),
        training: TrainingParams = TrainingParams(),
    ) -> TrainingSet:
        """Label the rows and hold out the latest. Thresholds use all returns, including warm-up and test rows."""
        features = feature_rows(filter_by_interval(bars, interval), params)
        features = materialize(features.select(*ROW_COLUMNS, "r_next", "scorable"))
        dataset = features.filter(is_labelled()).drop("scorable")
        thresholds, split_df = run_concurrently(
            bars.sparkSession,
            lambda: compute_exact_thresholds(features, training.quantiles).collect(),
            lambda: split_by_fraction(dataset, 1 - training.test_share, "is_train"),
        )
        label_params = (
            LabelParams(thresholds[0].t1, thresholds[0].t2)
            if thresholds
            else LabelParams()
        )
        return cls(with_labels(split_df, label_params), interval, params, label_params)

    @property
    def train(self) -> DataFrame:
        """The training split, containing the older rows."""
        return self.rows.filter("is_train")

    @property
    def test(self) -> DataFrame:
        """The test split, containing the latest rows with the label renamed to ``actual_action``."""
        return self.rows.filter("NOT is_train").withColumnRenamed(
            "action", "actual_action"
        )

    def enumerated(self) -> DataFrame:
        """Return the rows with ``split``, a chronological ``row_no`` and an alphabetical ``symbol_index``."""
        symbols = self.rows.select("bar_interval", "symbol").distinct()
        numbered_rows, symbols = run_concurrently(
            self.rows.sparkSession,
            partial(numbered, self.rows, POOLED_ORDERING, "row_no"),
            partial(_build_symbol_indices, symbols),
        )
        return numbered_rows.join(symbols, "symbol").withColumn("split", _split_name())

    def class_balance(self) -> DataFrame:
        """Return the row count, symbol count, class share and balanced class weight per split and action."""
        counts = self.rows.groupBy(_split_name().alias("split"), "action").agg(
            count("*").alias("n_rows"), count_distinct("symbol").alias("n_symbols")
        )
        return counts.selectExpr(
            "*",
            "n_rows / sum(n_rows) OVER (PARTITION BY split) AS share",
            "avg(n_rows) OVER (PARTITION BY split) / n_rows AS class_weight",
        )


def _build_symbol_indices(symbols: DataFrame) -> DataFrame:
    ranked_symbols = numbered(
        materialize(symbols), Ordering(("bar_interval",), ("symbol",))
    )
    return materialize(ranked_symbols.selectExpr("symbol", "seq - 1 AS symbol_index"))


def _split_name() -> Column:
    return when(col("is_train"), "train").otherwise("test")

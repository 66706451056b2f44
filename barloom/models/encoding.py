"""Encode model inputs at a fixed width, regardless of symbol cardinality.

One-hot encoding would widen every row and every model by one input per symbol. Instead, each symbol is target
encoded as a *profile*: the log ratio of its training frequency of each action to the overall prior, smoothed towards
that prior (Micci-Barreca, 2001). Profiles are joined from a lookup table, and unseen symbols get all zeros. Training
rows use cross-fitted profiles that exclude the row itself, which prevents target leakage for short series.

Rows may have a zero-based integer ``fold``. Each fold is encoded independently, so many models can be fitted in the
same passes over the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, get, lit

from barloom.functions.actions import ACTIONS
from barloom.functions.barrier import codegen_barrier, pushdown_barrier
from barloom.functions.numbers import constant_array, dot_sql
from barloom.params import FEATURES, SYMBOL_FLAG_PREFIX
from barloom.sources.reports import from_records
from barloom.sources.scratch import materialize

# Smoothing strength: the number of pseudo-observations from the prior added to each symbol's profile.
SHRINKAGE_ROWS = 20
# Number of cross-fitting splits. Each split is encoded with the profile computed from the other splits.
PROFILE_PARTS = 10
# Values in precomputed vectors are clipped to this magnitude to prevent overflow in the learners.
_MAX_FEATURE_MAGNITUDE = 1e100


class NoTrainingRowsError(ValueError):
    """Raised when no series is long enough to produce training rows."""


def with_default_fold(df: DataFrame) -> DataFrame:
    """Add a ``fold`` column set to 0 if it is missing."""
    return df if "fold" in df.columns else df.withColumn("fold", lit(0))


@dataclass(frozen=True)
class Moments:
    """The observed ``classes``, with per-fold class counts, feature means and population standard deviations."""

    classes: list[str]
    counts: list[list[int]]
    means: list[list[float]]
    deviations: list[list[float]]

    @classmethod
    def of(cls, df: DataFrame, n_folds: int = 1) -> Moments:
        """Compute the statistics from labelled rows in a single aggregation."""
        actions = sorted(ACTIONS)
        stat_exprs = {
            "counts": [f"count_if(action = '{action}')" for action in actions],
            "means": [f"avg({name})" for name in FEATURES],
            "deviations": [f"stddev_pop({name})" for name in FEATURES],
        }
        agg_cols = [
            expr(f"array({', '.join(exprs)}) AS {name}")
            for name, exprs in stat_exprs.items()
        ]
        stats_by_fold = {
            row.fold: row
            for row in with_default_fold(df).groupBy("fold").agg(*agg_cols).collect()
        }
        counts, means, stddevs = (
            [
                stats_by_fold[fold][name] if fold in stats_by_fold else [0] * len(exprs)
                for fold in range(n_folds)
            ]
            for name, exprs in stat_exprs.items()
        )
        observed_indices = [
            idx
            for idx in range(len(actions))
            if any(fold_counts[idx] for fold_counts in counts)
        ]
        counts = [
            [fold_counts[idx] for idx in observed_indices] for fold_counts in counts
        ]
        return cls([actions[idx] for idx in observed_indices], counts, means, stddevs)

    def of_fold(self, fold: int) -> Moments:
        """Return the moments of a single fold, reindexed as fold 0."""
        return Moments(
            self.classes,
            [self.counts[fold]],
            [self.means[fold]],
            [self.deviations[fold]],
        )

    def standardise(self, df: DataFrame) -> DataFrame:
        """Add an ``inputs`` array of feature z-scores, using 0 for zero-variance features."""
        z_scores = [
            f"zeroifnull(try_divide({name} - _means[{idx}], _deviations[{idx}]))"
            for idx, name in enumerate(FEATURES)
        ]
        fold_stats = {"_means": self.means, "_deviations": self.deviations}
        return (
            with_default_fold(df)
            .withColumns(
                {
                    name: get(constant_array(values), "fold")
                    for name, values in fold_stats.items()
                }
            )
            .withColumn(
                "inputs", expr(codegen_barrier(f"array({', '.join(z_scores)})"))
            )
            .drop(*fold_stats)
        )


@dataclass(frozen=True)
class InputEncoder:
    """Encodes each row as its standardised features followed by the symbol's target-encoded profile."""

    moments: Moments
    profiles: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame, n_folds: int = 1) -> InputEncoder:
        """Fit the encoder on training rows only."""
        moments = Moments.of(train_df, n_folds)
        if not moments.classes:
            raise NoTrainingRowsError("There are no training rows")
        priors = [
            [count / max(1, sum(fold_counts)) for count in fold_counts]
            for fold_counts in moments.counts
        ]
        class_counts_sql = ", ".join(
            f"count_if(action = '{action}')" for action in moments.classes
        )
        zero_counts_sql = f"array_repeat(0L, {len(moments.classes)})"
        # The split at index PROFILE_PARTS is empty, so excluding it yields the profile over all rows.
        cross_fit_counts_sql = f"""transform(sequence(0, {PROFILE_PARTS}), left_out -> aggregate(
            filter(parts, part -> part.number != left_out), {zero_counts_sql},
            (sums, part) -> zip_with(sums, part.counts, (a, b) -> a + b)))"""
        log_ratios_sql = f"""transform({cross_fit_counts_sql}, counts -> zip_with(counts, pool, (count, share) -> zeroifnull(ln(
            (try_divide(count, share) + {SHRINKAGE_ROWS}) / aggregate(counts, {SHRINKAGE_ROWS}L, (a, b) -> a + b)))))"""
        profiles_df = (
            with_default_fold(train_df)
            .groupBy("fold", "symbol", profile_part().alias("number"))
            .agg(expr(f"array({class_counts_sql}) AS counts"))
            .groupBy("fold", "symbol")
            .agg(expr("collect_list(struct(number, counts)) AS parts"))
            .withColumn("pool", get(constant_array(priors), "fold"))
            .selectExpr("fold", "symbol", f"{log_ratios_sql} AS without_part")
        )
        return cls(
            moments,
            materialize(
                profiles_df.selectExpr("*", f"without_part[{PROFILE_PARTS}] AS profile")
            ),
        )

    @property
    def input_names(self) -> list[str]:
        """Names of the elements of ``inputs``, in order."""
        return [
            *FEATURES,
            *[f"symbol_profile_{action}" for action in self.moments.classes],
        ]

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``inputs`` column. Requires ``symbol`` and the feature columns."""
        joined_df = with_default_fold(df).join(
            self.profiles.drop("without_part"), ["fold", "symbol"], "left"
        )
        return self._with_inputs(
            joined_df,
            coalesce("profile", constant_array([0.0] * len(self.moments.classes))),
        )

    def encode_training(self, train_df: DataFrame) -> DataFrame:
        """Add ``inputs`` to the rows the encoder was fitted on, using cross-fitted profiles."""
        joined_df = with_default_fold(train_df).join(self.profiles, ["fold", "symbol"])
        # Select each row's profile right after the join to avoid copying the other ten downstream.
        with_profile_df = joined_df.withColumn(
            "profile", pushdown_barrier(get("without_part", profile_part()))
        ).drop("without_part")
        return self._with_inputs(with_profile_df, col("profile"))

    def encode_vectors(self, df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Add ``inputs`` from a ``vector`` column ordered by ``names``. Missing inputs are 0; unknown ones are ignored.

        A symbol's one-hot flag adds its profile, so a bar's features with its flag set encode the same as the bar itself.
        """
        symbol_records = [
            {"symbol": name.removeprefix(SYMBOL_FLAG_PREFIX)}
            for name in names
            if name.startswith(SYMBOL_FLAG_PREFIX)
        ]
        symbols_df = from_records(df.sparkSession, symbol_records, "symbol string")
        matched_df = self.profiles.filter("fold = 0").join(symbols_df, "symbol")
        profiles = {
            SYMBOL_FLAG_PREFIX + symbol: profile
            for symbol, profile in matched_df.select("symbol", "profile").collect()
        }
        weights = [
            [
                (
                    profiles[name][class_idx]
                    if name in profiles
                    else float(name == profile_name)
                )
                for name in names
            ]
            for class_idx, profile_name in enumerate(self.input_names[len(FEATURES) :])
        ]
        features = {
            name: expr(f"vector[{names.index(name)}]" if name in names else "0D")
            for name in FEATURES
        }
        clipped = expr(
            f"transform(vector, value -> greatest(least(value, {_MAX_FEATURE_MAGNITUDE}D), -{_MAX_FEATURE_MAGNITUDE}D))"
        )
        features_df = df.withColumns(
            {"vector": clipped, "_weights": constant_array(weights)}
        ).withColumns(features)
        profile = expr(f"transform(_weights, own -> {dot_sql('own', 'vector')})")
        return self._with_inputs(features_df, profile).drop("_weights")

    def _with_inputs(self, df: DataFrame, profile: Column) -> DataFrame:
        return (
            self.moments.standardise(df)
            .withColumn("inputs", concat("inputs", profile))
            .drop("profile")
        )


def profile_part() -> Column:
    """Hash a training row to its cross-fitting split, which is excluded when computing that row's profile."""
    return expr(f"pmod(hash(bar_ts, bar_id), {PROFILE_PARTS})")

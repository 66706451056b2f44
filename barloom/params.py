"""Pipeline parameters. Each model stores the parameters it was trained with."""

from __future__ import annotations

from dataclasses import astuple, dataclass

HOURLY = "1h"
FIVE_MINUTES = "5m"

# Model features derived from bars, in canonical order.
FEATURES = (
    "log_return",
    "range_rel",
    "body_rel",
    "ma_s",
    "ma_l",
    "ma_cross",
    "volatility",
    "rsi",
    "atr_rel",
    "bb_width",
    "volume",
)
# Prefix for one-hot symbol features: 1 for that symbol's bars, otherwise 0.
SYMBOL_FLAG_PREFIX = "sym_"
# The longest of these windows determines the warm-up period of a series.
WARMUP_WINDOWS = (
    "window_large_ma",
    "window_volatility",
    "window_rsi",
    "window_atr",
    "window_bb",
)

# Classifier families, in tie-break order.
MODEL_NAMES = ("logreg", "rf", "et", "gb", "hgbt", "mlp", "svc")


@dataclass(frozen=True)
class FeatureParams:
    """Indicator window sizes. Windows are row-based, so they span overnight breaks and data gaps."""

    window_small_ma: int = 5
    window_large_ma: int = 20
    window_volatility: int = 20
    window_rsi: int = 14
    window_atr: int = 14
    window_bb: int = 20
    rsi_eps: float = 1e-9

    def __post_init__(self) -> None:
        if not all(value > 0 for value in astuple(self)):
            raise ValueError(f"Feature parameters must be positive: {self}")

    @property
    def warmup(self) -> int:
        """Number of rows at the start of a series that are excluded from datasets."""
        return max(getattr(self, name) for name in WARMUP_WINDOWS)

    @property
    def lookback(self) -> int:
        """Number of preceding rows needed to compute a row's indicators and confirm it is past the warm-up."""
        return max(self.warmup, self.window_small_ma)


@dataclass(frozen=True)
class LabelParams:
    """Next-bar return thresholds that separate hold, buy/sell and strong buy/sell."""

    threshold_t1: float = 0.001
    threshold_t2: float = 0.003

    def __post_init__(self) -> None:
        if not 0 < self.threshold_t1 < self.threshold_t2:
            raise ValueError(f"Label thresholds must satisfy 0 < t1 < t2: {self}")


@dataclass(frozen=True)
class TrainingParams:
    """Quantiles of the absolute next-bar return used as label thresholds, and the test set fraction."""

    quantiles: tuple[float, float] = (0.40, 0.80)
    test_share: float = 0.2

    def __post_init__(self) -> None:
        if not (
            0 <= self.quantiles[0] <= self.quantiles[1] <= 1
            and 0 <= self.test_share < 1
        ):
            raise ValueError(
                f"Quantiles must rise within [0, 1], and the test share must lie in [0, 1): {self}"
            )


@dataclass(frozen=True)
class SignalParams:
    """Inclusive buy and sell thresholds for an index's weighted sentiment score."""

    buy: float = 0.5
    sell: float = -0.5


@dataclass(frozen=True)
class GateParams:
    """Inclusive thresholds that a model must meet to be promoted."""

    drift_threshold: int = 10
    f1_threshold: float = 0.20

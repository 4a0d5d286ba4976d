"""Configuration for the four pipeline stages. Defaults are the method's standard values."""

from dataclasses import dataclass
from datetime import date

from themetide.errors import InvalidSettingError

SURGE_BASES = ("volume_surge", "trading_value_surge")
FOLD_ORDERS = ("position", "date")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise InvalidSettingError(message)


@dataclass(frozen=True)
class CollectSettings:
    """Listing date that defines the ticker universe, and the inclusive date range of history to store."""

    universe_date: date = date(2024, 12, 29)
    history_start: date = date(2022, 1, 1)
    history_end: date = date(2024, 12, 31)

    def __post_init__(self) -> None:
        _require(
            self.history_start <= self.history_end,
            "history_start must not be after history_end",
        )


@dataclass(frozen=True)
class ClusterSettings:
    """Correlation window in trading days, number of clusters, and minimum cluster size.

    Exact linkage compares every pair of tickers; ``approximate`` scales linearly with the number of tickers.
    With ``keep_gaps``, a missing price produces a missing return instead of a return of 0.
    """

    correlation_window: int = 60
    n_clusters: int = 15
    min_size: int = 2
    approximate: bool = False
    keep_gaps: bool = False

    def __post_init__(self) -> None:
        _require(self.correlation_window >= 2, "correlation_window must be at least 2")
        _require(self.n_clusters >= 1, "n_clusters must be at least 1")


@dataclass(frozen=True)
class SignalSettings:
    """Surge baseline window in rows, and thresholds for a theme's energy and quality signals."""

    surge_window: int = 20
    energy_threshold: float = 2.0
    quality_threshold: float = 0.05
    energy_basis: str = "volume_surge"

    def __post_init__(self) -> None:
        _require(self.surge_window >= 2, "surge_window must be at least 2")
        _require(
            self.energy_basis in SURGE_BASES,
            f"energy_basis must be one of {SURGE_BASES}",
        )


@dataclass(frozen=True)
class ModelSettings:
    """Feature, label, cross-validation and gradient boosting settings for the surge model.

    A theme-day is labeled positive if the sum of the next ``horizon`` returns reaches ``surge_return``. Days with
    unknown forward returns are labeled negative unless ``drop_unlabeled`` is set. ``fold_order="date"`` validates
    only on dates after the training data.
    """

    feature_window: int = 5
    horizon: int = 5
    surge_return: float = 0.03
    drop_unlabeled: bool = False
    n_folds: int = 5
    fold_order: str = "position"
    n_trees: int = 100
    tree_depth: int = 3
    learning_rate: float = 0.1
    seed: int = 42

    def __post_init__(self) -> None:
        for name in ("feature_window", "horizon", "n_folds", "n_trees", "tree_depth"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        _require(
            self.fold_order in FOLD_ORDERS, f"fold_order must be one of {FOLD_ORDERS}"
        )


@dataclass(frozen=True)
class RunSettings:
    """Settings for all four pipeline stages."""

    collect: CollectSettings = CollectSettings()
    cluster: ClusterSettings = ClusterSettings()
    signals: SignalSettings = SignalSettings()
    model: ModelSettings = ModelSettings()


# A short ticker list supports only a few broad themes.
BROAD_THEMES = ClusterSettings(n_clusters=5)

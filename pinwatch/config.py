"""Audit thresholds and configuration."""

from dataclasses import dataclass


@dataclass(frozen=True)
class AuditConfig:
    """Tunable audit parameters. The defaults are the standard audit rules."""

    # Alerts: a month is imbalanced above `sync_gap`, and its volume determines the tier.
    sync_gap: float = 0.8
    watchlist_volume: int = 200
    critical_volume: int = 500
    min_ghost_months: int = 2

    # Quantiles over pincode-months: the two churn thresholds and the distress cap.
    churn_top10: float = 0.90
    churn_top25: float = 0.75
    distress_cap: float = 0.95

    # Quantiles over pincodes used to classify a profile as high or low.
    high_quantile: float = 0.75
    low_quantile: float = 0.25

    # Fixed classification thresholds for the profile class counts and the charts.
    chronic_churn: float = 0.5
    distress_boundary: float = 1.0
    still_enrolling: float = 0.04

    # K-means: run `starts` initialisations and keep the best fit.
    seed: int = 42
    starts: int = 10

    # Charts. The start and end months of the school season are inclusive.
    histogram_bins: int = 15
    density_points: int = 200
    season_start: str = "2025-09"
    season_end: str = "2025-11"

    def __post_init__(self) -> None:
        fraction_fields = (
            "sync_gap",
            "churn_top10",
            "churn_top25",
            "distress_cap",
            "high_quantile",
            "low_quantile",
        )
        for name in fraction_fields:
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"{name} must lie between 0 and 1")
        minimums = {
            "min_ghost_months": 1,
            "starts": 1,
            "histogram_bins": 1,
            "density_points": 2,
        }
        for name, minimum in minimums.items():
            if getattr(self, name) < minimum:
                raise ValueError(f"{name} must be at least {minimum}")
        if self.watchlist_volume > self.critical_volume:
            raise ValueError("watchlist_volume must not exceed critical_volume")


DEFAULTS = AuditConfig()

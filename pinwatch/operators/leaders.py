"""The four top-ten leaderboards in the behavioural report."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pinwatch.config import AuditConfig
from pinwatch.operators import profiles
from pinwatch.operators.ranking import top_n


@dataclass(frozen=True)
class Leaderboard:
    """A ranking of pincodes by a facet's `score` column; `shown` lists the columns to display."""

    facet: Callable[[AuditConfig], profiles.ProfileFacet]
    score: str
    shown: Sequence[str]
    lowest: bool = False

    def of(self, profiles_df: DataFrame, n: int = 10) -> DataFrame:
        """Return the top `n` pincodes profiled with this facet; ties go to the smaller pincode."""
        return top_n(
            profiles_df.select("pincode", *self.shown),
            self.score,
            n,
            lowest=self.lowest,
        )


LEADERBOARDS = {
    "top_churn": Leaderboard(
        profiles.churn, "top10_frac", ("months_total", "top10_count", "top10_frac")
    ),
    "top_distress": Leaderboard(
        profiles.distress,
        "median_bdr",
        ("biometric_only_frac", "median_bdr", "high_bdr", "high_bio_only"),
    ),
    "lowest_compliance": Leaderboard(
        profiles.compliance,
        "mean_cbcr",
        ("months_total", "mean_cbcr", "median_cbcr", "low_cbcr"),
        lowest=True,
    ),
    "top_enrolling": Leaderboard(
        profiles.saturation,
        "median_enrol_sat",
        ("months_total", "median_enrol_sat", "mean_new_enrol", "is_saturated"),
    ),
}

"""Alert rules for any DataFrame with `sgi_score` and `total_txn` columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from pinwatch.config import DEFAULTS, AuditConfig


def is_imbalanced(config: AuditConfig = DEFAULTS) -> Column:
    """Flag rows above the sync gap threshold. All other rows are healthy regardless of volume."""
    return col("sgi_score") > config.sync_gap


def is_critical(config: AuditConfig = DEFAULTS) -> Column:
    """Flag "ghost months": imbalanced rows with enough volume to warrant a physical audit."""
    return is_imbalanced(config) & (col("total_txn") > config.critical_volume)


def is_watchlist(config: AuditConfig = DEFAULTS) -> Column:
    """Flag imbalanced rows between the watchlist and critical volume thresholds, inclusive."""
    in_volume_range = col("total_txn").between(
        config.watchlist_volume, config.critical_volume
    )
    return is_imbalanced(config) & in_volume_range


def alert_tier(config: AuditConfig = DEFAULTS, default: str | None = None) -> Column:
    """Classify a row as `critical` or `watchlist`, or return `default` if it raises no alert."""
    tier_expr = when(is_critical(config), "critical").when(
        is_watchlist(config), "watchlist"
    )
    return tier_expr.otherwise(default)


def tier(config: AuditConfig = DEFAULTS) -> Column:
    """Classify a row as `healthy`, `critical`, `watchlist` or `low_volume`.

    `low_volume` rows are imbalanced but have too few transactions to raise an alert.
    """
    return when(is_imbalanced(config), alert_tier(config, "low_volume")).otherwise(
        "healthy"
    )

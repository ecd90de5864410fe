"""Detect ghost months (heavily imbalanced update feeds) and the pincodes where they recur."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    expr,
    inline,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.aggregates import sum_or_zero
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.tiers import is_critical, is_imbalanced, is_watchlist, tier
from pinwatch.operators.ranking import top_n, with_rank
from pinwatch.schemas import ALERT_MONTHS, FEEDS, PANEL_KEY

_RANKED_ALERT_COLUMNS = (
    "month",
    "pincode",
    "bio_total",
    "demo_total",
    "sgi_score",
    "total_txn",
)


def critical_months(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return imbalanced months with enough volume to warrant a physical audit."""
    return scored.where(is_critical(config)).select(*ALERT_MONTHS)


def watchlist_months(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return imbalanced months with moderate volume, which trigger an automatic alert."""
    return scored.where(is_watchlist(config)).select(*ALERT_MONTHS)


def healthy_months(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return months with balanced update feeds, regardless of volume."""
    return scored.where(~is_imbalanced(config)).select(*ALERT_MONTHS)


def top_alerts_by_volume(alerts: DataFrame, n: int = 10) -> DataFrame:
    """Return the top `n` critical or watchlist months by volume."""
    return top_n(alerts.select(*_RANKED_ALERT_COLUMNS), "total_txn", n, ties=PANEL_KEY)


def rank_alerts(alerts: DataFrame) -> DataFrame:
    """Rank all critical or watchlist months by descending volume."""
    ranked = with_rank(
        alerts.select(*_RANKED_ALERT_COLUMNS), [desc("total_txn"), *PANEL_KEY]
    )
    return ranked.select("rank_no", *_RANKED_ALERT_COLUMNS)


def alert_points(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return both update totals and the tier of each month, excluding low-volume imbalances."""
    points = scored.select(
        *PANEL_KEY, "bio_total", "demo_total", tier(config).alias("tier")
    )
    return points.where(col("tier") != "low_volume")


def repeat_offenders(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return the audit targets: pincodes with enough critical months, consecutive or not.

    `ghost_months` counts those months and `ghost_txn` sums their volume.
    """
    return (
        scored.where(is_critical(config))
        .groupBy("pincode")
        .agg(*alias_columns(ghost_months=count("*"), ghost_txn=F.sum("total_txn")))
        .where(col("ghost_months") >= config.min_ghost_months)
    )


def rank_targets(targets: DataFrame) -> DataFrame:
    """Rank all audit targets by descending ghost month count."""
    return with_rank(targets, [desc("ghost_months"), "pincode"])


def detection_summary(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return one row of imbalance statistics, tier coverage, alert counts and target counts."""
    volume = col("total_txn")
    critical = is_critical(config)
    # Only critical months need their pincode; all others pre-aggregate to one row per task.
    partial_aggs = scored.groupBy(when(critical, col("pincode"))).agg(
        *alias_columns(
            months=count("*"),
            min_sgi=F.min("sgi_score"),
            max_sgi=F.max("sgi_score"),
            sum_sgi=F.sum("sgi_score"),
            above_watchlist=count_if(volume > config.watchlist_volume),
            above_critical=count_if(volume > config.critical_volume),
            imbalanced=count_if(is_imbalanced(config)),
            critical=count_if(critical),
            watchlist=count_if(is_watchlist(config)),
        )
    )
    total_months = F.sum("months")
    is_target = col("critical") >= config.min_ghost_months
    coverage = {
        f"pct_above_{config.watchlist_volume}": F.sum("above_watchlist")
        / total_months
        * 100,
        f"pct_above_{config.critical_volume}": F.sum("above_critical")
        / total_months
        * 100,
    }
    return partial_aggs.agg(
        *alias_columns(
            panel_rows=sum_or_zero("months"),
            min_sgi=F.min("min_sgi"),
            max_sgi=F.max("max_sgi"),
            mean_sgi=F.sum("sum_sgi") / total_months,
            **coverage,
            imbalanced_months=sum_or_zero("imbalanced"),
            critical_months=sum_or_zero("critical"),
            watchlist_months=sum_or_zero("watchlist"),
            ghost_instances=sum_or_zero("critical") + sum_or_zero("watchlist"),
            audit_targets=count_if(is_target),
            max_ghost_months=F.max(when(is_target, col("critical"))),
        )
    )


def silent_feed_months(scored: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Return active months in which a feed's total is 0, flagging those scored as imbalanced."""
    zero_feed_names = [when(col(feed.total) == 0, feed.name) for feed in FEEDS.values()]
    return (
        scored.where(col("total_txn") >= config.watchlist_volume)
        .select(
            *PANEL_KEY,
            "total_txn",
            concat_ws(",", *zero_feed_names).alias("silent_feeds"),
            is_imbalanced(config).alias("alerted"),
        )
        .where(col("silent_feeds") != "")
    )


def threshold_sensitivity(
    scored: DataFrame,
    gap_pcts: Sequence[int] = (70, 80, 90),
    min_volumes: Sequence[int] = (200, 500, 1000),
    min_months: Sequence[int] = (1, 2, 3),
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Count critical months and audit targets for every combination of thresholds in one pass.

    `kept_targets` counts the targets that also qualify under `config`.
    """
    thresholds = {
        f"months_{gap}_{volume}": (gap, volume)
        for gap, volume in product(gap_pcts, min_volumes)
    }
    per_pincode = (
        scored.where(col("sgi_score") > min(min(gap_pcts) / 100, config.sync_gap))
        .where(col("total_txn") > min(*min_volumes, config.critical_volume))
        .groupBy("pincode")
        .agg(
            (count_if(is_critical(config)) >= config.min_ghost_months).alias(
                "is_target"
            ),
            *[
                expr(
                    f"count_if(sgi_score > {gap} / 100 and total_txn > {volume}) as {count_col}"
                )
                for count_col, (gap, volume) in thresholds.items()
            ],
        )
    )
    outcomes = [
        expr(f"""struct(
                {gap} as gap_pct, {volume} as min_volume, {min_count} as min_months,
                coalesce(sum({count_col}), 0) as critical_months,
                count_if({count_col} >= {min_count}) as audit_targets,
                count_if({count_col} >= {min_count} and is_target) as kept_targets)""")
        for (count_col, (gap, volume)), min_count in product(
            thresholds.items(), min_months
        )
    ]
    return per_pincode.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )

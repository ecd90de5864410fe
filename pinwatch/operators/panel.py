"""The panel: one row for each pincode and month in which any feed reported.

The feeds are lined up by one aggregation over their union instead of by outer joins. That takes a
single shuffle, and a hot pincode shrinks to one row per month in each task before it. The same
aggregation runs on streams.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from pinwatch.functions import metrics
from pinwatch.functions.aggregates import sum_or_zero, sum_columns
from pinwatch.functions.columns import alias_columns
from pinwatch.functions.dates import format_month, month_start
from pinwatch.operators.feed_rows import is_usable
from pinwatch.schemas import COUNT_COLUMNS, FEEDS, MEASURES, PANEL_KEY
from pinwatch.workspace import checkpoint


def per_month(
    rows: DataFrame, aggregates: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows by pincode and month. The month becomes text only after the shuffle."""
    grouped = rows.groupBy(*by, "pincode", month_start("activity_day").alias("month"))
    return grouped.agg(*aggregates).withColumn("month", format_month("month"))


def with_measures(rows: DataFrame, elsewhere: str = "0") -> DataFrame:
    """Add the seven measures to feed rows: a row's counts in its feed's, `elsewhere` in the others.

    Kept out of the aggregation, this projection is folded into each feed's scan.
    """
    measures = [
        f"if(feed = '{feed.name}', coalesce({count}, 0), {elsewhere}) as {measure}"
        for feed in FEEDS.values()
        for measure, count in feed.measures.items()
    ]
    return rows.selectExpr("*", *measures)


def with_feed_indicators(rows: DataFrame) -> DataFrame:
    """Add a column named for each feed, which is 1 in that feed's rows and 0 in the others."""
    return rows.selectExpr(
        "*", *[f"if(feed = '{name}', 1L, 0L) as {name}" for name in FEEDS]
    )


def daily_sums(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Shrink the usable rows to one per feed, pincode, day and `by`, noting their `source_rows`."""
    days = rows.where(is_usable()).groupBy("feed", "pincode", "activity_day", *by)
    sums = [sum_or_zero(name).alias(name) for name in COUNT_COLUMNS]
    return days.agg(*sums, F.count("*").alias("source_rows"))


def monthly_sums(rows: DataFrame) -> DataFrame:
    """Each feed's counts by pincode and month, with the rows and distinct days behind them."""
    # One bit per day of the month counts the distinct days without a second shuffle.
    reported_days = expr("bigint(bit_count(bit_or(shiftleft(1L, day(activity_day)))))")
    sums = {name: sum_or_zero(name) for name in COUNT_COLUMNS}
    aggregates = alias_columns(
        **sums, source_rows=F.count("*"), reported_days=reported_days
    )
    return per_month(rows.where(is_usable()), aggregates, by=["feed"])


def align_feeds(rows: DataFrame) -> DataFrame:
    """The monthly measures side by side: null where a feed sent nothing, 0 where it sent zeros."""
    present = " + ".join(
        f"int({feed.prefix}_adult is not null)" for feed in FEEDS.values()
    )
    aligned = per_month(
        with_measures(rows.where(is_usable()), "null"), sum_columns(MEASURES)
    )
    return aligned.withColumn("feeds_present", expr(present))


def with_feed_totals(sums: DataFrame) -> DataFrame:
    """Put each feed's total after its measures. Other columns move to the end."""
    counts = []
    for feed in FEEDS.values():
        counts += [*feed.measures, f"{' + '.join(feed.measures)} as {feed.total}"]
    others = [name for name in sums.columns if name not in (*PANEL_KEY, *MEASURES)]
    return sums.selectExpr(*PANEL_KEY, *counts, *others)


def build_master_panel(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The twelve-column panel of the usable rows, or one such panel for each value of `by`.

    Repeated rows add up, nothing is null, and a month without any row stays absent.
    """
    return with_feed_totals(
        per_month(with_measures(rows.where(is_usable())), sum_columns(MEASURES), by)
    )


def aggregate_monthly_totals(rows: DataFrame) -> DataFrame:
    """The panel's counts summed over all pincodes. Each task shuffles one row per month."""
    return build_master_panel(
        rows.where(is_usable()).withColumn("pincode", lit(0))
    ).drop("pincode")


def build_panel_with_reject_counts(
    rows: DataFrame, reasons: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """The panel, and the unusable rows counted by the columns `reasons`, from a single scan.

    Both results are checkpointed. The count is named `set_aside`.
    """
    usable = is_usable()
    # Usable rows keep only their place in the panel, and the others only their reasons.
    keyed = with_measures(rows).withColumns(
        {
            **{name: when(usable, col(name)) for name in ("pincode", "activity_day")},
            **{name: when(~usable, col(name)) for name in reasons},
        }
    )
    groups = checkpoint(
        per_month(keyed, [*sum_columns(MEASURES), F.count("*").alias("size")], reasons)
    )
    placed = col("pincode").isNotNull()
    set_aside = groups.where(~placed).selectExpr(*reasons, "size as set_aside")
    return with_feed_totals(groups.where(placed).drop(*reasons, "size")), set_aside


def add_imbalance_score(totals: DataFrame) -> DataFrame:
    """Add `total_txn` and `sgi_score`, on which alerts rest, to rows with the three feed totals."""
    return totals.withColumns(
        {"total_txn": metrics.total_txn(), "sgi_score": metrics.sync_gap()}
    )


def score_panel(panel: DataFrame) -> DataFrame:
    """Add the volume, the feed imbalance and the four behavioural ratios to each panel row."""
    return add_imbalance_score(panel).withColumns(
        {
            "identity_churn": metrics.identity_churn(),
            "bio_distress": metrics.bio_distress(),
            "enrol_saturation": metrics.enrol_saturation(),
            "cbcr": metrics.child_compliance(),
        }
    )

"""Build the behavioural report using only the published panel."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators import distributions, profiles, zones
from pinwatch.operators.leaders import LEADERBOARDS
from pinwatch.operators.panel import score_panel
from pinwatch.plans.common import run_concurrently
from pinwatch.plans.consolidate import build_panel
from pinwatch.sources.feeds import FeedLocations
from pinwatch.sources.reports import PANEL
from pinwatch.sources.tables import save_table
from pinwatch.workspace import checkpoint


def publish_profile_report(
    spark: SparkSession,
    panel_path: str,
    report_dir: str,
    config: AuditConfig = DEFAULTS,
    feeds: FeedLocations | None = None,
) -> DataFrame:
    """Publish cut-offs, distributions, class counts and the four top-ten lists as Parquet.

    Each list is saved with all its columns. Returns the `figures` table, which holds the whole
    report in long format: `section`, `item`, `pincode` and `figure`. If `feeds` is given, the
    panel is built first; otherwise no feed is read.
    """
    if feeds is not None:
        build_panel(spark, feeds, panel_path)
    panel = checkpoint(PANEL.read(spark, panel_path))
    results = run_concurrently(
        spark,
        profiled=lambda: profiles.profile_pincodes(
            panel, profiles.combine_all_facets(config)
        ),
        baselines=lambda: profiles.compute_profile_baselines(panel, config),
        ratios=lambda: distributions.describe_ratios(score_panel(panel)),
    )

    def write_leaderboard(name: str) -> DataFrame:
        saved_df = save_table(
            LEADERBOARDS[name].of(results["profiled"]), f"{report_dir}/{name}"
        )
        return saved_df.selectExpr(
            f"'{name}'", "string(rank_no)", "pincode", LEADERBOARDS[name].score
        )

    class_counts = zones.count_profile_classes(results["profiled"], config)
    sections = [
        _unpivot_metrics(results["baselines"].withColumn("section", lit("baselines"))),
        _unpivot_metrics(class_counts.withColumn("section", lit("census"))),
        _unpivot_metrics(results["ratios"].withColumnRenamed("metric", "section")),
        *run_concurrently(
            spark, **{name: partial(write_leaderboard, name) for name in LEADERBOARDS}
        ).values(),
    ]
    return save_table(
        reduce(DataFrame.union, sections).repartition(1), f"{report_dir}/figures"
    )


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    """Unpivot every column except `section` into `item` and `figure` rows."""
    unpivoted_df = metrics_df.unpivot("section", None, "item", "figure")
    return unpivoted_df.selectExpr(
        "section", "item", "bigint(null) as pincode", "figure"
    )

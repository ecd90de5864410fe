"""Shared input configuration and data loaders for the queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.operators.feed_rows import union_feeds
from pinwatch.operators.panel import (
    build_master_panel,
    aggregate_monthly_totals,
    add_imbalance_score,
    score_panel,
)
from pinwatch.operators.profiles import ProfileFacet, combine, profile_pincodes
from pinwatch.plans.audit import AuditFolder
from pinwatch.plans.consolidate import build_panel
from pinwatch.sources.feeds import FeedLocations, read_feeds
from pinwatch.sources.reports import PANEL
from pinwatch.sources.tables import read_table
from pinwatch.workspace import new_scratch_folder


@dataclass(frozen=True)
class Inputs:
    """Input locations and audit thresholds for a query.

    `feeds` overrides the feeds in `data_dir`, for example with CSV exports. If `panel` is set,
    queries that need only monthly aggregates read that saved panel instead of the raw feeds.
    """

    data_dir: str | None = None
    feeds: FeedLocations | None = None
    panel: str | None = None
    config: AuditConfig = DEFAULTS


# A string is treated as a data directory, using its feeds and the default thresholds.
Source = str | Inputs


def _as_inputs(source: Source) -> Inputs:
    return source if isinstance(source, Inputs) else Inputs(source)


def _require_data_dir(source: Source, required_data: str) -> str:
    if (data_dir := _as_inputs(source).data_dir) is None:
        raise FileNotFoundError(f"this query needs a data folder with {required_data}")
    return data_dir


def get_audit_config(source: Source) -> AuditConfig:
    """Return the source's audit configuration."""
    return _as_inputs(source).config


def get_feed_locations(source: Source) -> FeedLocations:
    """Return the locations of the three raw feeds."""
    return _as_inputs(source).feeds or _require_data_dir(source, "the raw feeds")


def load_table(spark: SparkSession, source: Source, table_name: str) -> DataFrame:
    """Load a non-feed table from the data directory."""
    return read_table(spark, _require_data_dir(source, table_name), table_name)


def load_feeds(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Load the three raw feeds, keyed by feed name."""
    return read_feeds(spark, get_feed_locations(source))


def load_rows(spark: SparkSession, source: Source) -> DataFrame:
    """Load the three raw feeds and union them under a common schema."""
    return union_feeds(load_feeds(spark, source))


def load_panel(spark: SparkSession, source: Source) -> DataFrame:
    """Read the saved panel if one is configured, otherwise build it from the feeds."""
    panel_path = _as_inputs(source).panel
    return (
        PANEL.read(spark, panel_path)
        if panel_path
        else build_master_panel(load_rows(spark, source))
    )


def load_scored(spark: SparkSession, source: Source) -> DataFrame:
    """Load the panel and add its score columns."""
    return score_panel(load_panel(spark, source))


def load_volumes(spark: SparkSession, source: Source) -> DataFrame:
    """Load rows that sum to each month's counts and `total_txn`, without grouping by pincode."""
    panel_path = _as_inputs(source).panel
    totals_df = (
        PANEL.read(spark, panel_path)
        if panel_path
        else aggregate_monthly_totals(load_rows(spark, source))
    )
    return add_imbalance_score(totals_df)


def load_profiles(
    spark: SparkSession, source: Source, *facets: ProfileFacet
) -> DataFrame:
    """Profile each pincode on the given facets, including the cutoff values."""
    return profile_pincodes(load_panel(spark, source), combine(*facets))


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> AuditFolder:
    """Return the given output folder, defaulting to a new scratch folder."""
    return AuditFolder(out_dir or new_scratch_folder(spark))


def ensure_saved_panel(
    spark: SparkSession, source: Source, output_folder: AuditFolder
) -> str:
    """Return the saved panel's path, first writing it to `output_folder` if the source has none."""
    if panel_path := _as_inputs(source).panel:
        return panel_path
    build_panel(spark, get_feed_locations(source), output_folder.panel)
    return output_folder.panel

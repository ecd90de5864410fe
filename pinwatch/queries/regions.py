"""District- and state-level audit queries, based on the pincode directory."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.operators import districts
from pinwatch.operators.features import pin_features
from pinwatch.plans.profile import summarize_districts
from pinwatch.queries.inputs import (
    Source,
    load_panel,
    load_scored,
    load_table,
    resolve_output_folder,
    get_audit_config,
)


def district_pin_summary(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write the pincode summary by district, comparing each pincode to its district's baseline."""
    path = f"{resolve_output_folder(spark, out_dir).root}/district_summary"
    panel = load_panel(spark, source)
    directory = _load_pincode_directory(spark, source)
    return summarize_districts(panel, directory, path, get_audit_config(source))


def district_key_results(spark: SparkSession, source: Source) -> DataFrame:
    """Return volume baselines, alert counts, audit target counts and peak month per district."""
    scored = load_scored(spark, source)
    return districts.key_results(
        scored, *_places(spark, source), get_audit_config(source)
    )


def district_audit_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten highest-priority audit targets in each district."""
    scored = load_scored(spark, source)
    return districts.audit_worklist(
        scored, _load_pincode_directory(spark, source), config=get_audit_config(source)
    )


def district_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Fit and label the four segments separately for each district."""
    features = pin_features(load_scored(spark, source), get_audit_config(source))
    return districts.district_segments(
        features, _load_pincode_directory(spark, source), get_audit_config(source)
    )


def regional_monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up monthly volume and critical alerts to district, state and country level."""
    scored = load_scored(spark, source)
    return districts.regional_trend(
        scored, *_places(spark, source), get_audit_config(source)
    )


def directory_mismatches(spark: SparkSession, source: Source) -> DataFrame:
    """Find reporting pincodes with no known district, and directory entries that never report."""
    return districts.directory_mismatches(
        load_scored(spark, source), *_places(spark, source)
    )


def outage_screened_targets(spark: SparkSession, source: Source) -> DataFrame:
    """Flag whether each audit target still qualifies after excluding district-wide outages."""
    scored = load_scored(spark, source)
    return districts.outage_screened_targets(
        scored, _load_pincode_directory(spark, source), get_audit_config(source)
    )


def audit_dossier(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per audit target, with its alert history, behavioural flags and location."""
    scored = load_scored(spark, source)
    return districts.audit_dossier(
        scored, *_places(spark, source), get_audit_config(source)
    )


def _load_pincode_directory(spark: SparkSession, source: Source) -> DataFrame:
    return load_table(spark, source, "pincode_directory")


def _places(spark: SparkSession, source: Source) -> tuple[DataFrame, DataFrame]:
    return _load_pincode_directory(spark, source), load_table(
        spark, source, "districts"
    )

"""Pincode behaviour queries: identity churn, biometric distress, child compliance, saturation."""

from pyspark.sql import DataFrame, SparkSession

from pinwatch.functions.metrics import distress_ratio
from pinwatch.operators import distributions, profiles, zones
from pinwatch.operators.leaders import LEADERBOARDS, Leaderboard
from pinwatch.operators.quantiles import approx_quantiles
from pinwatch.plans.profile import summarize_pincodes
from pinwatch.plans.profile_report import publish_profile_report
from pinwatch.queries.inputs import (
    Source,
    load_panel,
    load_profiles,
    load_scored,
    resolve_output_folder,
    ensure_saved_panel,
    get_audit_config,
)
from pinwatch.sources.reports import PIN_SUMMARY


def build_pin_summary(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Profile every pincode from the published panel, and return the saved summary."""
    out = resolve_output_folder(spark, out_dir)
    summarize_pincodes(
        spark,
        ensure_saved_panel(spark, source, out),
        out.summary,
        get_audit_config(source),
    )
    return PIN_SUMMARY.read(spark, out.summary)


def build_profile_report(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Write cut-offs, distributions, class counts and top-ten lists from the published panel."""
    out = resolve_output_folder(spark, out_dir)
    panel_path = ensure_saved_panel(spark, source, out)
    return publish_profile_report(
        spark, panel_path, f"{out.root}/profile_report", get_audit_config(source)
    )


def churn_months(spark: SparkSession, source: Source) -> DataFrame:
    """Return identity churn per pincode-month, flagging the overall top decile and quartile."""
    return profiles.build_monthly_report(
        load_panel(spark, source), profiles.churn(get_audit_config(source))
    )


def capped_distress(spark: SparkSession, source: Source) -> DataFrame:
    """Return distress ratios per pincode-month, capping outliers and flagging undefined ratios."""
    return profiles.build_monthly_report(
        load_panel(spark, source), profiles.distress(get_audit_config(source))
    )


def churn_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return how often each pincode is in the top decile and quartile of monthly identity churn."""
    return profiles.build_pincode_report(
        load_panel(spark, source), profiles.churn(get_audit_config(source))
    )


def distress_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return biometric distress per pincode, flagging the top intensity and frequency quartiles."""
    return profiles.build_pincode_report(
        load_panel(spark, source), profiles.distress(get_audit_config(source))
    )


def compliance_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return child biometric compliance per pincode, flagging the bottom quartile."""
    return profiles.build_pincode_report(
        load_panel(spark, source), profiles.compliance(get_audit_config(source))
    )


def saturation_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return the new enrolment share per pincode, flagging the bottom quartile as saturated."""
    return profiles.build_pincode_report(
        load_panel(spark, source), profiles.saturation(get_audit_config(source))
    )


def profile_baselines(spark: SparkSession, source: Source) -> DataFrame:
    """Return the month-level churn cut-offs and the distress cap used to build the profiles."""
    return profiles.compute_profile_baselines(
        load_panel(spark, source), get_audit_config(source)
    )


def metric_describe(spark: SparkSession, source: Source) -> DataFrame:
    """Return summary statistics for monthly child compliance and enrolment share."""
    return distributions.describe_ratios(load_scored(spark, source))


def danger_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Return pincodes flagged for biometric danger by the relative rule, absolute rule or both."""
    return zones.find_danger_zones(
        distress_profile(spark, source), get_audit_config(source)
    )


def churn_distress_zones(spark: SparkSession, source: Source) -> DataFrame:
    """Classify pincodes by churn and distress to distinguish migration from biometric problems."""
    config = get_audit_config(source)
    profiles_df = load_profiles(
        spark, source, profiles.churn(config), profiles.distress(config)
    )
    return zones.assign_churn_distress_zones(profiles_df)


def profile_census(spark: SparkSession, source: Source) -> DataFrame:
    """Return the pincode count for each behavioural class, with the cut-offs used."""
    config = get_audit_config(source)
    return zones.count_profile_classes(
        load_profiles(spark, source, profiles.combine_all_facets(config)), config
    )


def top_churn(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten pincodes with the highest share of months in the top identity churn decile."""
    return _load_top_ten(spark, source, LEADERBOARDS["top_churn"])


def top_distress(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten pincodes with the highest median biometric distress."""
    return _load_top_ten(spark, source, LEADERBOARDS["top_distress"])


def lowest_compliance(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten pincodes with the lowest child biometric compliance."""
    return _load_top_ten(spark, source, LEADERBOARDS["lowest_compliance"])


def top_enrolling(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ten pincodes with the highest new enrolment share of total activity."""
    return _load_top_ten(spark, source, LEADERBOARDS["top_enrolling"])


def approx_metric_cutoffs(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate month-level percentiles of volume, churn and distress in a single pass."""
    monthly_df = load_scored(spark, source).withColumn("bdr", distress_ratio())
    percentiles = {
        "total_txn": distributions.VOLUME_PERCENTS,
        "identity_churn": [75, 90],
        "bdr": [95],
    }
    return distributions.estimate_percentiles(monthly_df, percentiles)


def approx_profile_flags(spark: SparkSession, source: Source) -> DataFrame:
    """Return churn counts, compliance and saturation flags, and the approximate cut-offs used."""
    facet_builders = (profiles.churn, profiles.compliance, profiles.saturation)
    facets = profiles.combine(
        *(builder(get_audit_config(source)) for builder in facet_builders)
    )
    profiles_df = profiles.profile_pincodes(
        load_panel(spark, source), facets, method=approx_quantiles
    )
    return profiles_df.selectExpr(
        "pincode",
        "months_total",
        "mean_cbcr",
        "median_enrol_sat",
        "churn_p90 as churn_cutoff",
        "cbcr_cutoff",
        "saturation_cutoff",
        "top10_count",
        "low_cbcr",
        "is_saturated",
    )


def _load_top_ten(
    spark: SparkSession, source: Source, leaders: Leaderboard
) -> DataFrame:
    return leaders.of(
        load_profiles(spark, source, leaders.facet(get_audit_config(source)))
    )

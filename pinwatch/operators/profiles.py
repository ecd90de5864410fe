"""Behavioural profiles of pincodes, flagged against peer-group percentiles.

A profile has four facets: churn, distress, compliance and saturation. Each follows the same
steps: compare monthly values with panel-wide cut-offs, aggregate per pincode, and compare the
results with pincode-level cut-offs. Any combination of facets shares these passes and one shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, expr, first

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions import metrics
from pinwatch.functions.aggregates import mean_of_months, median_of_months
from pinwatch.functions.columns import null_as_false, alias_columns
from pinwatch.functions.numbers import clip_upper
from pinwatch.operators.quantiles import (
    Quantile,
    QuantileMethod,
    Quantiles,
    exact_quantiles,
    with_quantiles,
)
from pinwatch.schemas import PANEL_KEY, PIN_SUMMARY


@dataclass(frozen=True)
class ProfileFacet:
    """Column definitions for one profile facet. Each step may use columns from earlier steps."""

    month_values: Mapping[str, Column]
    month_cutoffs: Quantiles = field(default_factory=dict)
    month_verdicts: Mapping[str, Column] = field(default_factory=dict)
    pin_values: Mapping[str, Column] = field(default_factory=dict)
    pin_cutoffs: Quantiles = field(default_factory=dict)
    pin_flags: Mapping[str, Column] = field(default_factory=dict)


def churn(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Build the facet for how often monthly identity churn is in the top decile and quartile."""
    top10 = count_if("ici_top10")
    top25 = count_if("ici_top25")
    return ProfileFacet(
        month_values={"identity_churn": metrics.identity_churn()},
        month_cutoffs={
            "churn_p90": Quantile("identity_churn", config.churn_top10),
            "churn_p75": Quantile("identity_churn", config.churn_top25),
        },
        month_verdicts={
            "ici_top10": expr("identity_churn >= churn_p90"),
            "ici_top25": expr("identity_churn >= churn_p75"),
        },
        pin_values={
            "top10_count": top10,
            "top25_count": top25,
            "top10_frac": _fraction_of_months(top10),
            "top25_frac": _fraction_of_months(top25),
        },
    )


def distress(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Build the facet for how much and how often adult biometric updates lack demographic ones."""
    biometric_only = count_if("biometric_only")
    return ProfileFacet(
        month_values={
            "biometric_only": metrics.biometric_only(),
            "bdr_valid": metrics.distress_ratio(),
        },
        month_cutoffs={"bdr_cap": Quantile("bdr_valid", config.distress_cap)},
        month_verdicts={"bdr_capped": clip_upper(col("bdr_valid"), col("bdr_cap"))},
        pin_values={
            "biometric_only_count": biometric_only,
            "biometric_only_frac": _fraction_of_months(biometric_only),
            "median_bdr": median_of_months("bdr_capped"),
            "mean_bdr": mean_of_months("bdr_capped"),
        },
        pin_cutoffs={
            "bdr_cutoff": Quantile("median_bdr", config.high_quantile),
            "bio_only_cutoff": Quantile("biometric_only_frac", config.high_quantile),
        },
        pin_flags={
            "high_bdr": null_as_false(expr("median_bdr >= bdr_cutoff")),
            "high_bio_only": expr("biometric_only_frac >= bio_only_cutoff"),
        },
    )


def compliance(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Build the facet for child biometric update compliance. A month without children scores 0."""
    return ProfileFacet(
        month_values={"cbcr": metrics.child_compliance()},
        pin_values={
            "mean_cbcr": mean_of_months("cbcr"),
            "median_cbcr": median_of_months("cbcr"),
        },
        pin_cutoffs={"cbcr_cutoff": Quantile("mean_cbcr", config.low_quantile)},
        pin_flags={"low_cbcr": expr("mean_cbcr <= cbcr_cutoff")},
    )


def saturation(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Build the facet for new enrolments as a share of a pincode's activity."""
    return ProfileFacet(
        month_values={
            "enrol_sat": metrics.enrol_saturation(),
            "new_enrol": col("enrol_total"),
        },
        pin_values={
            "mean_enrol_sat": mean_of_months("enrol_sat"),
            "median_enrol_sat": median_of_months("enrol_sat"),
            "mean_new_enrol": avg("new_enrol"),
        },
        pin_cutoffs={
            "saturation_cutoff": Quantile("median_enrol_sat", config.low_quantile)
        },
        pin_flags={"is_saturated": expr("median_enrol_sat <= saturation_cutoff")},
    )


def combine(*facets: ProfileFacet) -> ProfileFacet:
    """Merge several facets into one."""
    steps = {
        step.name: {
            name: item
            for facet in facets
            for name, item in getattr(facet, step.name).items()
        }
        for step in fields(ProfileFacet)
    }
    return ProfileFacet(**steps)


def combine_all_facets(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Merge the churn, distress, compliance and saturation facets."""
    return combine(
        churn(config), distress(config), compliance(config), saturation(config)
    )


def flag_months(
    panel: DataFrame,
    facet: ProfileFacet,
    by: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
    key: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Return each month's `key`, metrics, cut-offs and flags. Cut-offs are per `by` group."""
    metrics_df = panel.select(*by, *key, *alias_columns(**facet.month_values))
    with_cutoffs_df = with_quantiles(metrics_df, facet.month_cutoffs, by, method)
    return with_cutoffs_df.select("*", *alias_columns(**facet.month_verdicts))


def compute_pincode_metrics(
    panel: DataFrame,
    facet: ProfileFacet,
    by: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return one row per pincode with `months_total`, facet metrics and month-level cut-offs."""
    monthly_df = flag_months(panel, facet, by, method, key=["pincode"])
    cutoffs = {name: first(name) for name in facet.month_cutoffs}
    # A pincode's months are spread across all tasks, so collecting lists map-side saves nothing.
    return (
        monthly_df.repartition("pincode")
        .groupBy(*by, "pincode")
        .agg(*alias_columns(months_total=F.count("*"), **facet.pin_values, **cutoffs))
    )


def profile_pincodes(
    panel: DataFrame,
    facet: ProfileFacet,
    by: Sequence[str] = (),
    method: QuantileMethod = exact_quantiles,
) -> DataFrame:
    """Return one row per pincode with the facet's metrics, flags and all cut-offs used.

    With `by`, such as a district column, each pincode is compared only within its group. Values
    equal to a cut-off are flagged. `method` selects exact or approximate cut-offs.
    """
    metrics_df = compute_pincode_metrics(panel, facet, by, method)
    with_cutoffs_df = with_quantiles(metrics_df, facet.pin_cutoffs, by, method)
    return with_cutoffs_df.select("*", *alias_columns(**facet.pin_flags))


def build_monthly_report(panel: DataFrame, facet: ProfileFacet) -> DataFrame:
    """Return the monthly metrics and flags for one facet."""
    return flag_months(panel, facet).drop(*facet.month_cutoffs)


def build_pincode_report(panel: DataFrame, facet: ProfileFacet) -> DataFrame:
    """Return the per-pincode metrics and flags for one facet."""
    return profile_pincodes(panel, facet).drop(*facet.month_cutoffs, *facet.pin_cutoffs)


def pin_summary(
    panel: DataFrame, config: AuditConfig = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Build the published eighteen-column summary of all facets, preceded by any `by` columns."""
    return profile_pincodes(panel, combine_all_facets(config), by).select(
        *by, *PIN_SUMMARY
    )


def restore_cutoffs(summary_df: DataFrame, config: AuditConfig = DEFAULTS) -> DataFrame:
    """Recompute and add the pincode-level cut-offs, which a published summary does not store."""
    return with_quantiles(summary_df, combine_all_facets(config).pin_cutoffs)


def compute_profile_baselines(
    panel: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return one row with the month-level cut-offs and the counts of flagged months."""
    monthly_df = flag_months(panel, combine(churn(config), distress(config)), key=())
    return monthly_df.agg(
        *alias_columns(
            panel_rows=F.count("*"),
            churn_p75=first("churn_p75", ignorenulls=True),
            churn_p90=first("churn_p90", ignorenulls=True),
            churn_mean=avg("identity_churn"),
            top25_months=count_if("ici_top25"),
            top10_months=count_if("ici_top10"),
            bdr_cap=first("bdr_cap", ignorenulls=True),
            biometric_only_months=count_if("biometric_only"),
        )
    )


def _fraction_of_months(count: Column) -> Column:
    """Divide `count` by the pincode's number of observed months, excluding missing months."""
    return count / F.count("*")

"""Audit results by district and state.

The directory grows with the data and is joined on pincode, which has no hot keys after monthly
aggregation. A district may hold a large share of all pincodes, so to avoid skew its rows are never
shuffled to one partition: they are pre-aggregated, or district statistics are joined onto them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    sort_array,
    when,
)

from pinwatch.config import DEFAULTS, AuditConfig
from pinwatch.functions.aggregates import arg_max, sum_columns
from pinwatch.functions.columns import row_sum, explode_records, alias_columns
from pinwatch.functions.tiers import is_critical, is_watchlist
from pinwatch.operators.alerts import repeat_offenders
from pinwatch.operators.profiles import (
    ProfileFacet,
    combine_all_facets,
    combine,
    profile_pincodes,
)
from pinwatch.operators.quantiles import Quantile, exact_quantiles
from pinwatch.operators.segments import fit_segments
from pinwatch.operators.side_table import LookupTable
from pinwatch.operators.zones import has_persistent_churn
from pinwatch.schemas import PANEL_KEY
from pinwatch.workspace import checkpoint

DISTRICT_KEY = ["district_id"]


def with_district(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each pincode's `district_id`, or null if the directory has none."""
    return df.join(directory.select("pincode", "district_id"), "pincode", "left")


def inner_join_district(df: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each pincode's `district_id`, dropping pincodes without one."""
    return with_district(df, directory).where("district_id is not null")


def key_results(
    scored: DataFrame,
    directory: DataFrame,
    districts: DataFrame,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Summarize each district's size, volume percentiles, alerts, audit targets and peak month."""
    flags = alias_columns(critical=is_critical(config), watchlist=is_watchlist(config))
    months = checkpoint(
        inner_join_district(
            scored.select(*PANEL_KEY, "bio_child", "total_txn", *flags), directory
        )
    )
    quantiles = {
        "median_txn": Quantile("total_txn", 0.5),
        "p90_txn": Quantile("total_txn", 0.9),
    }
    return (
        _alert_counts(months, config)
        .join(exact_quantiles(months, quantiles, DISTRICT_KEY), DISTRICT_KEY)
        .join(_peak_months(months), DISTRICT_KEY)
        .join(districts, DISTRICT_KEY, "left")
        .select(
            *districts.columns,
            "pincodes",
            "panel_rows",
            *quantiles,
            "critical_months",
            "watchlist_months",
            "audit_targets",
            "peak_month",
            "peak_child_bio",
        )
    )


def _alert_counts(months: DataFrame, config: AuditConfig) -> DataFrame:
    counts = {
        "panel_rows": count("*"),
        "critical_months": count_if("critical"),
        "watchlist_months": count_if("watchlist"),
    }
    is_target = col("critical_months") >= config.min_ghost_months
    return (
        months.groupBy("district_id", "pincode")
        .agg(*alias_columns(**counts))
        .groupBy("district_id")
        .agg(
            *alias_columns(pincodes=count("*"), audit_targets=count_if(is_target)),
            *sum_columns(counts),
        )
    )


def _peak_months(months: DataFrame) -> DataFrame:
    return (
        months.groupBy("district_id", "month")
        .agg(F.sum("bio_child").alias("updates"))
        .groupBy("district_id")
        .agg(
            *alias_columns(
                peak_month=arg_max("month", "updates"), peak_child_bio=F.max("updates")
            )
        )
    )


def audit_worklist(
    scored: DataFrame, directory: DataFrame, n: int = 10, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Return each district's `n` highest-priority targets and its total target count.

    Spark keeps only the top `n` rows per district in each task before shuffling for the ranking.
    """
    targets = checkpoint(
        inner_join_district(repeat_offenders(scored, config), directory)
    )
    priority_window = Window.partitionBy("district_id").orderBy(
        desc("ghost_months"), desc("ghost_txn"), "pincode"
    )
    target_counts = targets.groupBy("district_id").agg(
        count("*").alias("district_targets")
    )
    return (
        targets.withColumn("rank_no", row_number().over(priority_window))
        .where(col("rank_no") <= n)
        .join(target_counts, DISTRICT_KEY)
        .select(
            "district_id",
            "rank_no",
            "pincode",
            "ghost_months",
            "ghost_txn",
            "district_targets",
        )
    )


def district_segments(
    features: DataFrame, directory: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Segment pincodes within each district. `category` is null if the district is too small."""
    district_features = checkpoint(inner_join_district(features, directory))
    members = fit_segments(district_features, config, DISTRICT_KEY).members
    sizes = LookupTable(
        district_features.groupBy("district_id").agg(
            count("*").alias("district_pincodes")
        )
    )
    return sizes.onto(members, DISTRICT_KEY).selectExpr(
        "pincode",
        "district_id",
        "district_pincodes",
        "category is not null as fitted",
        "category",
    )


def regional_trend(
    scored: DataFrame,
    directory: DataFrame,
    districts: DataFrame,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Roll up monthly volume and critical alerts to district, state and country level."""
    metrics = {
        "pincodes": count("*"),
        "child_bio_updates": F.sum("bio_child"),
        "total_txn": F.sum("total_txn"),
        "critical_pincodes": count_if(is_critical(config)),
    }
    areas = {
        "district": col("district_id").cast("string"),
        "state": col("state_name"),
        "country": lit("all"),
    }
    levels = explode_records(
        {"area_level": lit(level), "area": coalesce(area, lit("unknown"))}
        for level, area in areas.items()
    )
    return (
        with_district(scored, directory)
        .groupBy("district_id", "month")
        .agg(*alias_columns(**metrics))
        .join(districts, DISTRICT_KEY, "left")
        .select(levels, "month", *metrics)
        .groupBy("area_level", "area", "month")
        .agg(*sum_columns(metrics))
    )


def directory_mismatches(
    scored: DataFrame, directory: DataFrame, districts: DataFrame
) -> DataFrame:
    """Find reporting pincodes with no known district, and directory entries that never report."""
    activity = scored.groupBy("pincode").agg(
        *alias_columns(months_total=count("*"), total_txn=F.sum("total_txn"))
    )
    listed_pincodes = directory.selectExpr("pincode", "district_id", "true as listed")
    known_districts = LookupTable(districts.selectExpr("district_id", "true as known"))
    mismatch_reason = (
        when(col("listed").isNull(), "unlisted")
        .when(col("months_total").isNull(), "never_reported")
        .when(col("district_id").isNull(), "no_district")
        .when(col("known").isNull(), "unknown_district")
    )
    return (
        known_districts.onto(
            activity.join(listed_pincodes, "pincode", "full"), DISTRICT_KEY, "left"
        )
        .select(
            "pincode",
            mismatch_reason.alias("problem"),
            "district_id",
            "months_total",
            "total_txn",
        )
        .where("problem is not null")
        .fillna(0, ["months_total", "total_txn"])
    )


def outage_screened_targets(
    scored: DataFrame, directory: DataFrame, config: AuditConfig = DEFAULTS
) -> DataFrame:
    """Count each target's critical months in district outages and flag if it qualifies without them.

    An outage is a month in which two or more of a district's pincodes report, and one of the update
    feeds totals zero across all of them.
    """
    critical = is_critical(config).alias("critical")
    totals = scored.select(*PANEL_KEY, "bio_total", "demo_total", critical)
    months = checkpoint(with_district(totals, directory))
    is_outage = expr(
        "count(*) >= 2 and (sum(bio_total) = 0 or sum(demo_total) = 0) as outage"
    )
    district_months = months.groupBy("district_id", "month").agg(is_outage)
    outages = LookupTable(district_months.where("outage"), may_be_large=True)
    non_outage_months = col("ghost_months") - col("outage_months")
    return (
        outages.onto(months.where("critical"), ["district_id", "month"], "left")
        .groupBy("pincode", "district_id")
        .agg(*alias_columns(ghost_months=count("*"), outage_months=count("outage")))
        .where(col("ghost_months") >= config.min_ghost_months)
        .withColumn("still_target", non_outage_months >= config.min_ghost_months)
    )


def alert_history(config: AuditConfig = DEFAULTS) -> ProfileFacet:
    """Build a pincode's alert history as a facet, computed in the same passes as its profile."""
    critical = is_critical(config)
    return ProfileFacet(
        month_values={
            "critical_month": when(critical, col("month")),
            "low_demo": critical & expr("demo_total < bio_total"),
            "watchlist": is_watchlist(config),
        },
        pin_values={
            "ghost_months": count("critical_month"),
            "critical_list": array_join(
                sort_array(collect_list("critical_month")), ","
            ),
            "low_demo_months": count_if("low_demo"),
            "watchlist_months": count_if("watchlist"),
        },
    )


def audit_dossier(
    scored: DataFrame,
    directory: DataFrame,
    districts: DataFrame,
    config: AuditConfig = DEFAULTS,
) -> DataFrame:
    """Return one row per target: location, alert history and flags relative to all pincodes."""
    history = alert_history(config)
    targets = (
        profile_pincodes(scored, combine(combine_all_facets(config), history))
        .where(col("ghost_months") >= config.min_ghost_months)
        .withColumn("persistent_churn", has_persistent_churn())
        .join(directory, "pincode", "left")
    )
    district_names = LookupTable(districts.select("district_id", "district_name"))
    flags = ("persistent_churn", "high_bdr", "low_cbcr", "is_saturated")
    return district_names.onto(targets, DISTRICT_KEY, "left").select(
        "pincode",
        "locality",
        "district_name",
        *history.pin_values,
        *flags,
        row_sum(col(flag).cast("int") for flag in flags).alias("flags_raised"),
    )

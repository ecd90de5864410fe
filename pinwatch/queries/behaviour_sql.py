"""DuckDB SQL reference implementations of the `behaviour` queries."""

from pinwatch.queries.inputs_sql import SUMMARY_COLUMNS, WITH_PANEL, WITH_SUMMARY

PIN_SUMMARY = f"{WITH_SUMMARY} SELECT {SUMMARY_COLUMNS} FROM summary"

CHURN_MONTHS = f"""{WITH_SUMMARY}
SELECT pincode, month, identity_churn, ici_top10, ici_top25 FROM judged_months"""

CAPPED_DISTRESS = f"""{WITH_SUMMARY}
SELECT pincode, month, biometric_only, bdr_valid, bdr_capped FROM judged_months"""

CHURN_PROFILE = f"""{WITH_SUMMARY}
SELECT pincode, months_total, top10_count, top25_count, top10_frac, top25_frac FROM summary"""

DISTRESS_PROFILE = f"""{WITH_SUMMARY}
SELECT pincode, months_total, biometric_only_count, biometric_only_frac, median_bdr, mean_bdr,
       high_bdr, high_bio_only
FROM summary"""

COMPLIANCE_PROFILE = f"""{WITH_SUMMARY}
SELECT pincode, months_total, mean_cbcr, median_cbcr, low_cbcr FROM summary"""

SATURATION_PROFILE = f"""{WITH_SUMMARY}
SELECT pincode, months_total, mean_enrol_sat, median_enrol_sat, mean_new_enrol, is_saturated
FROM summary"""

PROFILE_BASELINES = f"""{WITH_SUMMARY}
SELECT count(*) AS panel_rows, max(churn_p75) AS churn_p75, max(churn_p90) AS churn_p90,
       avg(identity_churn) AS churn_mean,
       count(*) FILTER (ici_top25) AS top25_months, count(*) FILTER (ici_top10) AS top10_months,
       max(bdr_cap) AS bdr_cap, count(*) FILTER (biometric_only) AS biometric_only_months
FROM judged_months"""

_STATISTICS_SQL = " UNION ALL ".join(
    f"""SELECT '{metric}' AS metric, count(v) AS value_count, avg(v) AS mean_value,
        stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.10) AS p10,
        quantile_cont(v, 0.25) AS p25, median(v) AS p50, quantile_cont(v, 0.75) AS p75,
        quantile_cont(v, 0.90) AS p90, max(v) AS max_value
    FROM (SELECT {column} AS v FROM scored)"""
    for metric, column in {"cbcr": "cbcr", "enrol_sat": "enrol_saturation"}.items()
)

METRIC_DESCRIBE = f"""{WITH_PANEL}
SELECT metric, value_count, round_even(COLUMNS(* EXCLUDE (metric, value_count)) * 10000, 0) / 10000
FROM ({_STATISTICS_SQL})"""

DANGER_ZONES = f"""{WITH_SUMMARY}
SELECT pincode, median_bdr, biometric_only_frac, relative_danger, absolute_danger
FROM summary WHERE relative_danger OR absolute_danger"""

CHURN_DISTRESS_ZONES = f"""{WITH_SUMMARY}
SELECT pincode, top10_frac > 0 AS high_churn, high_bdr,
       CASE WHEN high_churn AND high_bdr THEN 'Biometric Distress Zone'
            WHEN high_churn THEN 'Migration / Address Churn'
            WHEN high_bdr THEN 'Isolated Biometric Problem'
            ELSE 'Normal' END AS zone
FROM summary"""

PROFILE_CENSUS = f"""{WITH_SUMMARY}
SELECT count(*) AS pincodes,
       count(*) FILTER (top10_frac = 0) AS never_churn,
       count(*) FILTER (top10_frac > 0) AS persistent_churn,
       count(*) FILTER (top10_frac >= 0.5) AS chronic_churn,
       count(*) FILTER (high_bdr) AS high_distress,
       count(*) FILTER (relative_danger) AS relative_danger,
       count(*) FILTER (absolute_danger) AS absolute_danger,
       count(*) FILTER (mean_cbcr = 0) AS zero_compliance,
       count(*) FILTER (low_cbcr) AS low_compliance,
       count(*) FILTER (is_saturated) AS saturated,
       count(*) FILTER (median_enrol_sat > 0.04) AS still_enrolling,
       max(bio_only_cutoff) AS bio_only_cutoff, max(cbcr_cutoff) AS cbcr_cutoff,
       max(saturation_cutoff) AS saturation_cutoff
FROM summary"""


def _top_ten_sql(order_by: str, columns: str) -> str:
    return f"""{WITH_SUMMARY}
SELECT row_number() OVER (ORDER BY {order_by} NULLS LAST, pincode)::INT AS rank_no, pincode, {columns}
FROM summary QUALIFY rank_no <= 10"""


TOP_CHURN = _top_ten_sql("top10_frac DESC", "months_total, top10_count, top10_frac")

TOP_DISTRESS = _top_ten_sql(
    "median_bdr DESC", "biometric_only_frac, median_bdr, high_bdr, high_bio_only"
)

LOWEST_COMPLIANCE = _top_ten_sql(
    "mean_cbcr", "months_total, mean_cbcr, median_cbcr, low_cbcr"
)

TOP_ENROLLING = _top_ten_sql(
    "median_enrol_sat DESC",
    "months_total, median_enrol_sat, mean_new_enrol, is_saturated",
)


def _unpivot_sql(section_expr: str, subquery: str) -> str:
    return f"""
SELECT section, item, NULL::BIGINT AS pincode, figure
FROM (SELECT {section_expr} AS section, COLUMNS(lambda name: name <> 'metric')::DOUBLE
      FROM ({subquery}))
UNPIVOT INCLUDE NULLS (figure FOR item IN (COLUMNS(* EXCLUDE (section))))"""


PROFILE_REPORT = " UNION ALL ".join(
    [
        _unpivot_sql("'baselines'", PROFILE_BASELINES),
        _unpivot_sql("'census'", PROFILE_CENSUS),
        _unpivot_sql("metric", METRIC_DESCRIBE),
        f"SELECT 'top_churn', rank_no::TEXT, pincode, top10_frac FROM ({TOP_CHURN})",
        f"SELECT 'top_distress', rank_no::TEXT, pincode, median_bdr FROM ({TOP_DISTRESS})",
        f"SELECT 'lowest_compliance', rank_no::TEXT, pincode, mean_cbcr FROM ({LOWEST_COMPLIANCE})",
        f"SELECT 'top_enrolling', rank_no::TEXT, pincode, median_enrol_sat FROM ({TOP_ENROLLING})",
    ]
)

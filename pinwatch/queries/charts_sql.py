"""DuckDB SQL equivalents of the `charts` queries."""

from pinwatch.queries.inputs_sql import WITH_PANEL, WITH_SUMMARY

_WITH_CHARTS = f"""{WITH_SUMMARY},
trend AS (
    SELECT month, sum(bio_child)::BIGINT AS child_bio_updates, sum(total_txn)::BIGINT AS total_txn,
           row_number() OVER (ORDER BY sum(bio_child) DESC, month) = 1 AS is_peak,
           month IN ('2025-09', '2025-10', '2025-11') AS school_season
    FROM scored GROUP BY month
),
churn AS (
    SELECT hundredths, hundredths / 100 AS frac_round, count(*) AS num_pins
    FROM (SELECT round_even(top10_frac * 100, 0)::INT AS hundredths FROM summary)
    GROUP BY hundredths
),
plotted AS (
    SELECT 'mean_cbcr' AS metric, mean_cbcr AS v FROM summary
    UNION ALL SELECT 'median_enrol_sat', median_enrol_sat FROM summary
),
edges AS (
    SELECT metric, bin_no, lo + bin_no * ((hi - lo) / 15) AS bin_low,
           if(bin_no = 14, hi, lo + (bin_no + 1) * ((hi - lo) / 15)) AS bin_high
    FROM (
        SELECT metric, unnest(range(15))::INT AS bin_no,
               min(v) - if(min(v) = max(v), 0.5, 0) AS lo,
               max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM plotted GROUP BY metric
    )
),
bins AS (
    SELECT metric, bin_no, bin_low, bin_high,
           count(*) FILTER (v >= bin_low AND (v < bin_high OR bin_no = 14)) AS num_pins
    FROM edges JOIN plotted USING (metric) GROUP BY ALL
)"""

CHART_POINTS = f"""{_WITH_CHARTS}
SELECT 'identity_churn' AS chart, hundredths::BIGINT AS point, frac_round AS x,
       num_pins::DOUBLE AS y
FROM churn
UNION ALL
SELECT 'biometric_distress', pincode, biometric_only_frac, median_bdr FROM summary
UNION ALL
SELECT if(metric = 'mean_cbcr', 'child_compliance', 'enrol_saturation'), bin_no, bin_low, num_pins
FROM bins
UNION ALL
SELECT 'child_bio_trend', replace(month, '-', '')::BIGINT,
       row_number() OVER (ORDER BY month) - 1, child_bio_updates
FROM trend"""

MONTHLY_TREND = f"{_WITH_CHARTS} SELECT * FROM trend"

TREND_EXTREMES = f"""{_WITH_CHARTS}
SELECT extreme, month, strftime((month || '-01')::DATE, '%b %Y') AS month_label,
       child_bio_updates, format('{{:,}}', child_bio_updates) AS updates_label
FROM (
    (SELECT 'peak' AS extreme, * FROM trend ORDER BY child_bio_updates DESC, month LIMIT 1)
    UNION ALL
    (SELECT 'low', * FROM trend ORDER BY child_bio_updates, month LIMIT 1)
)"""

SCHOOL_SEASON_LOAD = f"""{WITH_PANEL}
SELECT pincode,
       avg(bio_child) FILTER (month BETWEEN '2025-09' AND '2025-11') AS season_mean,
       avg(bio_child) FILTER (month NOT BETWEEN '2025-09' AND '2025-11') AS other_mean,
       season_mean / nullif(other_mean, 0) AS uplift,
       first(month ORDER BY bio_child DESC, month) AS peak_month, max(bio_child) AS peak_child_bio
FROM panel GROUP BY pincode"""

CHURN_DISTRIBUTION = f"{_WITH_CHARTS} SELECT * FROM churn"

DISTRESS_POINTS = f"""{WITH_SUMMARY}
SELECT pincode, biometric_only_frac, median_bdr, high_bdr, high_bio_only,
       1.0::DOUBLE AS bdr_boundary, bio_only_cutoff, absolute_danger AS in_danger_zone
FROM summary"""

METRIC_HISTOGRAMS = f"{_WITH_CHARTS} SELECT * FROM bins"

METRIC_DENSITIES = f"""{_WITH_CHARTS},
grid AS (
    SELECT *, lo + point_no * (hi - lo) / 199 AS x
    FROM (
        SELECT metric, unnest(range(200))::INT AS point_no, count(*) AS n,
               min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h
        FROM plotted GROUP BY metric HAVING min(v) < max(v)
    )
)
SELECT metric, point_no, x, if(estimate < 1e-12, 0, estimate) AS density,
       density * n * (hi - lo) / 15 AS scaled_count
FROM (
    SELECT grid.*, avg(exp(-pow((x - v) / h, 2) / 2) / (h * sqrt(2 * pi()))) AS estimate
    FROM grid JOIN plotted USING (metric) GROUP BY ALL
)"""

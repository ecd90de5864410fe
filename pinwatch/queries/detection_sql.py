"""DuckDB SQL equivalents of the `detection` queries."""

from pinwatch.queries.inputs_sql import WITH_PANEL, WITH_SUMMARY

KEY_RESULTS = f"""{WITH_SUMMARY},
peak AS (
    SELECT month, sum(bio_child)::BIGINT AS updates FROM panel GROUP BY month
    ORDER BY updates DESC, month LIMIT 1
)
SELECT count(*) AS panel_rows, count(DISTINCT pincode) AS pincodes,
       min(month) AS first_month, max(month) AS last_month,
       count(*) FILTER (tier = 'critical') AS critical_months,
       count(*) FILTER (tier = 'watchlist') AS watchlist_months,
       (SELECT count(*) FROM targets) AS audit_targets,
       (SELECT max(ghost_months) FROM targets) AS max_ghost_months,
       (SELECT count(*) FROM summary WHERE relative_danger) AS danger_pincodes,
       (SELECT count(*) FROM summary WHERE low_cbcr) AS low_compliance,
       (SELECT count(*) FROM summary WHERE is_saturated) AS saturated,
       (SELECT month FROM peak) AS peak_month, (SELECT updates FROM peak) AS peak_child_bio
FROM scored"""

DETECTION_SUMMARY = f"""{WITH_PANEL}
SELECT count(*) AS panel_rows,
       min(sgi_score) AS min_sgi, max(sgi_score) AS max_sgi, avg(sgi_score) AS mean_sgi,
       avg((total_txn > 200)::INT) * 100 AS pct_above_200,
       avg((total_txn > 500)::INT) * 100 AS pct_above_500,
       count(*) FILTER (tier <> 'healthy') AS imbalanced_months,
       count(*) FILTER (tier = 'critical') AS critical_months,
       count(*) FILTER (tier = 'watchlist') AS watchlist_months,
       critical_months + watchlist_months AS ghost_instances,
       (SELECT count(*) FROM targets) AS audit_targets,
       (SELECT max(ghost_months) FROM targets) AS max_ghost_months
FROM scored"""

VOLUME_BASELINES = f"""{WITH_PANEL}
SELECT pct, volume, floor(volume + 0.000001)::BIGINT AS baseline
FROM (
    SELECT unnest([25, 50, 75, 90, 95]) AS pct,
           unnest(quantile_cont(total_txn, [0.25, 0.50, 0.75, 0.90, 0.95])) AS volume
    FROM scored
) WHERE volume IS NOT NULL"""

VOLUME_CURVE = f"""{WITH_PANEL}
SELECT row_number() OVER (ORDER BY total_txn) - 1 AS sort_index, total_txn,
       200 AS watchlist_level, 500 AS critical_level
FROM scored"""

_MONTHS_BY_TIER_PREFIX = (
    f"{WITH_PANEL} SELECT * EXCLUDE (cbcr, tier, alert) FROM scored WHERE tier ="
)

CRITICAL_MONTHS = f"{_MONTHS_BY_TIER_PREFIX} 'critical'"

WATCHLIST_MONTHS = f"{_MONTHS_BY_TIER_PREFIX} 'watchlist'"

HEALTHY_MONTHS = f"{_MONTHS_BY_TIER_PREFIX} 'healthy'"

TOP_CRITICAL_MONTHS = f"""{WITH_PANEL}
SELECT row_number() OVER (ORDER BY total_txn DESC, pincode, month)::INT AS rank_no,
       month, pincode, bio_total, demo_total, sgi_score, total_txn
FROM scored WHERE tier = 'critical' QUALIFY rank_no <= 10"""

RANKED_WATCHLIST = f"""{WITH_PANEL}
SELECT row_number() OVER (ORDER BY total_txn DESC, pincode, month) AS rank_no,
       month, pincode, bio_total, demo_total, sgi_score, total_txn
FROM scored WHERE tier = 'watchlist'"""

ALERT_POINTS = f"""{WITH_PANEL}
SELECT pincode, month, bio_total, demo_total, tier FROM scored WHERE tier <> 'low_volume'"""

REPEAT_OFFENDERS = f"""{WITH_PANEL}
SELECT pincode, ghost_months, row_number() OVER (ORDER BY ghost_months DESC, pincode) AS rank_no
FROM targets"""

SILENT_FEED_MONTHS = f"""{WITH_PANEL}
SELECT pincode, month, total_txn,
       concat_ws(',', if(bio_total = 0, 'biometric', NULL), if(demo_total = 0, 'demographic', NULL),
                 if(enrol_total = 0, 'enrolment', NULL)) AS silent_feeds,
       alert <> 'none' AS alerted
FROM scored WHERE total_txn >= 200 AND least(bio_total, demo_total, enrol_total) = 0"""

GHOST_STREAKS = f"""{WITH_PANEL},
streaks AS (
    SELECT pincode, min(month) AS first_month, max(month) AS last_month,
           count(*)::INT AS streak_months, sum(total_txn)::BIGINT AS streak_txn,
           strftime(max(day) + INTERVAL 1 MONTH, '%Y-%m') AS next_month
    FROM (
        SELECT *, (month || '-01')::DATE AS day,
               row_number() OVER (PARTITION BY pincode ORDER BY month)::INT AS place
        FROM scored WHERE tier = 'critical'
    ) GROUP BY pincode, day - to_months(place)
)
SELECT s.* EXCLUDE (next_month),
       CASE WHEN next_month > (SELECT max(month) FROM panel) THEN 'ongoing'
            ELSE coalesce(n.tier, 'absent') END AS followed_by
FROM streaks s LEFT JOIN scored n ON n.pincode = s.pincode AND n.month = s.next_month"""

THRESHOLD_SENSITIVITY = f"""{WITH_PANEL},
rules AS (SELECT *, unnest([200, 500, 1000]) AS min_volume FROM unnest([70, 80, 90]) t (gap_pct)),
hits AS (
    SELECT gap_pct, min_volume, count(*) AS months,
           pincode IN (SELECT pincode FROM targets) AS is_target
    FROM rules JOIN scored ON sgi_score > gap_pct / 100 AND total_txn > min_volume
    GROUP BY gap_pct, min_volume, pincode
)
SELECT gap_pct, min_volume, min_months, coalesce(sum(months), 0)::BIGINT AS critical_months,
       count(*) FILTER (months >= min_months) AS audit_targets,
       count(*) FILTER (months >= min_months AND is_target) AS kept_targets
FROM (SELECT *, unnest([1, 2, 3]) AS min_months FROM rules)
LEFT JOIN hits USING (gap_pct, min_volume) GROUP BY ALL"""

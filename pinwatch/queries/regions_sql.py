"""DuckDB SQL equivalents of the `regions` queries."""

from pinwatch.queries.inputs_sql import (
    SUMMARY_COLUMNS,
    WITH_PANEL,
    WITH_SUMMARY,
    summary_ctes,
)

_WITH_LOCATIONS = f"""{WITH_PANEL},
located AS (
    SELECT * FROM scored
    LEFT JOIN pincode_directory USING (pincode) LEFT JOIN districts USING (district_id)
),
placed AS (SELECT *, district_id AS peer_group FROM located WHERE district_id IS NOT NULL)"""

DISTRICT_PIN_SUMMARY = f"""{_WITH_LOCATIONS}, {summary_ctes("placed")}
SELECT peer_group AS district_id, {SUMMARY_COLUMNS} FROM summary"""

DISTRICT_KEY_RESULTS = f"""{_WITH_LOCATIONS}
SELECT * FROM (
    SELECT district_id, district_name, state_name,
           count(DISTINCT pincode) AS pincodes, count(*) AS panel_rows,
           median(total_txn) AS median_txn, quantile_cont(total_txn, 0.9) AS p90_txn,
           count(*) FILTER (tier = 'critical') AS critical_months,
           count(*) FILTER (tier = 'watchlist') AS watchlist_months,
           count(DISTINCT pincode) FILTER (ghost_months IS NOT NULL) AS audit_targets
    FROM placed LEFT JOIN targets USING (pincode) GROUP BY ALL
) JOIN (
    SELECT district_id, month AS peak_month, sum(bio_child)::BIGINT AS peak_child_bio
    FROM placed GROUP BY district_id, month
    QUALIFY row_number() OVER (PARTITION BY district_id ORDER BY sum(bio_child) DESC, month) = 1
) USING (district_id)"""

DISTRICT_AUDIT_WORKLIST = f"""{WITH_PANEL}
SELECT district_id,
       row_number() OVER (
           PARTITION BY district_id ORDER BY ghost_months DESC, ghost_txn DESC, pincode
       )::INT AS rank_no,
       pincode, ghost_months, ghost_txn,
       count(*) OVER (PARTITION BY district_id) AS district_targets
FROM targets JOIN pincode_directory USING (pincode)
WHERE district_id IS NOT NULL QUALIFY rank_no <= 10"""

REGIONAL_MONTHLY_TREND = f"""{_WITH_LOCATIONS}
SELECT area_level, coalesce(area, 'unknown') AS area, month, count(*) AS pincodes,
       sum(bio_child)::BIGINT AS child_bio_updates, sum(total_txn)::BIGINT AS total_txn,
       count(*) FILTER (tier = 'critical') AS critical_pincodes
FROM (
    SELECT 'district' AS area_level, district_id::VARCHAR AS area, * FROM located
    UNION ALL SELECT 'state', state_name, * FROM located
    UNION ALL SELECT 'country', 'all', * FROM located
) GROUP BY 1, 2, 3"""

DIRECTORY_MISMATCHES = f"""{WITH_PANEL}
SELECT pincode,
       CASE WHEN d.pincode IS NULL THEN 'unlisted'
            WHEN a.pincode IS NULL THEN 'never_reported'
            WHEN district_id IS NULL THEN 'no_district'
            WHEN district_id NOT IN (SELECT district_id FROM districts) THEN 'unknown_district'
       END AS problem,
       district_id, coalesce(months, 0) AS months_total, coalesce(volume, 0)::BIGINT AS total_txn
FROM (SELECT pincode, count(*) AS months, sum(total_txn) AS volume FROM scored GROUP BY pincode) a
FULL JOIN pincode_directory d USING (pincode)
WHERE problem IS NOT NULL"""

OUTAGE_SCREENED_TARGETS = f"""{_WITH_LOCATIONS}
SELECT pincode, district_id, count(*) AS ghost_months, count(*) FILTER (outage) AS outage_months,
       ghost_months - outage_months >= 2 AS still_target
FROM (
    SELECT *, district_id IS NOT NULL AND count(*) OVER peers >= 2
              AND least(sum(bio_total) OVER peers, sum(demo_total) OVER peers) = 0 AS outage
    FROM located WINDOW peers AS (PARTITION BY district_id, month)
) WHERE tier = 'critical' GROUP BY pincode, district_id HAVING count(*) >= 2"""

AUDIT_DOSSIER = f"""{WITH_SUMMARY},
history AS (
    SELECT pincode,
           string_agg(month, ',' ORDER BY month) FILTER (tier = 'critical') AS critical_list,
           count(*) FILTER (tier = 'critical' AND demo_total < bio_total) AS low_demo_months,
           count(*) FILTER (tier = 'watchlist') AS watchlist_months
    FROM scored GROUP BY pincode
)
SELECT pincode, locality, district_name, ghost_months, critical_list, low_demo_months,
       watchlist_months, top10_frac > 0 AS persistent_churn, high_bdr, low_cbcr, is_saturated,
       persistent_churn::INT + high_bdr::INT + low_cbcr::INT + is_saturated::INT AS flags_raised
FROM targets JOIN history USING (pincode) JOIN summary USING (pincode)
LEFT JOIN pincode_directory USING (pincode) LEFT JOIN districts USING (district_id)"""

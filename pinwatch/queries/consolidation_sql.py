"""DuckDB SQL equivalents of the `consolidation` queries."""

from pinwatch.queries.inputs_sql import WITH_LINES, WITH_PANEL, WITH_ROWS, panel_ctes

MASTER_PANEL = f"{WITH_PANEL} SELECT * FROM panel"

DELIVERED_PANEL = f"{WITH_LINES}, {panel_ctes('ok_lines')} SELECT * FROM panel"

STANDARDIZED_ROWS = f"""{WITH_ROWS}
SELECT feed, pincode, activity_day, month, infant_count, child_count, adult_count,
       (received_at::DATE - activity_day)::INT AS lag_days
FROM usable"""

DELIVERED_LINES = f"{WITH_LINES} SELECT * FROM lines"

MONTHLY_FEED_SUMS = f"""{WITH_ROWS}
SELECT feed, pincode, month,
       sum(coalesce(infant_count, 0))::BIGINT AS infant_count,
       sum(coalesce(child_count, 0))::BIGINT AS child_count,
       sum(coalesce(adult_count, 0))::BIGINT AS adult_count,
       count(*) AS source_rows, count(DISTINCT activity_day) AS reported_days
FROM usable GROUP BY ALL"""

ALIGNED_FEEDS = f"""{WITH_PANEL}
SELECT *, list_count([bio_child, demo_child, enrol_child])::INT AS feeds_present FROM aligned"""

PANEL_PREVIEW = f"{MASTER_PANEL} ORDER BY pincode, month LIMIT 5"

SCORED_PANEL = f"""{WITH_PANEL}
SELECT pincode, month, total_txn, sgi_score, identity_churn, bio_distress, enrol_saturation, cbcr
FROM scored"""

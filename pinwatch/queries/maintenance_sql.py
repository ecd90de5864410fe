"""DuckDB SQL equivalents of the `maintenance` queries."""

from pinwatch.queries.inputs_sql import WITH_PANEL, WITH_ROWS, panel_ctes

LOADED_PANEL = f"""{WITH_PANEL}
SELECT * FROM panel JOIN (
    SELECT pincode, month, count(DISTINCT strftime(received_at, '%Y-%m')) AS loads,
           strftime(max(received_at), '%Y-%m') AS last_load
    FROM usable GROUP BY ALL
) USING (pincode, month)"""

BACKFILLED_PANEL = f"""{WITH_ROWS},
counted AS (
    SELECT * FROM usable
    WHERE received_at < TIMESTAMP '2025-12-01' OR month BETWEEN '2025-09' AND '2025-11'
), {panel_ctes("counted")}
SELECT * FROM panel"""

_WITH_CORRECTED = f"""{WITH_PANEL},
winners AS (
    SELECT *, strftime(activity_day, '%Y-%m') AS month FROM feed_corrections
    WHERE pincode IS NOT NULL AND activity_day IS NOT NULL
      AND feed IN (SELECT feed FROM feeds) AND change_kind IN ('replace', 'withdraw')
    QUALIFY row_number() OVER (
        PARTITION BY feed, pincode, activity_day ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
corrected AS (
    SELECT feed, pincode, month, infant_count, child_count, adult_count
    FROM usable ANTI JOIN winners USING (feed, pincode, activity_day)
    UNION ALL
    SELECT feed, pincode, month, infant_count, child_count, adult_count
    FROM winners WHERE change_kind = 'replace'
), {panel_ctes("corrected", "corrected_")}"""

CORRECTED_PANEL = f"{_WITH_CORRECTED} SELECT * FROM corrected_panel"

CORRECTION_ALERT_CHANGES = f"""{_WITH_CORRECTED}
SELECT pincode, month,
       coalesce(b.alert, 'none') AS alert_before, coalesce(a.alert, 'none') AS alert_after,
       b.total_txn AS txn_before, a.total_txn AS txn_after
FROM scored b FULL JOIN corrected_scored a USING (pincode, month)
WHERE alert_before <> alert_after"""

TARGET_HISTORY = f"""{WITH_ROWS},
runs AS (
    SELECT run, lead(run) OVER (ORDER BY run) AS next_run, row_number() OVER (ORDER BY run) AS place
    FROM (
        SELECT strftime(received_at, '%Y-%m') AS run FROM feed_rows
        UNION SELECT strftime(issued_at, '%Y-%m') FROM feed_corrections
    )
),
winners AS (
    SELECT * FROM runs JOIN feed_corrections ON strftime(issued_at, '%Y-%m') <= run
    WHERE pincode IS NOT NULL AND activity_day IS NOT NULL
      AND feed IN (SELECT feed FROM feeds) AND change_kind IN ('replace', 'withdraw')
    QUALIFY row_number() OVER (
        PARTITION BY run, feed, pincode, activity_day ORDER BY issued_at DESC, correction_id DESC
    ) = 1
),
known AS (
    SELECT run, feed, pincode, month, total_count
    FROM (SELECT * FROM runs JOIN usable ON strftime(received_at, '%Y-%m') <= run)
    ANTI JOIN winners USING (run, feed, pincode, activity_day)
    UNION ALL
    SELECT run, feed, pincode, strftime(activity_day, '%Y-%m'),
           if(feed = 'enrolment', coalesce(infant_count, 0), 0)
               + coalesce(child_count, 0) + coalesce(adult_count, 0)
    FROM winners WHERE change_kind = 'replace'
),
months AS (
    SELECT run, pincode, month, sum(total_count) AS volume,
           sum(if(feed = 'biometric', total_count, 0)) AS bio,
           sum(if(feed = 'demographic', total_count, 0)) AS demo
    FROM known GROUP BY ALL
),
targets AS (
    SELECT run, pincode, count(*) AS ghost_months FROM months
    WHERE abs(bio - demo) / (bio + demo + 1) > 0.8 AND volume > 500
    GROUP BY ALL HAVING count(*) >= 2
),
stretches AS (
    SELECT pincode, ghost_months, min(run) AS valid_from, max(run) AS run
    FROM (
        SELECT *, place - rank() OVER (PARTITION BY pincode, ghost_months ORDER BY run) AS stretch
        FROM targets JOIN runs USING (run)
    )
    GROUP BY pincode, ghost_months, stretch
)
SELECT s.pincode, valid_from, next_run AS valid_to, s.ghost_months,
       CASE WHEN next_run IS NULL THEN 'current'
            WHEN t.pincode IS NULL THEN 'cleared'
            ELSE 'recounted' END AS outcome
FROM stretches s JOIN runs USING (run)
LEFT JOIN targets t ON t.pincode = s.pincode AND t.run = next_run"""

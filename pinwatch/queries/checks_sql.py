"""DuckDB SQL equivalents of the `checks` queries."""

from pinwatch.queries.inputs_sql import WITH_LINES, WITH_PANEL, WITH_ROWS, panel_ctes
from pinwatch.schemas import FEEDS

_DATASETS = {**{name: feed.table for name, feed in FEEDS.items()}, "master": "panel"}

QUARANTINED_ROWS = f"""{WITH_ROWS}
SELECT feed, date_text, pincode, total_count, remark,
       CASE WHEN date_text IS NULL OR trim(date_text, ' ') = '' THEN 'missing_date'
            WHEN activity_day IS NULL THEN 'invalid_date'
            ELSE 'missing_pincode' END AS reason
FROM feed_rows WHERE activity_day IS NULL OR pincode IS NULL"""

DATE_GATE = f"""{WITH_ROWS}
SELECT *, bool_and(passed) OVER () AS panel_written
FROM (
    SELECT feed, count(received_at) AS row_count, row_count - count(activity_day) AS date_failures,
           date_failures = 0 AS passed
    FROM feeds LEFT JOIN feed_rows USING (feed) GROUP BY feed
)"""

FILE_CHECKS = f"""{WITH_LINES},
counts AS (
    SELECT file_id, count(status) AS data_lines, count(*) FILTER (status = 'ok') AS ok_lines,
           count(*) FILTER (status = 'bad_date') AS date_failures
    FROM headed LEFT JOIN lines USING (file_id) GROUP BY file_id
)
SELECT file_id, feed,
       coalesce(problem, if(ok_lines = data_lines, 'passed', 'bad_lines')) AS verdict,
       data_lines, ok_lines, date_failures,
       (SELECT min(o.file_id) FROM feed_files o
        WHERE o.feed = h.feed AND o.csv_text = h.csv_text AND o.file_id < h.file_id) AS copy_of
FROM headed h JOIN counts USING (file_id)"""

DUPLICATE_KEY_COUNTS = f"""{WITH_PANEL},
sizes AS (
    SELECT feed AS dataset, 'pincode_month' AS grain, count(*) AS n
    FROM usable GROUP BY feed, pincode, month
    UNION ALL
    SELECT feed, 'pincode_day', count(*) FROM usable GROUP BY feed, pincode, activity_day
    UNION ALL
    SELECT feed, 'pincode_day_counts', count(*)
    FROM usable GROUP BY feed, pincode, activity_day, infant_count, child_count, adult_count
    UNION ALL
    SELECT 'master', 'pincode_month', count(*) FROM panel GROUP BY pincode, month
),
wanted AS (
    SELECT feed AS dataset, unnest(['pincode_month', 'pincode_day', 'pincode_day_counts']) AS grain
    FROM feeds UNION ALL SELECT 'master', 'pincode_month'
)
SELECT dataset, grain, coalesce(sum(n), 0)::BIGINT AS row_count, count(n) AS distinct_keys,
       row_count - distinct_keys AS extra_rows, coalesce(max(n), 0) AS largest_group
FROM wanted LEFT JOIN sizes USING (dataset, grain) GROUP BY dataset, grain"""

_NULLS_BY_COLUMN = " UNION ALL ".join(
    f"""SELECT '{dataset}' AS dataset, column_name, cells, cells - filled AS null_cells
    FROM (SELECT count(*) AS cells, count(COLUMNS(*)) FROM {table})
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (cells))))"""
    for dataset, table in _DATASETS.items()
)

NULL_CELL_COUNTS = f"""{WITH_PANEL}, by_column AS ({_NULLS_BY_COLUMN})
SELECT * FROM by_column
UNION ALL
SELECT dataset, '*', sum(cells)::BIGINT, sum(null_cells)::BIGINT FROM by_column GROUP BY dataset"""

DATASET_OVERVIEW = f"""{WITH_PANEL},
widths (dataset, column_count) AS (
    VALUES ('biometric', 6), ('demographic', 6), ('enrolment', 7), ('master', 12)
),
all_rows AS (
    SELECT feed AS origin, pincode, month FROM feed_rows
    UNION ALL SELECT 'master', pincode, month FROM panel
)
SELECT dataset, count(origin) AS row_count, column_count, count(DISTINCT pincode) AS pincodes,
       min(month) AS first_month, max(month) AS last_month,
       string_agg(DISTINCT month, ',' ORDER BY month) AS months
FROM widths LEFT JOIN all_rows ON origin = dataset GROUP BY dataset, column_count"""

_SUMS_BY_MEASURE = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, coalesce(sum({count_col}), 0)::BIGINT AS raw_sum,
        coalesce(sum({count_col}) FILTER (activity_day IS NULL), 0)::BIGINT AS bad_date_sum,
        coalesce(sum({count_col}) FILTER (activity_day IS NOT NULL AND pincode IS NULL), 0)::BIGINT
            AS no_pincode_sum,
        (SELECT coalesce(sum({measure}), 0)::BIGINT FROM panel) AS panel_sum
    FROM feed_rows WHERE feed = '{feed.name}'"""
    for feed in FEEDS.values()
    for measure, count_col in feed.measures.items()
)

RECONCILED_TOTALS = f"""{WITH_PANEL}
SELECT *, raw_sum = bad_date_sum + no_pincode_sum + panel_sum AS balanced
FROM ({_SUMS_BY_MEASURE})"""

MISSING_MONTHS = f"""{WITH_PANEL},
present AS (SELECT pincode, (month || '-01')::DATE AS day, total_txn FROM scored),
calendar AS (
    SELECT pincode,
           unnest(generate_series(min(day), (SELECT max(day) FROM present), INTERVAL 1 MONTH))::DATE
               AS day
    FROM present GROUP BY pincode
)
SELECT c.pincode, strftime(min(c.day), '%Y-%m') AS gap_start,
       strftime(max(c.day), '%Y-%m') AS gap_end, count(*)::INT AS months_missing,
       max(c.day) < (SELECT max(day) FROM present) AS resumed, p.total_txn AS txn_before
FROM calendar c ASOF JOIN present p ON c.pincode = p.pincode AND c.day >= p.day
WHERE c.day <> p.day GROUP BY c.pincode, p.day, p.total_txn"""

REPEAT_ROW_IMPACT = f"""{WITH_PANEL},
reports AS (
    SELECT DISTINCT feed, pincode, activity_day, month, infant_count, child_count, adult_count
    FROM usable
), {panel_ctes("reports", "once_")}
SELECT pincode, month, a.total_txn AS txn_all, o.total_txn AS txn_once,
       a.alert AS alert_all, o.alert AS alert_once
FROM scored a JOIN once_scored o USING (pincode, month) WHERE a.total_txn <> o.total_txn"""

"""Shared CTEs and expression builders for the DuckDB SQL queries."""


def parse_date_sql(text_expr: str) -> str:
    """Build SQL that parses an already trimmed string as a date, returning null if invalid."""
    return rf"""CAST(CASE
        WHEN regexp_full_match({text_expr}, '\d\d?-\d\d?-[1-9]\d\d\d')
            THEN try_strptime({text_expr}, '%d-%m-%Y')
        WHEN regexp_full_match({text_expr}, '\d\d?/\d\d?/[1-9]\d\d\d')
            THEN try_strptime({text_expr}, '%d/%m/%Y')
        WHEN regexp_full_match({text_expr}, '[1-9]\d\d\d-\d\d-\d\d')
            THEN try_strptime({text_expr}, '%Y-%m-%d')
    END AS DATE)"""


def panel_ctes(source_table: str, prefix: str = "") -> str:
    """Build the `aligned`, `panel` and `scored` CTEs from valid rows, prefixing their names."""
    return f"""
{prefix}aligned AS (
    SELECT *
    FROM (
        SELECT pincode, month,
               sum(coalesce(child_count, 0))::BIGINT AS bio_child,
               sum(coalesce(adult_count, 0))::BIGINT AS bio_adult
        FROM {source_table} WHERE feed = 'biometric' GROUP BY ALL
    ) FULL JOIN (
        SELECT pincode, month,
               sum(coalesce(child_count, 0))::BIGINT AS demo_child,
               sum(coalesce(adult_count, 0))::BIGINT AS demo_adult
        FROM {source_table} WHERE feed = 'demographic' GROUP BY ALL
    ) USING (pincode, month) FULL JOIN (
        SELECT pincode, month,
               sum(coalesce(infant_count, 0))::BIGINT AS enrol_infant,
               sum(coalesce(child_count, 0))::BIGINT AS enrol_child,
               sum(coalesce(adult_count, 0))::BIGINT AS enrol_adult
        FROM {source_table} WHERE feed = 'enrolment' GROUP BY ALL
    ) USING (pincode, month)
),
{prefix}panel AS (
    SELECT pincode, month,
           bio_child, bio_adult, bio_child + bio_adult AS bio_total,
           demo_child, demo_adult, demo_child + demo_adult AS demo_total,
           enrol_infant, enrol_child, enrol_adult,
           enrol_infant + enrol_child + enrol_adult AS enrol_total
    FROM (
        SELECT pincode, month, coalesce(COLUMNS(* EXCLUDE (pincode, month)), 0)
        FROM {prefix}aligned
    )
),
{prefix}scored AS (
    SELECT *,
           bio_total + demo_total + enrol_total AS total_txn,
           abs(bio_total - demo_total) / (bio_total + demo_total + 1) AS sgi_score,
           (demo_adult + bio_adult) / (total_txn + 1) AS identity_churn,
           bio_adult / (demo_adult + 1) AS bio_distress,
           enrol_total / (total_txn + 1) AS enrol_saturation,
           bio_child / (bio_child + demo_child + 1) AS cbcr,
           CASE WHEN sgi_score <= 0.8 THEN 'healthy'
                WHEN total_txn > 500 THEN 'critical'
                WHEN total_txn >= 200 THEN 'watchlist'
                ELSE 'low_volume' END AS tier,
           CASE WHEN tier IN ('critical', 'watchlist') THEN tier ELSE 'none' END AS alert
    FROM {prefix}panel
)"""


WITH_ROWS = f"""
WITH stacked AS (
    SELECT 'biometric' AS feed, date_text, pincode, NULL::BIGINT AS infant_count,
           bio_age_5_17 AS child_count, bio_age_17_ AS adult_count, remark, received_at
    FROM biometric_feed
    UNION ALL
    SELECT 'demographic', date_text, pincode, NULL, demo_age_5_17, demo_age_17_, remark, received_at
    FROM demographic_feed
    UNION ALL
    SELECT 'enrolment', date_text, pincode, age_0_5, age_5_17, age_18_greater, remark, received_at
    FROM enrolment_feed
),
feed_rows AS (
    SELECT *, {parse_date_sql("trim(date_text, ' ')")} AS activity_day,
           strftime(activity_day, '%Y-%m') AS month,
           coalesce(infant_count, 0) + coalesce(child_count, 0) + coalesce(adult_count, 0)
               AS total_count
    FROM stacked
),
usable AS (SELECT * FROM feed_rows WHERE pincode IS NOT NULL AND activity_day IS NOT NULL),
feeds AS (SELECT unnest(['biometric', 'demographic', 'enrolment']) AS feed)"""

WITH_PANEL = f"""{WITH_ROWS}, {panel_ctes("usable")},
targets AS (
    SELECT pincode, count(*) AS ghost_months, sum(total_txn)::BIGINT AS ghost_txn
    FROM scored WHERE tier = 'critical' GROUP BY pincode HAVING count(*) >= 2
)"""


def _split_csv_fields_sql(line_expr: str) -> str:
    return f"""[
        CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all({line_expr} || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ]"""


def _field_value_sql(column_name_expr: str) -> str:
    return f"nullif(trim(fields[list_position(header, {column_name_expr})], ' '), '')"


WITH_LINES = rf"""
WITH files AS (
    SELECT file_id, feed, csv_text,
           [l FOR l IN regexp_split_to_array(regexp_replace(csv_text, '^\x{{FEFF}}', ''), '\r?\n')
            IF l <> ''] AS lines,
           CASE feed
               WHEN 'biometric' THEN ['bio_age_17_', 'bio_age_5_17']
               WHEN 'demographic' THEN ['demo_age_17_', 'demo_age_5_17']
               WHEN 'enrolment' THEN ['age_18_greater', 'age_5_17', 'age_0_5']
           END AS oldest_first
    FROM feed_files
),
headed AS (
    SELECT *, {_split_csv_fields_sql("lines[1]")} AS header,
           CASE WHEN oldest_first IS NULL THEN 'unknown_feed'
                WHEN lines[1] IS NULL THEN 'empty'
                WHEN NOT list_has_all(header, ['date', 'pincode'] || oldest_first)
                    THEN 'missing_column'
           END AS problem
    FROM files
),
texts AS (
    SELECT file_id, feed, len(fields) <> len(header) AS malformed,
           {_field_value_sql("'date'")} AS date_text,
           {_field_value_sql("'pincode'")} AS pin,
           {_field_value_sql("oldest_first[3]")} AS infants,
           {_field_value_sql("oldest_first[2]")} AS children,
           {_field_value_sql("oldest_first[1]")} AS adults
    FROM (
        SELECT *, {_split_csv_fields_sql("line")} AS fields
        FROM (
            SELECT file_id, feed, header, oldest_first, unnest(lines[2:]) AS line
            FROM headed WHERE problem IS NULL
        )
    )
),
judged AS (
    SELECT *, {parse_date_sql("date_text")} AS day_read,
           CASE WHEN malformed THEN 'malformed'
                WHEN len([n FOR n IN [pin, infants, children, adults]
                          IF NOT regexp_full_match(n, '\d{{1,15}}(\.0)?')]) > 0 THEN 'bad_number'
                WHEN day_read IS NULL THEN 'bad_date'
                WHEN pin IS NULL THEN 'no_pincode'
                ELSE 'ok' END AS status
    FROM texts
),
lines AS (
    SELECT file_id, feed, status,
           if(status = 'ok', pin, NULL)::DECIMAL(18, 1)::BIGINT AS pincode,
           if(status = 'ok', day_read, NULL) AS activity_day,
           if(status = 'ok', infants, NULL)::DECIMAL(18, 1)::BIGINT AS infant_count,
           if(status = 'ok', children, NULL)::DECIMAL(18, 1)::BIGINT AS child_count,
           if(status = 'ok', adults, NULL)::DECIMAL(18, 1)::BIGINT AS adult_count
    FROM judged
),
ok_lines AS (SELECT *, strftime(activity_day, '%Y-%m') AS month FROM lines WHERE status = 'ok')"""


def summary_ctes(scored_relation: str) -> str:
    """Build the `judged_months` and `summary` CTEs from scored rows with a `peer_group` column."""
    return f"""
judged_months AS (
    SELECT *, identity_churn >= churn_p90 AS ici_top10, identity_churn >= churn_p75 AS ici_top25,
           CASE WHEN bdr_valid > bdr_cap THEN bdr_cap ELSE bdr_valid END AS bdr_capped
    FROM (
        SELECT *, demo_adult = 0 AS biometric_only, bio_adult / nullif(demo_adult, 0) AS bdr_valid,
               quantile_cont(identity_churn, 0.90) OVER peers AS churn_p90,
               quantile_cont(identity_churn, 0.75) OVER peers AS churn_p75,
               quantile_cont(bio_adult / nullif(demo_adult, 0), 0.95) OVER peers AS bdr_cap
        FROM {scored_relation} WINDOW peers AS (PARTITION BY peer_group)
    )
),
pins AS (
    SELECT peer_group, pincode, count(*) AS months_total,
           count(*) FILTER (ici_top10) AS top10_count, count(*) FILTER (ici_top25) AS top25_count,
           top10_count / months_total AS top10_frac, top25_count / months_total AS top25_frac,
           count(*) FILTER (biometric_only) AS biometric_only_count,
           biometric_only_count / months_total AS biometric_only_frac,
           median(bdr_capped) AS median_bdr, avg(bdr_capped ORDER BY bdr_capped) AS mean_bdr,
           avg(cbcr ORDER BY cbcr) AS mean_cbcr, median(cbcr) AS median_cbcr,
           avg(enrol_saturation ORDER BY enrol_saturation) AS mean_enrol_sat,
           median(enrol_saturation) AS median_enrol_sat, avg(enrol_total) AS mean_new_enrol
    FROM judged_months GROUP BY peer_group, pincode
),
summary AS (
    SELECT *, coalesce(median_bdr >= bdr_cutoff, false) AS high_bdr,
           biometric_only_frac >= bio_only_cutoff AS high_bio_only,
           mean_cbcr <= cbcr_cutoff AS low_cbcr,
           median_enrol_sat <= saturation_cutoff AS is_saturated,
           high_bdr AND high_bio_only AS relative_danger,
           coalesce(median_bdr > 1, false) AND high_bio_only AS absolute_danger
    FROM (
        SELECT *, quantile_cont(median_bdr, 0.75) OVER peers AS bdr_cutoff,
               quantile_cont(biometric_only_frac, 0.75) OVER peers AS bio_only_cutoff,
               quantile_cont(mean_cbcr, 0.25) OVER peers AS cbcr_cutoff,
               quantile_cont(median_enrol_sat, 0.25) OVER peers AS saturation_cutoff
        FROM pins WINDOW peers AS (PARTITION BY peer_group)
    )
)"""


WITH_SUMMARY = (
    f"{WITH_PANEL}, {summary_ctes('(SELECT *, 0 AS peer_group FROM scored)')}"
)

SUMMARY_COLUMNS = """
    pincode, months_total, top10_count, top25_count, top10_frac, top25_frac,
    biometric_only_count, biometric_only_frac, median_bdr, mean_bdr, high_bdr, high_bio_only,
    mean_cbcr, median_cbcr, low_cbcr, mean_enrol_sat, median_enrol_sat, is_saturated"""

-- Each request's problem, or its window and path.
WITH checked AS (
    SELECT DISTINCT
        *,
        coalesce(number_of_days, 0) AS n_days,
        coalesce(number_of_months, 0) AS n_months,
        CASE
            WHEN coalesce(cutoff_days, -1) NOT BETWEEN 0 AND 999
                OR n_days NOT BETWEEN 0 AND 999
                OR n_months NOT BETWEEN 0 AND 999
                OR build_tag IS NULL
                OR coalesce(report_name, '') NOT IN (
                    'TRANSFER_OUTCOMES_PER_SUPPLIER_PATHWAY', 'TRANSFER_LEVEL_TECHNICAL_FAILURES',
                    'SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES', 'TRANSFER_DETAILS_BY_HOUR'
                )
                THEN 'bad_setting'
            WHEN start_datetime IS NULL AND n_days = 0 AND n_months = 0 THEN 'no_window'
            WHEN start_datetime IS NULL THEN NULL
            WHEN end_datetime IS NULL THEN 'missing_end'
            WHEN CAST(start_datetime AS TIME) <> TIME '00:00:00'
                OR CAST(end_datetime AS TIME) <> TIME '00:00:00' THEN 'not_midnight'
            WHEN start_datetime > end_datetime THEN 'start_after_end'
        END AS problem
    FROM report_requests
),
windows AS (
    SELECT
        *,
        CAST(CASE
            WHEN start_datetime IS NOT NULL THEN end_datetime
            WHEN n_days > 0 THEN requested_at - to_days(cutoff_days)
            ELSE date_trunc('month', requested_at)
        END AS DATE) AS window_end,
        CAST(CASE
            WHEN start_datetime IS NOT NULL THEN start_datetime
            WHEN n_days > 0 THEN window_end - to_days(n_days)
            ELSE window_end - to_months(n_months)
        END AS DATE) AS window_start
    FROM checked
    WHERE problem IS NULL
)
SELECT
    request_id,
    problem,
    CASE
        WHEN start_datetime IS NOT NULL THEN 'custom'
        WHEN n_days > 0 THEN n_days || '-days'
        ELSE n_months || '-months'
    END AS window_label,
    window_start,
    window_end,
    'v5/' || window_label || strftime(window_start, '/%Y/%m/%d/%Y-%m-%d-to-') || (window_end - 1)
        || '-' || lower(report_name) || '--' || cutoff_days || '-days-cutoff.csv' AS report_path
FROM windows
UNION ALL BY NAME
SELECT request_id, problem FROM checked WHERE problem IS NOT NULL

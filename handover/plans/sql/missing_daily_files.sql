-- The daily files that requests need and the listing lacks.
WITH checked AS (
    SELECT DISTINCT
        *,
        coalesce(number_of_days, 0) AS n_days,
        coalesce(number_of_months, 0) AS n_months,
        CASE
            WHEN coalesce(cutoff_days, -1) NOT BETWEEN 0 AND 999
                OR n_days NOT BETWEEN 0 AND 999
                OR n_months NOT BETWEEN 0 AND 999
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
),
needed AS (
    SELECT *, CAST(unnest(range(window_start, window_end, INTERVAL 1 DAY)) AS DATE) AS file_date
    FROM windows
)
SELECT
    cutoff_days,
    file_date,
    'v11/cutoff-' || cutoff_days || strftime(file_date, '/%Y/%m/%d/%Y-%m-%d-transfers.parquet')
        AS expected_key,
    count(DISTINCT request_id) AS blocked_requests,
    min(requested_at) AS first_needed_at
FROM needed
WHERE expected_key NOT IN (SELECT object_key FROM input_files)
GROUP BY cutoff_days, file_date

-- The run metrics of each request that has a window.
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
stored AS (
    SELECT * FROM early_transfers WHERE cutoff_days <> 14
    UNION ALL BY NAME
    SELECT 14 AS cutoff_days, * FROM transfers
)
SELECT
    request_id,
    window_start,
    window_end,
    count(source_row) AS total_transfers,
    count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
    CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
        AS technical_failures_percentage
FROM windows
LEFT JOIN stored ON stored.cutoff_days = windows.cutoff_days
    AND file_date >= window_start AND file_date < window_end
GROUP BY request_id, window_start, window_end

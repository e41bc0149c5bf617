-- The metadata of a run in which 90 days win over a lone end and one month.
WITH metrics AS (
    SELECT
        count(*) AS total_transfers,
        count(*) FILTER (status = 'Technical failure') AS total_technical_failures,
        CAST(printf('%.2f', total_technical_failures / nullif(total_transfers, 0) * 100) AS DOUBLE)
            AS technical_failures_percentage
    FROM transfers
    WHERE file_date BETWEEN DATE '2024-01-09' AND DATE '2024-04-07'
)
SELECT
    'a1b2c3d' AS version,
    'SUB_ICB_LOCATION_LEVEL_INTEGRATION_TIMES' AS report_name,
    'None' AS config_start_datetime,
    '2024-03-01T00:00:00+00:00' AS config_end_datetime,
    '1' AS config_number_of_months,
    '90' AS config_number_of_days,
    '14' AS config_cutoff_days,
    '2024-01-09T00:00:00+00:00' AS reporting_window_start_datetime,
    '2024-04-08T00:00:00+00:00' AS reporting_window_end_datetime,
    CAST(COLUMNS(*) AS VARCHAR),
    'True' AS send_email_notification
FROM metrics

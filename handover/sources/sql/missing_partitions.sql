-- Days inside each data set's span that have no listed file.
WITH stored AS (
    SELECT * FROM early_transfers WHERE cutoff_days <> 14
    UNION ALL BY NAME
    SELECT 14 AS cutoff_days, * FROM transfers
),
days AS (
    SELECT
        cutoff_days,
        CAST(unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS DATE)
            AS file_date
    FROM stored
    GROUP BY cutoff_days
),
needed AS (
    SELECT
        *,
        'v11/cutoff-' || cutoff_days || strftime(file_date, '/%Y/%m/%d/%Y-%m-%d-transfers.parquet')
            AS expected_key
    FROM days
)
SELECT * FROM needed WHERE expected_key NOT IN (SELECT object_key FROM input_files)

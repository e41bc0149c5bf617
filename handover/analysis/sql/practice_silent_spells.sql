-- Gaps of 14 days or more after a practice's active days.
WITH active AS (
    SELECT requesting_practice_ods_code AS practice_code, file_date FROM transfers
    UNION
    SELECT sending_practice_ods_code, file_date FROM transfers
),
gaps AS (
    SELECT
        practice_code,
        file_date + 1 AS silent_from,
        coalesce(lead(file_date) OVER by_date - 1, last_day) AS silent_to,
        CAST(silent_to - file_date AS INTEGER) AS silent_days,
        lead(file_date) OVER by_date IS NOT NULL AS resumed
    FROM active, (SELECT max(file_date) AS last_day FROM transfers)
    WHERE practice_code IS NOT NULL
    WINDOW by_date AS (PARTITION BY practice_code ORDER BY file_date)
)
SELECT * FROM gaps WHERE silent_days >= 14

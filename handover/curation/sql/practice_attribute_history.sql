-- Runs of days with an equal name and location.
WITH states AS (
    SELECT
        requesting_practice_ods_code AS practice_code,
        requesting_practice_name AS practice_name,
        requesting_practice_sicbl_ods_code AS location_code,
        file_date
    FROM transfers
    WHERE practice_code IS NOT NULL AND practice_name IS NOT NULL AND location_code IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY practice_code, file_date ORDER BY source_row DESC) = 1
),
islands AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY practice_code ORDER BY file_date) - row_number() OVER (
            PARTITION BY practice_code, practice_name, location_code ORDER BY file_date
        ) AS island
    FROM states
)
SELECT
    practice_code,
    CAST(row_number() OVER runs AS INTEGER) AS version_no,
    practice_name,
    location_code,
    min(file_date) AS valid_from,
    lead(min(file_date)) OVER runs AS valid_to,
    count(*) AS days_seen
FROM islands
GROUP BY practice_code, practice_name, location_code, island
WINDOW runs AS (PARTITION BY practice_code ORDER BY min(file_date))

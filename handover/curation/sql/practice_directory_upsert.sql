-- The last known value of each attribute of each practice.
WITH sightings AS (
    SELECT
        file_date, source_row, true AS is_requester,
        requesting_practice_ods_code AS practice_code,
        requesting_practice_name AS practice_name,
        requesting_practice_asid AS asid,
        requesting_supplier AS supplier_name,
        requesting_practice_sicbl_ods_code AS location_code,
        requesting_practice_sicbl_name AS location_name
    FROM transfers
    UNION ALL
    SELECT
        file_date, source_row, false AS is_requester,
        sending_practice_ods_code AS practice_code,
        sending_practice_name AS practice_name,
        sending_practice_asid AS asid,
        sending_supplier AS supplier_name,
        sending_practice_sicbl_ods_code AS location_code,
        sending_practice_sicbl_name AS location_name
    FROM transfers
)
SELECT
    practice_code,
    last(practice_name ORDER BY file_date, source_row, is_requester)
        FILTER (practice_name IS NOT NULL) AS practice_name,
    last(asid ORDER BY file_date, source_row, is_requester)
        FILTER (asid IS NOT NULL) AS asid,
    last(supplier_name ORDER BY file_date, source_row, is_requester)
        FILTER (supplier_name IS NOT NULL) AS supplier_name,
    last(location_code ORDER BY file_date, source_row, is_requester)
        FILTER (location_code IS NOT NULL) AS location_code,
    last(location_name ORDER BY file_date, source_row, is_requester)
        FILTER (location_name IS NOT NULL) AS location_name,
    min(file_date) AS first_seen,
    max(file_date) AS last_seen,
    count(*) FILTER (is_requester) AS times_requesting,
    count(*) FILTER (NOT is_requester) AS times_sending
FROM sightings
WHERE practice_code IS NOT NULL
GROUP BY practice_code

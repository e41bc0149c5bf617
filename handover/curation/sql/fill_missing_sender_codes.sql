-- The nearest row of the same sending system that has a practice code.
WITH marked AS (
    SELECT
        *,
        CASE WHEN sending_practice_asid IS NOT NULL AND sending_practice_ods_code IS NOT NULL
            THEN source_row END AS donor_row
    FROM transfers
),
neighbours AS (
    SELECT
        *,
        lag(donor_row IGNORE NULLS) OVER same_system AS earlier,
        lead(donor_row IGNORE NULLS) OVER same_system AS later
    FROM marked
    WINDOW same_system AS (PARTITION BY sending_practice_asid ORDER BY file_date, source_row)
)
SELECT
    gap.source_row,
    gap.sending_practice_asid,
    CASE WHEN earlier IS NOT NULL THEN 'earlier' WHEN later IS NOT NULL THEN 'later'
        ELSE 'unresolved' END AS fill_kind,
    donor.sending_practice_ods_code AS practice_code,
    donor.sending_practice_sicbl_ods_code AS location_code,
    donor.source_row AS donor_source_row
FROM neighbours AS gap LEFT JOIN transfers AS donor ON donor.source_row = coalesce(earlier, later)
WHERE gap.sending_practice_ods_code IS NULL

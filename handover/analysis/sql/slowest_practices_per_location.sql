-- Each location's five practices with the highest share of missed targets.
WITH practices AS (
    SELECT
        requesting_practice_sicbl_ods_code AS location_code,
        requesting_practice_ods_code AS practice_code,
        count(*) AS received,
        count(*) FILTER (failure_reason IN ('Integrated late', 'Transferred, not integrated'))
            AS breaches,
        breaches / received * 100 AS breach_pct
    FROM transfers
    WHERE status IN ('Integrated on time', 'Process failure')
        AND location_code IS NOT NULL AND practice_code IS NOT NULL
    GROUP BY location_code, practice_code
)
SELECT
    location_code,
    CAST(row_number() OVER (
        PARTITION BY location_code ORDER BY breaches / received DESC, received DESC, practice_code
    ) AS INTEGER) AS place_no,
    * EXCLUDE (location_code)
FROM practices
WHERE received >= 10
QUALIFY place_no <= 5

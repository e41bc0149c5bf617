-- The name and location in each practice's first received transfer.
SELECT
    requesting_practice_ods_code,
    first(requesting_practice_sicbl_name ORDER BY file_date, source_row)
        AS requesting_practice_sicbl_name,
    first(requesting_practice_sicbl_ods_code ORDER BY file_date, source_row)
        AS requesting_practice_sicbl_ods_code,
    first(requesting_practice_name ORDER BY file_date, source_row)
        AS requesting_practice_name
FROM transfers
WHERE status IN ('Integrated on time', 'Process failure')
GROUP BY requesting_practice_ods_code

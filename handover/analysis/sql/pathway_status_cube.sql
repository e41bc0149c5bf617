-- Status counts for all subsets of week and the two suppliers.
WITH weekly AS (
    SELECT *, CAST(date_trunc('week', file_date) AS DATE) AS week_start FROM transfers
)
SELECT
    if(grouping(week_start) = 0, 'W', '-') || if(grouping(requesting_supplier) = 0, 'R', '-')
        || if(grouping(sending_supplier) = 0, 'S', '-') AS grouped_by,
    week_start, requesting_supplier, sending_supplier,
    count(*) AS transfer_count,
    count(*) FILTER (status = 'Integrated on time') AS on_time,
    count(*) FILTER (status = 'Process failure') AS process_failures,
    count(*) FILTER (status = 'Technical failure') AS technical_failures,
    count(*) FILTER (status = 'Unclassified failure') AS unclassified_failures,
    transfer_count - on_time - process_failures - technical_failures - unclassified_failures
        AS other_status,
    technical_failures / transfer_count * 100 AS technical_failure_pct
FROM weekly
GROUP BY CUBE (week_start, requesting_supplier, sending_supplier)
HAVING count(*) > 0

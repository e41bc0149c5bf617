-- The five commonest causes of technical failure on each pathway, with ties.
WITH wording AS (
    SELECT map(list(code), list(description)) AS descriptions FROM error_codes
),
causes AS (
    SELECT
        requesting_supplier, sending_supplier, failure_reason,
        array_to_string(list_transform(
            list_sort(list_distinct(
                list_concat(final_error_codes, sender_error_codes, intermediate_error_codes, [])
            )),
            lambda code: code || ' - ' || coalesce(descriptions[code], 'Unknown error code')
        ), ', ') AS all_errors,
        count(*) AS failures
    FROM transfers, wording
    WHERE status = 'Technical failure'
    GROUP BY ALL
)
SELECT
    *,
    CAST(rank() OVER (pathway ORDER BY failures DESC) AS INTEGER) AS cause_rank,
    failures / sum(failures) OVER pathway * 100 AS pct_of_pathway_failures,
    sum(failures) OVER (pathway ORDER BY failures DESC) / sum(failures) OVER pathway * 100
        AS cumulative_pct
FROM causes
WINDOW pathway AS (PARTITION BY requesting_supplier, sending_supplier)
QUALIFY cause_rank <= 5

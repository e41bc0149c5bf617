-- Rules from the frequent sets of two and three error codes.
WITH entries AS (
    SELECT source_row, unnest(list_distinct(
        list_concat(final_error_codes, sender_error_codes, intermediate_error_codes)
    )) AS code
    FROM transfers
),
total AS (
    SELECT count(DISTINCT source_row) AS baskets FROM entries
),
subsets AS (
    SELECT [code] AS items FROM entries
    UNION ALL
    SELECT [a.code, b.code]
    FROM entries AS a JOIN entries AS b USING (source_row)
    WHERE a.code < b.code
    UNION ALL
    SELECT [a.code, b.code, c.code]
    FROM entries AS a JOIN entries AS b USING (source_row) JOIN entries AS c USING (source_row)
    WHERE a.code < b.code AND b.code < c.code
),
supports AS (
    SELECT items, count(*) AS support FROM subsets GROUP BY items
)
SELECT
    array_to_string(rest.items, ',') AS antecedent,
    consequent,
    whole.support AS support_count,
    whole.support / rest.support AS confidence,
    confidence * baskets / single.support AS lift
FROM total, supports AS whole, unnest(whole.items) AS member(consequent),
    supports AS rest, supports AS single
WHERE whole.support >= 2 AND whole.support * 1000 >= baskets
    AND rest.items = list_filter(whole.items, lambda code: code <> consequent)
    AND single.items = [consequent]

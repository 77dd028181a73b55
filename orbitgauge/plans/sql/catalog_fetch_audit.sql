-- uses: usable_answers
WITH usable AS (
    SELECT fetch_id, launch_id, count(*) AS usable_answers, list(DISTINCT page_number) AS numbers,
        max(try_cast(json_extract(body, '$.meta.pagination.totalPages')::VARCHAR AS INT)) AS total_pages
    FROM usable_answers
    GROUP BY ALL
)
SELECT fetch_id, launch_id, answers, answers - coalesce(usable_answers, 0) AS failed_answers, total_pages,
    coalesce(len([n FOR n IN numbers IF n BETWEEN 1 AND total_pages]), 0) AS pages_present,
    coalesce(total_pages >= 1 AND total_pages = pages_present, false) AS complete
FROM (SELECT fetch_id, launch_id, count(*) AS answers FROM catalog_pages GROUP BY ALL)
LEFT JOIN usable USING (fetch_id, launch_id)

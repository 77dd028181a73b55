-- The catalog answers whose body is a JSON object with an array under 'data'.
SELECT * FROM catalog_pages
WHERE http_status = 200 AND CASE WHEN json_valid(body) THEN json_type(body, '$.data') = 'ARRAY' END

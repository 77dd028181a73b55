-- Every non-empty line of the answered downloads, split into fields; line 1 is the header.
-- A line that ends inside quotes has none.
SELECT download_id, line_number, if(regexp_full_match(line, '(("([^"]|"")*"|[^,"][^,]*|),)*"([^"]|"")*'), [], [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]) AS fields
FROM element_files, unnest(regexp_split_to_array(body, '\r?\n')) WITH ORDINALITY split(line, line_number)
WHERE http_status = 200 AND line != ''

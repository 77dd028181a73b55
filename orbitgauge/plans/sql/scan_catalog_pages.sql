-- uses: usable_answers
WITH objects AS (
    SELECT page_id, (place - 1)::INT AS position, fetch_id, launch_id, page_number, element -> 'attributes' AS a
    FROM usable_answers, unnest(json_extract(body, '$.data[*]')) WITH ORDINALITY listed(element, place)
), fields AS (
    SELECT * EXCLUDE (a), a ->> 'cosparId' AS cosparid, a ->> 'name' AS name, a ->> 'objectClass' AS objectclass,
        a ->> 'shape' AS shape, a -> 'satno' AS satno, a -> 'vimpelId' AS vimpelid, a -> 'mass' AS mass,
        a -> 'width' AS width, a -> 'height' AS height, a -> 'depth' AS depth, a -> 'diameter' AS diameter,
        a -> 'span' AS span, a -> 'xSectMin' AS xsectmin, a -> 'xSectAvg' AS xsectavg, a -> 'xSectMax' AS xsectmax
    FROM objects
)
SELECT page_id, position, fetch_id, launch_id, page_number, cosparid, name, objectclass, shape,
    try_cast(COLUMNS('^(satno|vimpelid)$')::VARCHAR AS BIGINT),
    try_cast(COLUMNS('^(mass|width|height|depth|diameter|span|xsect...)$')::VARCHAR AS DOUBLE)
FROM fields

-- Search outcome and hit count of every stored standards row.
WITH latest AS (SELECT query, status, payload, fetched_at, CASE
    WHEN status IS NULL THEN 'transport_error'
    WHEN status <> 200 THEN 'http_error'
    WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
    WHEN json_type(payload, '$.tracks') = 'NULL' OR json_type(payload, '$.tracks.items') = 'NULL' THEN 'null_tracks'
    WHEN json_type(payload, '$.tracks') IS NULL OR json_type(payload, '$.tracks.items') IS DISTINCT FROM 'ARRAY'
         OR json_array_length(payload, '$.tracks.items') = 0 THEN 'empty'
    WHEN list_bool_or(list_transform(range(CAST(least(json_array_length(payload, '$.tracks.items'), 10) AS BIGINT)),
           lambda i: json_type(payload, '$.tracks.items[' || i || ']') = 'NULL'
                OR coalesce(json_type(payload, '$.tracks.items[' || i || '].artists[0]') = 'NULL', false))) THEN 'bad_item'
    ELSE 'ok' END AS verdict,
         json_array_length(payload, '$.tracks.items') AS n_items
  FROM (SELECT *, row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC,
                                     CASE WHEN status = 200 THEN 0 ELSE 1 END, payload ASC NULLS LAST) AS rn
        FROM search_responses)
  WHERE rn = 1)
SELECT s.catalog_id, s.rank, s.slug, 'track:"' || s.title || '"' AS query,
       coalesce(l.verdict, 'not_landed') AS result,
       CAST(CASE WHEN l.verdict = 'ok' THEN least(l.n_items, 10) ELSE 0 END AS INTEGER) AS n_hits
FROM standards s LEFT JOIN latest l ON l.query = 'track:"' || s.title || '"'

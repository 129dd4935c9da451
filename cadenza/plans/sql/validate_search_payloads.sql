-- Verdict of every landed search response.
SELECT query, fetched_at, status, verdict,
       CASE WHEN verdict = 'ok' THEN CAST(json_array_length(payload, '$.tracks.items') AS INTEGER) END AS n_items
FROM (SELECT *, CASE
    WHEN status IS NULL THEN 'transport_error'
    WHEN status <> 200 THEN 'http_error'
    WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
    WHEN json_type(payload, '$.tracks') = 'NULL' OR json_type(payload, '$.tracks.items') = 'NULL' THEN 'null_tracks'
    WHEN json_type(payload, '$.tracks') IS NULL OR json_type(payload, '$.tracks.items') IS DISTINCT FROM 'ARRAY'
         OR json_array_length(payload, '$.tracks.items') = 0 THEN 'empty'
    WHEN list_bool_or(list_transform(range(CAST(least(json_array_length(payload, '$.tracks.items'), 10) AS BIGINT)),
           lambda i: json_type(payload, '$.tracks.items[' || i || ']') = 'NULL'
                OR coalesce(json_type(payload, '$.tracks.items[' || i || '].artists[0]') = 'NULL', false))) THEN 'bad_item'
    ELSE 'ok' END AS verdict FROM search_responses)

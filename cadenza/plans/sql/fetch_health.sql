-- Fetches per lower-cased host and outcome, repeats included.
SELECT lower(nullif(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^@/?#]*@)?([^:/?#]*)', 1), '')) AS host,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       count(*) AS n_fetches, count(DISTINCT url) AS n_urls, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM responses
GROUP BY 1, 2

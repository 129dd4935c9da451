-- Final fetch per URL: newest, then status 200, then the smaller body (NULL last);
-- its outcome, and its body decoded as UTF-8 when valid, otherwise as ISO-8859-1.
WITH ranked AS (
  SELECT *, count(*) OVER (PARTITION BY url) AS n_fetches,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, CASE WHEN status = 200 THEN 0 ELSE 1 END,
                                                      body ASC NULLS LAST) AS rn
  FROM responses
)
SELECT url, status,
       CASE WHEN status IS NULL THEN 'transport_error' WHEN status >= 400 THEN 'http_error' ELSE 'ok' END AS outcome,
       CASE WHEN status IS NOT NULL AND status < 400 AND body IS NOT NULL THEN
         coalesce(TRY(decode(body)),
                  array_to_string(list_transform(range(octet_length(body)),
                                                 lambda i: chr(CAST('0x' || substr(hex(body), 2 * i + 1, 2) AS INTEGER))), ''))
       END AS html,
       fetched_at, n_fetches
FROM ranked WHERE rn = 1

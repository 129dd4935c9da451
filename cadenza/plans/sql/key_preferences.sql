-- The key each tune is most often called in.
WITH keyed AS (
  SELECT slug, nullif(upper(left(k, 1)) || substr(k, 2), '') AS key
  FROM (SELECT DISTINCT call_id, slug,
               regexp_replace(music_key, '^[\s\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS k
        FROM session_calls WHERE slug IS NOT NULL)
),
counts AS (
  SELECT slug, key, count(*) AS n, row_number() OVER (PARTITION BY slug ORDER BY count(*) DESC, key) AS rn
  FROM keyed WHERE key IS NOT NULL GROUP BY slug, key
)
SELECT c.slug, t.total AS n_keyed_calls, c.key AS top_key, CAST(c.n AS DOUBLE) / t.total AS top_share
FROM counts c JOIN (SELECT slug, sum(n) AS total FROM counts GROUP BY slug) t ON t.slug = c.slug
WHERE c.rn = 1

-- Per caller: calls, sessions, distinct tunes and the favourite tune's share.
WITH calls AS (SELECT DISTINCT * FROM session_calls WHERE caller IS NOT NULL),
tune_counts AS (
  SELECT caller, slug, count(*) AS n,
         row_number() OVER (PARTITION BY caller ORDER BY count(*) DESC, slug) AS rn
  FROM calls WHERE slug IS NOT NULL GROUP BY caller, slug
)
SELECT c.caller, count(*) AS n_calls, count(DISTINCT c.session_id) AS n_sessions,
       count(DISTINCT c.slug) AS n_tunes, t.slug AS top_slug,
       CAST(t.n AS DOUBLE) / nullif(count(c.slug), 0) AS top_share
FROM calls c LEFT JOIN tune_counts t ON t.caller = c.caller AND t.rn = 1
GROUP BY c.caller, t.slug, t.n

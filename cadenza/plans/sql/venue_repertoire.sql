-- Per venue: sessions, calls, distinct tunes and the favourite tune's share.
WITH calls AS (SELECT DISTINCT * FROM session_calls),
tune_counts AS (
  SELECT venue, slug, count(*) AS n,
         row_number() OVER (PARTITION BY venue ORDER BY count(*) DESC, slug) AS rn
  FROM calls WHERE slug IS NOT NULL GROUP BY venue, slug
)
SELECT c.venue, count(DISTINCT c.session_id) AS n_sessions, count(*) AS n_calls,
       count(DISTINCT c.slug) AS n_tunes, t.slug AS top_slug,
       CAST(t.n AS DOUBLE) / nullif(count(c.slug), 0) AS top_share
FROM calls c LEFT JOIN tune_counts t ON t.venue = c.venue AND t.rn = 1
GROUP BY c.venue, t.slug, t.n

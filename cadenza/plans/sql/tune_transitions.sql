-- Consecutive tunes within sessions.
WITH calls AS (SELECT DISTINCT * FROM session_calls WHERE slug IS NOT NULL),
pairs AS (
  SELECT session_id, slug AS from_slug,
         lead(slug) OVER (PARTITION BY session_id ORDER BY called_at, call_id) AS to_slug
  FROM calls
)
SELECT from_slug, to_slug, count(*) AS n_transitions, count(DISTINCT session_id) AS n_sessions
FROM pairs WHERE to_slug IS NOT NULL
GROUP BY from_slug, to_slug

-- Calls, sessions, venues and first and last call per tune.
SELECT slug, count(DISTINCT call_id) AS n_calls, count(DISTINCT session_id) AS n_sessions,
       count(DISTINCT venue) AS n_venues, min(called_at) AS first_called_at, max(called_at) AS last_called_at
FROM session_calls WHERE slug IS NOT NULL
GROUP BY slug

-- Per caller, the ten tunes most called at the sessions they attend that they never called.
WITH calls AS (SELECT DISTINCT * FROM session_calls),
attended AS (SELECT DISTINCT caller, session_id FROM calls WHERE caller IS NOT NULL),
heard AS (
  SELECT a.caller, c.slug, count(*) AS n_calls, count(DISTINCT c.session_id) AS n_sessions
  FROM attended a JOIN calls c ON c.session_id = a.session_id
  WHERE c.slug IS NOT NULL AND (a.caller, c.slug) NOT IN (SELECT caller, slug FROM calls WHERE caller IS NOT NULL AND slug IS NOT NULL)
  GROUP BY 1, 2)
SELECT * FROM (
  SELECT caller, CAST(row_number() OVER (PARTITION BY caller ORDER BY n_calls DESC, slug) AS INTEGER) AS position, slug, n_calls, n_sessions
  FROM heard)
WHERE position <= 10

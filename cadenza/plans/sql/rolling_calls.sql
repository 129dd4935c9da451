-- Daily calls per tune and the calls of the 28 days ending that day.
WITH daily AS (
  SELECT slug, CAST(called_at AS DATE) AS day, count(DISTINCT call_id) AS n_calls
  FROM session_calls WHERE slug IS NOT NULL
  GROUP BY slug, CAST(called_at AS DATE)
)
SELECT a.slug, a.day, a.n_calls, sum(b.n_calls) AS calls_28d
FROM daily a JOIN daily b ON a.slug = b.slug AND b.day BETWEEN a.day - INTERVAL 27 DAY AND a.day
GROUP BY a.slug, a.day, a.n_calls

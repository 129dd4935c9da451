-- Monthly calls per tune and the change from the previous calendar month.
WITH monthly AS (
  SELECT slug, CAST(date_trunc('month', called_at) AS DATE) AS month, count(DISTINCT call_id) AS n_calls
  FROM session_calls WHERE slug IS NOT NULL
  GROUP BY 1, 2
)
SELECT m.slug, m.month, m.n_calls, coalesce(p.n_calls, 0) AS prev_calls, m.n_calls - coalesce(p.n_calls, 0) AS change
FROM monthly m LEFT JOIN monthly p ON p.slug = m.slug AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)

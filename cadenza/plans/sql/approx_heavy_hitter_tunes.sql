-- Tunes with at least one percent of a month's calls (exact counts).
WITH calls AS (SELECT DISTINCT call_id, slug, CAST(date_trunc('month', called_at) AS DATE) AS month
               FROM session_calls WHERE slug IS NOT NULL),
per AS (SELECT month, slug, count(*) AS est_calls FROM calls GROUP BY 1, 2),
tot AS (SELECT month, sum(est_calls) AS m FROM per GROUP BY 1)
SELECT p.month, p.slug, p.est_calls, p.est_calls / t.m AS est_share
FROM per p JOIN tot t USING (month)
WHERE p.est_calls >= 0.01 * t.m

-- Each session's venue, start, calls and tunes in call order.
WITH calls AS (SELECT DISTINCT * FROM session_calls),
venue_counts AS (
  SELECT session_id, venue, count(*) AS n,
         row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, venue) AS rn
  FROM calls GROUP BY session_id, venue
)
SELECT c.session_id, v.venue, min(c.called_at) AS session_start, count(*) AS n_calls,
       coalesce(list(c.slug ORDER BY c.called_at, c.call_id) FILTER (WHERE c.slug IS NOT NULL), []) AS tunes
FROM calls c JOIN venue_counts v ON v.session_id = c.session_id AND v.rn = 1
GROUP BY c.session_id, v.venue

-- Sessions per caller, pairs of them that overlap in time, and the most at one moment.
WITH stays AS (SELECT caller, session_id, min(called_at) AS first, max(called_at) AS last
               FROM session_calls WHERE caller IS NOT NULL GROUP BY 1, 2),
clashes AS (SELECT a.caller, count(*) AS n FROM stays a JOIN stays b
            ON a.caller = b.caller AND a.session_id < b.session_id AND a.first <= b.last AND b.first <= a.last GROUP BY 1),
crowds AS (SELECT caller, max(n) AS n
           FROM (SELECT a.caller, a.session_id, count(*) AS n FROM stays a JOIN stays b
                 ON a.caller = b.caller AND b.first <= a.first AND a.first <= b.last GROUP BY 1, 2) GROUP BY 1)
SELECT s.caller, count(*) AS n_sessions, coalesce(any_value(c.n), 0) AS n_clashes, any_value(m.n) AS min_people
FROM stays s LEFT JOIN clashes c ON c.caller = s.caller JOIN crowds m ON m.caller = s.caller GROUP BY s.caller

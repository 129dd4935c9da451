-- call_ids delivered more than once.
SELECT call_id, count(*) AS n_deliveries FROM session_calls GROUP BY call_id HAVING count(*) > 1

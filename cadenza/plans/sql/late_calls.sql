-- Calls (once per call_id) that arrived more than two hours after they were made.
SELECT call_id, slug, venue, called_at, received_at,
       (epoch_us(received_at) - epoch_us(called_at)) // 1000000 AS delay_seconds
FROM (SELECT DISTINCT * FROM session_calls)
WHERE epoch_us(received_at) - epoch_us(called_at) > CAST(7200000000 AS BIGINT)

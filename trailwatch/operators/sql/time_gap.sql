SELECT session_id,
       (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS time_gap_seconds
FROM clean
WINDOW w AS (PARTITION BY entity_id ORDER BY "timestamp", session_id)

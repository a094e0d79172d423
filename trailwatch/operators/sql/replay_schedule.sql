, head AS (SELECT session_id, "timestamp" FROM clean ORDER BY "timestamp", session_id LIMIT 20000)
, g AS (
  SELECT session_id, "timestamp", row_number() OVER w AS pos,
         (epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w)) / 1e6 AS gap,
         (max(epoch_us("timestamp")) OVER () - min(epoch_us("timestamp")) OVER ()) / 1e6 AS span
  FROM head WINDOW w AS (ORDER BY "timestamp", session_id))
, d AS (SELECT pos, session_id, "timestamp",
               coalesce(least(greatest(gap / (greatest(span, 1.0) / 120.0), 0.0), 2.0), 0.0) AS delay_seconds
        FROM g)
SELECT pos::INTEGER AS pos, session_id, "timestamp", delay_seconds,
       sum(delay_seconds) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS send_offset_seconds
FROM d

peer AS (
  SELECT entity_type,
         avg(hour("timestamp")) AS peer_hour_mean,
         greatest(coalesce(stddev_samp(hour("timestamp")), 1.0), 1.0) AS peer_hour_std,
         avg(session_duration) AS peer_duration_mean,
         greatest(coalesce(stddev_samp(session_duration), 1.0), 1.0) AS peer_duration_std,
         avg(CASE WHEN auth_result = 'failure' THEN 1.0 ELSE 0.0 END) AS peer_failure_rate
  FROM clean WHERE entity_type IS NOT NULL GROUP BY entity_type
),
first_type AS (
  SELECT DISTINCT entity_id,
         first_value(entity_type) OVER (PARTITION BY entity_id ORDER BY "timestamp", session_id) AS first_type
  FROM clean
),
baseline AS (
  SELECT f.entity_id,
         CASE WHEN p.entity_type IS NULL THEN 12.0 ELSE p.peer_hour_mean END AS b_hour_mean,
         CASE WHEN p.entity_type IS NULL THEN 6.0 ELSE p.peer_hour_std END AS b_hour_std,
         CASE WHEN p.entity_type IS NULL THEN 60.0 ELSE p.peer_duration_mean END AS b_dur_mean,
         CASE WHEN p.entity_type IS NULL THEN 60.0 ELSE p.peer_duration_std END AS b_dur_std,
         CASE WHEN p.entity_type IS NULL THEN 0.02 ELSE p.peer_failure_rate END AS b_fail
  FROM first_type f LEFT JOIN peer p ON p.entity_type = f.first_type
),
frame AS (
  SELECT a.session_id, a.entity_id, a."timestamp", a.session_duration,
         count(b.session_id) AS n,
         avg(hour(b."timestamp") + minute(b."timestamp") / 60.0) AS own_hour_mean,
         stddev_pop(hour(b."timestamp") + minute(b."timestamp") / 60.0) AS own_hour_std,
         count(b.session_duration) AS dn,
         avg(b.session_duration) AS own_dur_mean,
         stddev_pop(b.session_duration) AS own_dur_std,
         count(CASE WHEN b.auth_result = 'failure' THEN 1 END) AS fails
  FROM clean a
  LEFT JOIN clean b
    ON b.entity_id = a.entity_id
   AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id))
   AND b."timestamp" >= a."timestamp" - INTERVAL 432000 SECOND
  GROUP BY a.session_id, a.entity_id, a."timestamp", a.session_duration
),
entity_feats AS (
  SELECT f.session_id, f.entity_id, f.n AS prior_session_count,
         CASE WHEN f.n < 5 THEN 1 ELSE 0 END AS is_cold_start,
         abs(hour(f."timestamp") + minute(f."timestamp") / 60.0
             - CASE WHEN f.n < 5 THEN b.b_hour_mean ELSE f.own_hour_mean END)
           / CASE WHEN f.n < 5 THEN b.b_hour_std ELSE greatest(f.own_hour_std, 1.0) END AS hour_zscore,
         abs(f.session_duration - CASE WHEN f.n < 5 OR f.dn = 0 THEN b.b_dur_mean ELSE f.own_dur_mean END)
           / CASE WHEN f.n < 5 OR f.dn = 0 THEN b.b_dur_std ELSE greatest(f.own_dur_std, 1.0) END AS duration_zscore,
         CASE WHEN f.n > 0 THEN f.fails::DOUBLE / f.n ELSE b.b_fail END AS rolling_failure_rate
  FROM frame f JOIN baseline b ON b.entity_id = f.entity_id
)

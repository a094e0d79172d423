SELECT entity_type,
       avg(hour("timestamp")) AS peer_hour_mean,
       greatest(coalesce(stddev_samp(hour("timestamp")), 1.0), 1.0) AS peer_hour_std,
       avg(session_duration) AS peer_duration_mean,
       greatest(coalesce(stddev_samp(session_duration), 1.0), 1.0) AS peer_duration_std,
       avg(CASE WHEN auth_result = 'failure' THEN 1.0 ELSE 0.0 END) AS peer_failure_rate
FROM clean WHERE entity_type IS NOT NULL GROUP BY entity_type

, win AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY entity_id ORDER BY updated_at DESC, update_id DESC) AS r
                 FROM profile_updates) WHERE r = 1)
, merged AS (
  SELECT entity_id, entity_type, home_locations, active_hours, resource_pool, typical_auth, device_fingerprints, sessions_per_day, avg_session_duration, role_sensitivity FROM win
  UNION ALL
  SELECT entity_id, entity_type, home_locations, active_hours, resource_pool, typical_auth, device_fingerprints, sessions_per_day, avg_session_duration, role_sensitivity FROM entity_profiles WHERE entity_id NOT IN (SELECT entity_id FROM win))
, act AS (SELECT entity_id, min("timestamp") AS first_seen, count(*) AS session_count FROM clean GROUP BY entity_id)
SELECT m.*, a.first_seen, coalesce(a.session_count, 0) AS session_count FROM merged m LEFT JOIN act a USING (entity_id)

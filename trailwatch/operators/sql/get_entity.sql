, act AS (SELECT entity_id, min("timestamp") AS first_seen, count(*) AS session_count FROM clean GROUP BY entity_id)
, ent AS (SELECT p.*, a.first_seen, coalesce(a.session_count, 0) AS session_count
          FROM entity_profiles p LEFT JOIN act a USING (entity_id))

SELECT entity_id, entity_type, home_locations, active_hours, resource_pool, typical_auth, device_fingerprints, sessions_per_day, avg_session_duration, role_sensitivity, first_seen, session_count FROM ent WHERE entity_id = 'dev_0000000'

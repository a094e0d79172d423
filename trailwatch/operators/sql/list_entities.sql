SELECT entity_id, entity_type, home_locations, active_hours, resource_pool, typical_auth, device_fingerprints, sessions_per_day, avg_session_duration, role_sensitivity FROM entity_profiles WHERE entity_type = 'service_account'
ORDER BY entity_id LIMIT 50 OFFSET 10

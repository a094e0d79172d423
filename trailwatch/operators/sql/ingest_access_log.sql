SELECT session_id, event_id, entity_id, entity_type, "timestamp", source_ip, geo_city, geo_country, geo_lat, geo_lon, resource_accessed, auth_method, auth_result, session_duration, command_sequence, device_os, device_mac, protocol, device_fingerprint, CAST("timestamp" AS DATE) AS event_date FROM clean

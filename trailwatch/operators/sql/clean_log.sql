WITH clean AS (
  SELECT DISTINCT session_id, event_id, entity_id, entity_type, "timestamp", source_ip, geo_city, geo_country,
         geo_lat, geo_lon, resource_accessed, auth_method, lower(trim(auth_result)) AS auth_result,
         session_duration, command_sequence, device_os, device_mac, protocol, device_fingerprint
  FROM access_events
  WHERE entity_id IS NOT NULL AND "timestamp" IS NOT NULL AND source_ip IS NOT NULL
)

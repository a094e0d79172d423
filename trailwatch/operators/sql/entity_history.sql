SELECT (row_number() OVER (ORDER BY "timestamp" DESC, session_id DESC))::INTEGER AS pos, *
FROM (SELECT session_id, event_id, entity_id, entity_type, "timestamp", source_ip, geo_city, geo_country, geo_lat, geo_lon, resource_accessed, auth_method, auth_result, session_duration, command_sequence, device_os, device_mac, protocol, device_fingerprint FROM clean WHERE entity_id = 'dev_0000000'
      ORDER BY "timestamp" DESC, session_id DESC LIMIT 200)

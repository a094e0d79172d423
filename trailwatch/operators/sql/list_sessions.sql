SELECT (5 + row_number() OVER (ORDER BY "timestamp" DESC, session_id DESC))::INTEGER AS pos, *
FROM (SELECT session_id, entity_id, "timestamp", source_ip, resource_accessed, auth_result, device_fingerprint
      FROM clean WHERE resource_accessed = 'payroll' AND auth_result = 'failure'
      ORDER BY "timestamp" DESC, session_id DESC LIMIT 100 OFFSET 5)

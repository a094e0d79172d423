SELECT (SELECT count(*) FROM clean) AS n_sessions,
       (SELECT count(*) FROM entity_profiles) AS n_entities,
       (SELECT count(*) FROM entity_profiles WHERE entity_type = 'user') AS n_users,
       (SELECT count(*) FROM entity_profiles WHERE entity_type = 'service_account') AS n_service_accounts,
       (SELECT count(*) FROM entity_profiles WHERE entity_type = 'edge_device') AS n_edge_devices,
       (SELECT min("timestamp") FROM clean) AS first_ts,
       (SELECT max("timestamp") FROM clean) AS last_ts

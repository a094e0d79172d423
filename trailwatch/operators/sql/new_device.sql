SELECT a.session_id,
       CASE WHEN a.device_fingerprint IS NOT NULL AND NOT EXISTS (
         SELECT 1 FROM clean b
         WHERE b.entity_id = a.entity_id AND b.device_fingerprint = a.device_fingerprint
           AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id))
       ) THEN 1 ELSE 0 END AS new_device_flag
FROM clean a

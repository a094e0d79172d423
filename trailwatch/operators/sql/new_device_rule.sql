, nd AS (
  SELECT a.session_id, a.entity_id
  FROM clean a
  WHERE a.device_fingerprint IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM clean b
    WHERE b.entity_id = a.entity_id AND b.device_fingerprint = a.device_fingerprint
      AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id)))
)
SELECT nd.session_id, nd.entity_id
FROM nd JOIN entity_feats e ON e.session_id = nd.session_id
WHERE e.is_cold_start = 0

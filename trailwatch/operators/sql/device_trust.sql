, known AS (
  SELECT entity_id,
         coalesce(list_sort(list_distinct(list_transform(device_fingerprints,
             lambda d: coalesce(d.os, '') || '|' || coalesce(d.mac, '') || '|' || coalesce(d.protocol, '')))),
             []::VARCHAR[]) AS known_fingerprints
  FROM entity_profiles)
, spoof AS (
  SELECT c.entity_id, list_sort(list_distinct(list(c.device_fingerprint))) AS spoofed
  FROM clean c JOIN detector_alerts a ON a.session_id = c.session_id
  WHERE a.predicted_type = 'device_spoofing' AND c.device_fingerprint IS NOT NULL
  GROUP BY c.entity_id)
SELECT k.entity_id, k.known_fingerprints, coalesce(s.spoofed, []::VARCHAR[]) AS spoofed_fingerprints,
       CASE WHEN len(coalesce(s.spoofed, []::VARCHAR[])) > 0 THEN 'flagged' ELSE 'trusted' END AS status
FROM known k LEFT JOIN spoof s USING (entity_id)

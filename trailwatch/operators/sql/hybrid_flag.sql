, nd AS (
  SELECT a.session_id
  FROM clean a
  WHERE a.device_fingerprint IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM clean b
    WHERE b.entity_id = a.entity_id AND b.device_fingerprint = a.device_fingerprint
      AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id)))
)
, rule AS (SELECT nd.session_id FROM nd JOIN entity_feats e ON e.session_id = nd.session_id WHERE e.is_cold_start = 0)
, outl AS (SELECT session_id FROM detector_alerts WHERE risk_score >= 50)
SELECT c.session_id, c.entity_id, coalesce(a.risk_score, 0.0) AS risk_score,
       CASE WHEN c.session_id IN (SELECT session_id FROM outl) THEN 'statistical' ELSE 'rule_based_device_check' END
         AS flag_source
FROM clean c LEFT JOIN detector_alerts a ON a.session_id = c.session_id
WHERE c.session_id IN (SELECT session_id FROM outl) OR c.session_id IN (SELECT session_id FROM rule)

, details AS (
  SELECT a.session_id, a.entity_id, a.risk_score, a.predicted_type, a.predicted_type_confidence, a.created_at,
         c."timestamp", c.source_ip, c.resource_accessed, c.auth_result
  FROM detector_alerts a JOIN clean c ON c.session_id = a.session_id)

SELECT * FROM details ORDER BY risk_score DESC, session_id ASC LIMIT 1

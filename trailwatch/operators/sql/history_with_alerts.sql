SELECT c.session_id, c.entity_id, c."timestamp", a.session_id IS NOT NULL AS has_alert, a.risk_score
FROM clean c LEFT JOIN detector_alerts a ON a.session_id = c.session_id

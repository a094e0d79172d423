SELECT session_id, risk_score,
       CASE WHEN risk_score >= 80 THEN 'high' WHEN risk_score >= 50 THEN 'medium' ELSE 'low' END AS band
FROM detector_alerts

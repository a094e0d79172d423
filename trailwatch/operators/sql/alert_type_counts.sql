SELECT predicted_type, false AS is_total, count(*) AS n FROM detector_alerts GROUP BY predicted_type
UNION ALL
SELECT NULL AS predicted_type, true AS is_total, count(*) AS n FROM detector_alerts

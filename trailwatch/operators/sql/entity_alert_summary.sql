, per AS (
  SELECT entity_id, count(*) AS n_alerts, count(*) FILTER (WHERE risk_score >= 80) AS n_high,
         max(risk_score) AS max_risk, avg(risk_score) AS mean_risk
  FROM detector_alerts GROUP BY entity_id)
, types AS (
  SELECT entity_id, predicted_type, count(*) AS c FROM detector_alerts
  WHERE predicted_type IS NOT NULL GROUP BY entity_id, predicted_type)
, top AS (SELECT entity_id, first(predicted_type ORDER BY c DESC, predicted_type) AS top_type FROM types
          GROUP BY entity_id)
SELECT p.entity_id, e.entity_type, p.n_alerts, p.n_high, p.max_risk, p.mean_risk, t.top_type
FROM per p LEFT JOIN top t USING (entity_id) LEFT JOIN entity_profiles e USING (entity_id)

, ok AS (
  SELECT session_id, reason FROM detector_alerts
  WHERE reason IS NOT NULL AND json_valid(reason) AND json_type(reason) = 'OBJECT')
, dev AS (
  SELECT session_id,
         from_json(json_extract(reason, '$.top_factors'), '[{"feature": "VARCHAR", "deviation_magnitude": "DOUBLE"}]')
           AS fs
  FROM ok)
, att AS (
  SELECT session_id,
         from_json(json_extract(reason, '$.classification.top_factors'),
                   '[{"feature": "VARCHAR", "shap_contribution": "DOUBLE", "direction": "VARCHAR"}]') AS fs
  FROM ok)
SELECT session_id, 'deviation' AS explanation, i::INTEGER AS factor_rank, fs[i].feature AS feature,
       fs[i].deviation_magnitude AS value, NULL::VARCHAR AS direction
FROM (SELECT session_id, fs, generate_subscripts(fs, 1) AS i FROM dev WHERE fs IS NOT NULL)
UNION ALL
SELECT session_id, 'attribution', i::INTEGER, fs[i].feature, fs[i].shap_contribution, fs[i].direction
FROM (SELECT session_id, fs, generate_subscripts(fs, 1) AS i FROM att WHERE fs IS NOT NULL)

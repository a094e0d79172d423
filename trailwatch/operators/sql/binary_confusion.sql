, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

SELECT count(*) FILTER (WHERE truth = 0 AND predicted = 0) AS tn,
       count(*) FILTER (WHERE truth = 0 AND predicted = 1) AS fp,
       count(*) FILTER (WHERE truth = 1 AND predicted = 0) AS fn,
       count(*) FILTER (WHERE truth = 1 AND predicted = 1) AS tp
FROM pop

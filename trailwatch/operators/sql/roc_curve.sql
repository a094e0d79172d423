, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

, tot AS (SELECT sum(truth) AS P, sum(1 - truth) AS N FROM pop)
, th AS (SELECT DISTINCT score AS t FROM pop)
SELECT 'Infinity'::DOUBLE AS threshold, CASE WHEN N > 0 THEN 0.0 END AS fpr, CASE WHEN P > 0 THEN 0.0 END AS tpr FROM tot
UNION ALL
SELECT th.t, CASE WHEN N > 0 THEN (SELECT count(*) FROM pop WHERE truth = 0 AND score >= th.t) / N END,
       CASE WHEN P > 0 THEN (SELECT count(*) FROM pop WHERE truth = 1 AND score >= th.t) / P END
FROM th, tot

, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

, tot AS (SELECT sum(truth) AS P, count(*) AS n FROM pop)
, pts AS (
  SELECT t, (SELECT count(*) FROM pop WHERE truth = 1 AND score >= t) AS tp,
            (SELECT count(*) FROM pop WHERE score >= t) AS k
  FROM (SELECT DISTINCT score AS t FROM pop))

, steps AS (SELECT t, tp, k, tp - coalesce(lag(tp) OVER (ORDER BY t DESC), 0) AS dtp FROM pts)
SELECT CASE WHEN (SELECT P FROM tot) = 0 OR (SELECT P FROM tot) = (SELECT n FROM tot) THEN NULL
            ELSE sum(dtp / (SELECT P FROM tot) * (tp / k)) END AS pr_auc
FROM steps

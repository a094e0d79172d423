, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

, pos AS (SELECT score FROM pop WHERE truth = 1), neg AS (SELECT score FROM pop WHERE truth = 0)
SELECT CASE WHEN (SELECT count(*) FROM pos) = 0 OR (SELECT count(*) FROM neg) = 0 THEN NULL
            ELSE (SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0.0 END)
                  FROM pos p, neg n) / ((SELECT count(*) FROM pos) * (SELECT count(*) FROM neg)) END AS roc_auc

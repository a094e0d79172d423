, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, tp AS (
  SELECT l.label AS t, a.predicted_type AS p
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  JOIN detector_alerts a ON a.session_id = c.session_id
  WHERE l.label <> 'normal' AND a.predicted_type IS NOT NULL)
, classes AS (SELECT DISTINCT x AS cls FROM (SELECT t AS x FROM tp UNION SELECT p FROM tp))
, mat AS (
  SELECT a.cls AS true_type, b.cls AS predicted_type,
         (SELECT count(*) FROM tp WHERE tp.t = a.cls AND tp.p = b.cls) AS n_rows
  FROM classes a, classes b)

SELECT true_type, predicted_type, n_rows FROM mat

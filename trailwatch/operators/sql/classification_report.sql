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

, per AS (
  SELECT c.cls AS class,
         (SELECT sum(n_rows) FROM mat WHERE true_type = c.cls) AS support,
         (SELECT sum(n_rows) FROM mat WHERE predicted_type = c.cls) AS colsum,
         (SELECT sum(n_rows) FROM mat WHERE true_type = c.cls AND predicted_type = c.cls) AS d
  FROM classes c)
, m AS (SELECT class, support, d, CASE WHEN colsum = 0 THEN 0.0 ELSE d / colsum END AS precision,
               CASE WHEN support = 0 THEN 0.0 ELSE d / support END AS recall FROM per)
, f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1
        FROM m)
, s AS (SELECT sum(d) AS dt, sum(support) AS n FROM f)
SELECT class, precision, recall, f1, support::BIGINT AS support FROM f
UNION ALL SELECT 'accuracy', coalesce(dt / nullif(n, 0), 0.0), coalesce(dt / nullif(n, 0), 0.0),
                 coalesce(dt / nullif(n, 0), 0.0), coalesce(n, 0)::BIGINT FROM s
UNION ALL SELECT 'macro avg', coalesce(avg(precision), 0.0), coalesce(avg(recall), 0.0), coalesce(avg(f1), 0.0),
                 coalesce(sum(support), 0)::BIGINT FROM f
UNION ALL SELECT 'weighted avg', coalesce(sum(precision * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(recall * support) / nullif(sum(support), 0), 0.0),
                 coalesce(sum(f1 * support) / nullif(sum(support), 0), 0.0), coalesce(sum(support), 0)::BIGINT FROM f

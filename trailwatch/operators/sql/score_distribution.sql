, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

, st AS (
  SELECT truth AS is_attack, count(*) AS size,
         CASE WHEN max(score) = min(score) THEN min(score) - 0.5 ELSE min(score) END AS lo,
         CASE WHEN max(score) = min(score) THEN min(score) + 0.5 ELSE max(score) END AS hi
  FROM pop GROUP BY truth)
, w AS (SELECT *, (hi - lo) / 50 AS width FROM st)
, binned AS (
  SELECT p.truth AS is_attack, least(floor((p.score - w.lo) / w.width), 49)::INTEGER AS bin, count(*) AS n
  FROM pop p JOIN w ON w.is_attack = p.truth GROUP BY 1, 2)
SELECT w.is_attack, g.range::INTEGER AS bin, w.lo + g.range * w.width AS bin_start,
       w.lo + (g.range + 1) * w.width AS bin_end, coalesce(b.n, 0) AS n_rows,
       coalesce(b.n, 0) / (w.size * w.width) AS density
FROM w CROSS JOIN range(50) g LEFT JOIN binned b ON b.is_attack = w.is_attack AND b.bin = g.range

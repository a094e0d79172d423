, budgets(budget) AS (VALUES (0.001::DECIMAL(10,4)), (0.002), (0.003), (0.004), (0.005), (0.006), (0.007), (0.008), (0.009), (0.010), (0.02), (0.03), (0.04), (0.05), (0.06), (0.07), (0.08), (0.09), (0.10), (0.11), (0.12), (0.13), (0.14), (0.15), (0.16), (0.17), (0.18), (0.19), (0.20))
, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, pop AS (
  SELECT c.session_id, CASE WHEN l.label <> 'normal' THEN 1 ELSE 0 END AS truth,
         CASE WHEN a.session_id IS NULL THEN 0 ELSE 1 END AS predicted, coalesce(a.risk_score, 0.0) AS score
  FROM clean c JOIN lab l ON l.session_id = c.session_id
  LEFT JOIN detector_alerts a ON a.session_id = c.session_id)

, tot AS (SELECT count(*) AS n, sum(truth) AS P FROM pop)
, ranked AS (SELECT truth, row_number() OVER (ORDER BY score DESC, session_id ASC) AS rk FROM pop)
, b AS (SELECT budget, greatest(1, ceil((SELECT n FROM tot) * budget))::BIGINT AS k FROM budgets)
, hits AS (SELECT b.budget, b.k, (SELECT count(*) FROM ranked WHERE rk <= b.k AND truth = 1) AS tp FROM b)

SELECT budget::DOUBLE AS budget, k, tp, tp / k AS precision, tp / greatest((SELECT P FROM tot), 1) AS recall,
       (k - tp) / greatest((SELECT n - P FROM tot), 1) AS fpr
FROM hits

, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, tot AS (SELECT count(*) AS n_all, count(*) FILTER (WHERE label <> 'normal') AS n_att FROM lab)
SELECT label, count(*) AS n,
       CASE WHEN (SELECT n_all FROM tot) = 0 THEN 0.0
            ELSE round(100.0 * (SELECT n_att FROM tot) / (SELECT n_all FROM tot), 3) END AS anomaly_rate_pct
FROM lab GROUP BY label

, ordered AS (
    SELECT session_id, timestamp, row_number() OVER (ORDER BY timestamp, session_id) - 1 AS pos, count(*) OVER () AS total
    FROM clean
), cut AS (
    SELECT timestamp AS cutoff FROM ordered WHERE pos = floor(total * 0.7::DECIMAL(3, 2))
), parts AS (
    SELECT CASE WHEN c.timestamp < cut.cutoff THEN 'train' ELSE 'test' END AS split, l.label
    FROM clean c CROSS JOIN cut LEFT JOIN (SELECT DISTINCT session_id, label FROM session_labels) l USING (session_id)
), rates AS (
    SELECT split, coalesce(round(100.0 * count(*) FILTER (label <> 'normal') / nullif(count(label), 0), 2), 0) AS rate
    FROM parts GROUP BY split
)
SELECT split, label, count(*) AS n, any_value(rate) AS anomaly_rate_pct FROM parts JOIN rates USING (split) GROUP BY split, label

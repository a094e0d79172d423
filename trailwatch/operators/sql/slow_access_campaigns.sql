, outside AS (
    SELECT c.session_id, c.entity_id, c.timestamp, c.resource_accessed, c.session_duration,
           (SELECT count(*) FROM detector_alerts a WHERE a.session_id = c.session_id) AS alerted
    FROM clean c JOIN entity_profiles p USING (entity_id)
    WHERE c.auth_result = 'success' AND c.resource_accessed IS NOT NULL AND p.resource_pool IS NOT NULL
      AND NOT list_contains(p.resource_pool, c.resource_accessed)
), marked AS (
    SELECT *, coalesce(timestamp - lag(timestamp) OVER own > INTERVAL 5 DAY, true)::INT AS starts
    FROM outside WINDOW own AS (PARTITION BY entity_id ORDER BY timestamp, session_id)
), chained AS (
    SELECT *, sum(starts) OVER (PARTITION BY entity_id ORDER BY timestamp, session_id) AS campaign FROM marked
)
SELECT entity_id, min(timestamp) AS first_ts, max(timestamp) AS last_ts, count(*) AS n_sessions,
       count(DISTINCT timestamp::DATE) AS n_days, sum(alerted)::BIGINT AS n_alerted,
       list_sort(list(DISTINCT resource_accessed)) AS resources,
       round(regr_slope(session_duration, (epoch_us(timestamp) - 1772400000000000) / 86400e6), 2) AS duration_growth
FROM chained GROUP BY entity_id, campaign HAVING count(DISTINCT timestamp::DATE) >= 2

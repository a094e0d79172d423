, ipw AS (
  SELECT a.session_id,
         count(b.session_id) AS ip_recent_event_count,
         count(CASE WHEN b.auth_result = 'failure' THEN 1 END) AS ip_recent_failure_count,
         count(DISTINCT b.entity_id) AS ip_recent_distinct_entities
  FROM clean a
  LEFT JOIN clean b
    ON b.source_ip = a.source_ip
   AND (b."timestamp" < a."timestamp" OR (b."timestamp" = a."timestamp" AND b.session_id < a.session_id))
   AND b."timestamp" >= a."timestamp" - INTERVAL 600 SECOND
  GROUP BY a.session_id
)
SELECT session_id, ip_recent_distinct_entities FROM ipw

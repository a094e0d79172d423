, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, att AS (SELECT session_id FROM lab WHERE label <> 'normal')
, s AS (SELECT (SELECT count(*) FROM att) AS attack_sessions,
               (SELECT count(*) FROM att WHERE session_id IN (SELECT session_id FROM detector_alerts)) AS in_queue,
               (SELECT count(*) FROM detector_alerts) AS queue_size)
SELECT attack_sessions, in_queue,
       CASE WHEN attack_sessions = 0 THEN 0.0 ELSE round(100.0 * in_queue / attack_sessions, 1) END AS coverage_pct,
       queue_size
FROM s

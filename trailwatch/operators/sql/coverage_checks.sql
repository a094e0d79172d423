, types(attack_type) AS (VALUES ('brute_force'), ('credential_stuffing'), ('device_spoofing'), ('impossible_travel'), ('insider_drift'), ('lateral_movement'), ('low_and_slow_exfiltration'))
, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, per AS (
  SELECT t.attack_type,
         count(l.session_id) AS injected,
         count(a.session_id) AS flagged
  FROM types t LEFT JOIN lab l ON l.label = t.attack_type
  LEFT JOIN detector_alerts a ON a.session_id = l.session_id
  GROUP BY t.attack_type)
, al AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE NOT coalesce(json_valid(reason) AND json_type(reason) = 'OBJECT'
                                      AND json_exists(reason, '$.top_factors')
                                      AND json_exists(reason, '$.classification'), false)) AS bad
  FROM detector_alerts)
SELECT 'log_not_empty' AS check_name, (SELECT count(*) FROM clean) > 0 AS passed,
       printf('%d sessions', (SELECT count(*) FROM clean)) AS detail
UNION ALL SELECT 'alerts_not_empty', n > 0, printf('%d alerts', n) FROM al
UNION ALL SELECT 'present_' || attack_type, injected > 0, printf('%d labelled sessions', injected) FROM per
UNION ALL SELECT 'flagged_' || attack_type, flagged > 0, printf('%d of %d sessions alerted', flagged, injected) FROM per
UNION ALL SELECT 'alerts_explained', bad = 0,
       printf('%d of %d alerts lack a parsable reason with both explanations', bad, n) FROM al

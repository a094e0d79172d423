, types(attack_type) AS (VALUES ('brute_force'), ('credential_stuffing'), ('device_spoofing'), ('impossible_travel'), ('insider_drift'), ('lateral_movement'), ('low_and_slow_exfiltration'))
, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, per AS (
  SELECT l.label,
         count(*) AS injected,
         count(a.session_id) AS flagged,
         count(*) FILTER (WHERE a.predicted_type = l.label) AS correctly_typed,
         count(*) FILTER (WHERE a.session_id IS NOT NULL AND a.reason IS NOT NULL) AS with_reason
  FROM lab l LEFT JOIN detector_alerts a ON a.session_id = l.session_id
  GROUP BY l.label)
SELECT t.attack_type, coalesce(injected, 0) AS injected, coalesce(flagged, 0) AS flagged,
       coalesce(correctly_typed, 0) AS correctly_typed, coalesce(with_reason, 0) AS with_reason,
       CASE WHEN coalesce(injected, 0) = 0 THEN 0.0 ELSE round(100.0 * flagged / injected, 1) END AS flag_rate_pct
FROM types t LEFT JOIN per p ON p.label = t.attack_type

SELECT session_id, hour_zscore, CASE WHEN hour_zscore > 2.5 THEN 1 ELSE 0 END AS off_hours_flag FROM entity_feats

SELECT session_id, rolling_failure_rate FROM entity_feats

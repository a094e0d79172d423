SELECT session_id, duration_zscore FROM entity_feats

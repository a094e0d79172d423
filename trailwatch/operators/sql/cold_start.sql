SELECT session_id, entity_id, prior_session_count, is_cold_start FROM entity_feats

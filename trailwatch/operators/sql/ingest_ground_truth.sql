SELECT DISTINCT session_id, event_id, entity_id, label FROM session_labels

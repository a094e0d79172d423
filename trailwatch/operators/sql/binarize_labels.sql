SELECT DISTINCT session_id, label, CASE WHEN label <> 'normal' THEN 1 ELSE 0 END AS is_attack FROM session_labels

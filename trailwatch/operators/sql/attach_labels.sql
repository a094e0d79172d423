, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
SELECT c.session_id, c.entity_id, l.label, l.session_id IS NOT NULL AS has_label
FROM clean c LEFT JOIN lab l ON l.session_id = c.session_id
